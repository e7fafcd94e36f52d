"""Schemas, primary keys and not-null constraints of the input tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The feature panel has one column per family and horizon, in this order.
FEATURE_FAMILIES = (
    "ret_open",
    "ret_high",
    "ret_low",
    "ret_close",
    "range_open",
    "range_high",
    "range_low",
    "range_close",
    "range_volume",
)
FEATURE_HORIZON_WEEKS = (1, 2, 3, 4, 6, 8, 12, 16, 20, 24, 48)
FEATURES = tuple(
    f"{family}_{weeks}w"
    for family in FEATURE_FAMILIES
    for weeks in FEATURE_HORIZON_WEEKS
)
LAYERS = ("training", "evaluation", "inference")


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types, primary key (if any) and nullable columns."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    def typed_columns(self) -> list[Column]:
        """Return the table's columns in schema order, each cast to its declared type."""
        return [
            expr(f"CAST({column} AS {dtype}) AS {column}")
            for column, dtype in self.columns.items()
        ]


USERS = Table(
    "user_registry",
    {
        "user_id": "string",
        "user_email": "string",
        "username": "string",
        "created_on": "timestamp_ntz",
        "deleted_on": "timestamp_ntz",
        "bucket_id": "string",
        "dataset_id": "string",
    },
    key=("user_id",),
    optional=("deleted_on",),
)

PRICES = Table(
    "dim_cloud_resource",
    {
        "resource_id": "bigint",
        "resource_desc": "string",
        "zone": "string",
        "cost_per_unit": "double",
        "bill_per_unit": "double",
        "currency": "string",
        "unit": "string",
    },
    key=("resource_id", "zone"),
    optional=("resource_desc",),
)

USAGE = Table(
    "cloud_usage",
    {
        "task_id": "string",
        "user_id": "string",
        "workflow_id": "string",
        "job_id": "string",
        "registry_timestamp": "timestamp_ntz",
        "resource_id": "bigint",
        "zone": "string",
        "uptime_seconds": "bigint",
        "volume_gb": "double",
    },
    key=("task_id", "user_id", "workflow_id", "job_id"),
    optional=("volume_gb",),
)

SANDBOX_USAGE = Table(
    "bq_sandbox_usage",
    {
        "job_id": "string",
        "user_email": "string",
        "location": "string",
        "resource_id": "bigint",
        "start_timestamp": "timestamp_ntz",
        "end_timestamp": "timestamp_ntz",
        "total_bytes": "bigint",
    },
    key=("job_id", "user_email", "resource_id"),
)

LEDGER = Table(
    "user_transactions",
    {
        "user_id": "string",
        "workflow_id": "string",
        "workflow_type": "string",
        "currency": "string",
        "external_transaction_id": "string",
        "transaction_timestamp": "timestamp_ntz",
        "transaction_side": "boolean",
        "transaction_type": "string",
        "amount": "decimal(18,2)",
    },
    key=("user_id", "workflow_id"),
    optional=("workflow_type", "external_transaction_id"),
)

SHARES = Table(
    "prize_assignment",
    {
        "ref_date": "date",
        "problem_id": "string",
        "user_id": "string",
        "prize_percentage": "decimal(28,10)",
    },
    key=("ref_date", "problem_id", "user_id"),
)

POOLS = Table(
    "prize_pool",
    {"ref_date": "date", "problem_id": "string", "amount": "decimal(18,2)"},
    key=("ref_date", "problem_id"),
)

TASKS = Table(
    "task_instances",
    {
        "run_id": "string",
        "dag_id": "string",
        "user_id": "string",
        "task_id": "string",
        "state": "string",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "duration": "double",
        "xcom": (
            "struct<zone: string, machine_type: string, disk_type: string, disk_size: int,"
            " exhausted_zone: string, quota_exceeded_zone: string, dag_retries: int>"
        ),
        "jobs": "array<struct<job_id: string, num_bytes: bigint>>",
        "transfer_log": "string",
    },
    key=("run_id", "dag_id", "task_id"),
    optional=(
        "state",
        "start_date",
        "end_date",
        "duration",
        "xcom",
        "jobs",
        "transfer_log",
    ),
)

WAREHOUSE_JOBS = Table(
    "warehouse_jobs",
    {
        "job_id": "string",
        "user_email": "string",
        "location": "string",
        "job_type": "string",
        "state": "string",
        "created": "timestamp_ntz",
        "ended": "timestamp_ntz",
        "total_bytes_billed": "bigint",
        "destination": "string",
        "table_info": (
            "struct<location: string, created: timestamp_ntz, expires: timestamp_ntz, num_bytes: bigint>"
        ),
    },
    optional=("ended", "total_bytes_billed", "destination", "table_info"),
)

OBJECTS = Table(
    "storage_objects",
    {
        "object_name": "string",
        "bucket": "string",
        "size_bytes": "bigint",
        "updated": "timestamp_ntz",
        "content": "string",
    },
    key=("object_name", "bucket"),
    optional=("content",),
)

PANEL = Table(
    "feature_panel",
    {
        "obs_date": "date",
        "ticker": "string",
        "layer": "string",
        **dict.fromkeys(FEATURES, "double"),
        "target_variable": "bigint",
    },
    optional=("obs_date", "ticker", *FEATURES, "target_variable"),
)

TARGETS = Table(
    "targets",
    {
        "obs_date": "date",
        "ticker": "string",
        "challenge": "string",
        "target_variable": "bigint",
    },
    optional=("obs_date", "ticker", "target_variable"),
)

PREDICTIONS = Table(
    "predictions",
    {
        "user_id": "string",
        "challenge": "string",
        "stage": "string",
        "round_date": "date",
        "uploaded_at": "timestamp_ntz",
        "obs_date": "date",
        "ticker": "string",
        "pred": "double",
    },
    optional=("round_date", "obs_date", "ticker", "pred"),
)

SCRIPTS = Table(
    "user_scripts",
    {"user_id": "string", "challenge": "string", "script": "string"},
    key=("user_id", "challenge"),
)

MODELS = Table(
    "saved_models",
    {
        "user_id": "string",
        "challenge": "string",
        "kind": "string",
        "intercept": "double",
        "terms": "array<struct<feature: string, split: double, weight: double>>",
    },
    key=("user_id", "challenge"),
    optional=("terms",),
)

# Tables that upstream systems deliver to the data folder. All other tables start empty.
INPUT_TABLES = {
    table.name: table
    for table in (
        USERS,
        PRICES,
        USAGE,
        SANDBOX_USAGE,
        LEDGER,
        SHARES,
        TASKS,
        WAREHOUSE_JOBS,
        OBJECTS,
        PANEL,
        TARGETS,
        PREDICTIONS,
        SCRIPTS,
        MODELS,
    )
}
