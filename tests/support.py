"""Helpers to build small input tables and to compare results. All accounts and amounts are synthetic."""

import json
import math
import os
import uuid
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blendbook.sources.schemas import INPUT_TABLES

HOLDOUT_DATE = date(2024, 3, 8)

# Default values for required columns that a test doesn't set.
DEFAULTS_BY_TYPE = {
    "string": "x",
    "bigint": 0,
    "double": 0.0,
    "boolean": False,
    "date": date(2024, 1, 5),
    "timestamp_ntz": datetime(2024, 1, 5),
    "decimal(18,2)": Decimal(0),
    "decimal(28,10)": Decimal(0),
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class DataFolder:
    """A directory of initially empty input tables. Each `add` call appends one Parquet file to each given table."""

    def __init__(self, path: Path):
        self.path = str(path)
        self.add(**dict.fromkeys(INPUT_TABLES, ()))

    def add(self, **tables: Iterable[dict]) -> str:
        for name, records in tables.items():
            table = INPUT_TABLES[name]
            defaults = {
                column: DEFAULTS_BY_TYPE[table.columns[column]]
                for column in table.required
            }
            filled_records = [defaults | record for record in records]
            assert all(
                record.keys() <= table.columns.keys() for record in filled_records
            )
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(table.ddl))
            pq.write_table(
                pa.Table.from_pylist(filled_records, schema),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
        return self.path


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def account(user_id: str, **columns) -> dict:
    defaults = {
        "user_email": f"{user_id}@example.org",
        "username": user_id.title(),
        "bucket_id": f"bucket-{user_id}",
    }
    return {"user_id": user_id} | defaults | columns


def storage_object_row(
    name: str, content: str | None = None, bucket: str = "stocks", **columns
) -> dict:
    return {"object_name": name, "bucket": bucket, "content": content} | columns


def marker(user_id: str) -> dict:
    return storage_object_row("stocks/active/active.txt", "", f"bucket-{user_id}")


def add_active_users(data: DataFolder, user_ids: Iterable[str]) -> None:
    models = [
        storage_object_row(f"artifacts/{user_id}/model.pkl") for user_id in user_ids
    ]
    data.add(
        user_registry=map(account, user_ids),
        storage_objects=[*models, *map(marker, user_ids)],
    )


def task(run_id: str, task_id: str, state: str | None = "success", **columns) -> dict:
    dag_run = {"dag_id": "stocks_user_job", "run_id": run_id, "user_id": "ann"}
    return dag_run | {"task_id": task_id, "state": state} | columns


def price_row(
    resource_id: int, bill_per_unit: float, zone: str = "north", **columns
) -> dict:
    rates = {
        "bill_per_unit": bill_per_unit,
        "cost_per_unit": bill_per_unit / 2,
        "currency": "USD",
        "unit": "hour",
    }
    return {"resource_id": resource_id, "zone": zone} | rates | columns


def machine_usage_row(
    workflow_id: str, hours: float, metered_at: str = "2024-06-01", **columns
) -> dict:
    usage = {
        "resource_id": 1,
        "zone": "north",
        "uptime_seconds": round(hours * 3600),
        "job_id": uuid.uuid4().hex,
    }
    return (
        {
            "user_id": "ann",
            "workflow_id": workflow_id,
            "registry_timestamp": at(metered_at),
        }
        | usage
        | columns
    )


def ledger_row(
    workflow_id: str,
    amount: str,
    kind: str | None = "user-job",
    time: str = "2024-05-01",
    **columns,
) -> dict:
    is_cost = kind in ("user-job", "bq-sandbox", None)
    return {
        "user_id": "ann",
        "workflow_id": workflow_id,
        "workflow_type": kind,
        "currency": "USD",
        "transaction_timestamp": at(time),
        "transaction_side": not is_cost,
        "transaction_type": "cloud-cost" if is_cost else kind,
        "amount": Decimal(amount),
    } | columns


def share(
    user_id: str,
    fraction: str,
    ref_date: str = "2024-06-14",
    problem_id: str = "stocks",
) -> dict:
    key = {"ref_date": day(ref_date), "problem_id": problem_id, "user_id": user_id}
    return key | {"prize_percentage": Decimal(fraction)}


def holdout_prediction(
    user_id: str, ticker: str | None, pred: float | None, **columns
) -> dict:
    key = {"challenge": "stocks", "stage": "evaluation", "obs_date": HOLDOUT_DATE}
    return key | {"user_id": user_id, "ticker": ticker, "pred": pred} | columns


def live_prediction(
    user_id: str, ticker: str | None, pred: float | None, round_date: date, **columns
) -> dict:
    inference_fields = {
        "stage": "inference",
        "round_date": round_date,
        "obs_date": round_date,
    }
    return holdout_prediction(user_id, ticker, pred) | inference_fields | columns


def target_row(
    ticker: str | None,
    value: int | None,
    obs_date: date | None = HOLDOUT_DATE,
    challenge: str = "stocks",
) -> dict:
    return {
        "challenge": challenge,
        "obs_date": obs_date,
        "ticker": ticker,
        "target_variable": value,
    }


def read_file_lines(directory: str, pattern: str = "**/part-*") -> list[str]:
    return [
        line
        for path in sorted(Path(directory).glob(pattern))
        for line in path.read_text().splitlines()
    ]


def read_json_documents(directory: str) -> list[dict]:
    return [json.loads(line) for line in read_file_lines(directory)]


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in rows(selected_df)),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_duckdb_sql(sql: str, data_dir: str) -> list[dict]:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _sort_key(row: dict) -> tuple:
    values = list(row.values())
    exact_key = [
        repr(value) for value in values if not isinstance(value, float | Decimal)
    ]
    numeric_key = [
        math.inf if value != value else float(value)
        for value in values
        if isinstance(value, float | Decimal)
    ]
    return exact_key, numeric_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
