"""Run closeout: derive usage, charges, balances, notifications and retries from the task log in one job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from blendbook import settings
from blendbook.operators import runs
from blendbook.operators.joins import lookup_join
from blendbook.plans.admission import accepted, append_new
from blendbook.plans.billing import book_new_usage, refresh_balances
from blendbook.plans.metering import meter_runs_incrementally
from blendbook.plans.operations import queue_retries
from blendbook.session import run_concurrently, materialize
from blendbook.sources.schemas import LEDGER, TASKS, USERS
from blendbook.sources.warehouse import Warehouse

RUN_NOTICES_TABLE = "run_notices"


def run_closeout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.NOW
) -> DataFrame:
    """Meter and bill finished runs, record their notifications and queue their retries.

    In-progress runs are skipped so that a later call can meter them in full. Billing also picks up earlier usage
    that is not yet booked. Returns every run with the usage row count and charge added by this call, the user's
    resulting credit balance, and a retry flag. Metering, billing, notifications and retries are all idempotent.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tasks = warehouse.table(TASKS)
    progress = materialize(runs.compute_run_progress(tasks))
    finished_tasks = runs.filter_finished_run_tasks(tasks, progress)
    failures = materialize(
        runs.find_capacity_failures(finished_tasks, settings.MAX_RETRIES)
    )

    def meter_and_bill() -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            meter_runs_incrementally(warehouse, finished_tasks, now),
            accepted(book_new_usage(warehouse)),
            refresh_balances(warehouse),
        )

    (usage, booked, balances), _, _ = run_concurrently(
        spark,
        meter_and_bill,
        lambda: append_new(
            warehouse,
            RUN_NOTICES_TABLE,
            runs.outcomes(finished_tasks, warehouse.table(USERS)),
            runs.RUN_KEY,
        ),
        lambda: queue_retries(warehouse, failures, now),
    )

    key_cols = list(LEDGER.key)
    report = (
        progress.withColumnRenamed("run_id", "workflow_id")
        .join(
            usage.groupBy(*key_cols).agg(count("*").alias("n_usage")), key_cols, "left"
        )
        .join(
            booked.select(*key_cols, col("amount").alias("charged")), key_cols, "left"
        )
        .join(
            failures.selectExpr(
                "user_id", "run_id AS workflow_id", "true AS retried"
            ).distinct(),
            key_cols,
            "left",
        )
    )
    return lookup_join(report, balances, ["user_id"]).select(
        *key_cols,
        "finished",
        zeroifnull("n_usage").alias("n_usage"),
        "charged",
        "credits",
        col("retried").isNotNull().alias("retried"),
    )
