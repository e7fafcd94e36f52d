"""Metering jobs: record the resource usage of runs and sandbox jobs for billing."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from blendbook import settings
from blendbook.functions.times import timestamp_literal
from blendbook.operators import metering, runs, sketches
from blendbook.plans.admission import accepted, admit, append_new, exclude_existing_rows
from blendbook.session import materialize
from blendbook.sources.schemas import (
    PRICES,
    SANDBOX_USAGE,
    TASKS,
    USAGE,
    WAREHOUSE_JOBS,
)
from blendbook.sources.warehouse import Warehouse

METERED_RUNS_TABLE = "metered_runs"


def _record_usage(warehouse: Warehouse, tasks: DataFrame, now: datetime) -> DataFrame:
    usage = metering.compute_run_usage(
        tasks, warehouse.table(WAREHOUSE_JOBS), warehouse.table(PRICES), now
    )
    return accepted(admit(warehouse, USAGE, usage, stamp="registry_timestamp"))


def meter_runs_incrementally(
    warehouse: Warehouse, finished_tasks: DataFrame, now: datetime
) -> DataFrame:
    """Meter the tasks of finished runs, skipping already metered runs whose task count is unchanged."""
    task_counts = finished_tasks.groupBy(*runs.RUN_KEY).agg(count("*").alias("n_tasks"))
    pending_runs = materialize(
        exclude_existing_rows(
            warehouse, METERED_RUNS_TABLE, task_counts, task_counts.columns
        )
    )
    new_usage = _record_usage(
        warehouse,
        materialize(finished_tasks.join(pending_runs, list(runs.RUN_KEY), "semi")),
        now,
    )
    append_new(warehouse, METERED_RUNS_TABLE, pending_runs)
    return new_usage


def resource_uptime(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Compute the billable uptime of each run's disk and VMs from their create and delete tasks."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return metering.compute_resource_usage(
        warehouse.table(TASKS), warehouse.table(PRICES), now
    )


def transfer_metering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gigabytes transferred by each copy task, parsed from its log."""
    return metering.compute_transfer_usage(
        Warehouse(spark, data_dir, output_dir).table(TASKS)
    )


def query_job_metering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the duration and data volume of every warehouse job started by a run."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return metering.compute_query_job_usage(
        warehouse.table(TASKS), warehouse.table(WAREHOUSE_JOBS)
    )


def usage_metering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mode: str | None = None,
    finished_only: bool = False,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Record the VM, disk, transfer and warehouse job usage of every run.

    `mode` selects 'user' or 'inference' runs; by default both are metered. Returns the inserted rows,
    so a rerun returns none. Incomplete rows and key conflicts are quarantined.

    Scheduled jobs should set `finished_only`. Otherwise partial usage is recorded for in-progress runs, and
    their final rows later conflict with it.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tasks = warehouse.table(TASKS)
    if finished_only:
        tasks = runs.filter_finished_run_tasks(
            tasks, materialize(runs.compute_run_progress(tasks))
        )
    if mode is not None:
        if mode not in settings.JOB_MODES:
            raise ValueError(
                f"Unknown job mode {mode!r}; choose from {settings.JOB_MODES}."
            )
        tasks = tasks.filter(col("dag_id").endswith(runs.workflow_suffix(mode)))
    return (
        meter_runs_incrementally(warehouse, tasks, now)
        if finished_only
        else _record_usage(warehouse, tasks, now)
    )


def sandbox_metering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Record sandbox usage for users' own warehouse queries and the tables they created.

    Meters jobs created from `first_day` to `last_day` inclusive: one day if only `first_day` is given, and all
    days by default. Returns the inserted rows. Rows with missing values, such as a table with no expiry,
    are quarantined.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    jobs = metering.sandbox_jobs(
        warehouse.table(WAREHOUSE_JOBS), settings.BACKEND_EMAILS
    )
    last_day = last_day or first_day
    if first_day:
        jobs = jobs.filter(
            col("created") >= timestamp_literal(datetime.combine(first_day, time()))
        )
    if last_day:
        jobs = jobs.filter(
            col("created")
            < timestamp_literal(datetime.combine(last_day + timedelta(days=1), time()))
        )
    return accepted(
        admit(warehouse, SANDBOX_USAGE, metering.compute_sandbox_usage(jobs))
    )


def sandbox_storage_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = settings.PERIOD_START,
    last_day: date = settings.PERIOD_END,
) -> DataFrame:
    """Return each user's sandbox table count and stored bytes at the start of each day."""
    return metering.compute_daily_storage(
        Warehouse(spark, data_dir, output_dir).table(SANDBOX_USAGE), first_day, last_day
    )


def approx_weekly_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users and runs per week, and distinct users over a rolling four-week window."""
    return sketches.estimate_weekly_activity(
        Warehouse(spark, data_dir, output_dir).table(USAGE)
    )
