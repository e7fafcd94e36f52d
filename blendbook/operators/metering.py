"""Derive usage records from the task log and the warehouse job history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from blendbook.functions import tariff
from blendbook.functions.logic import is_finite, map_lookup, all_not_null
from blendbook.functions.times import seconds_between, timestamp_literal
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.resources import RESOURCE_TASKS, pair_resource_tasks
from blendbook.operators.runs import BASE_MACHINE, NO_ZONE, RUN_KEY
from blendbook.sources.schemas import USAGE

# Billable tasks and their names in the usage table.
STAGES = ("train", "eval", "inference")
BILLED_RESOURCES = {
    "create-user-disk": "user-disk",
    "create-disk-prep-vm": "user-disk-prep",
    "create-vault-vm": "vault-compute",
    "create-data-extraction-vm": "extraction-compute",
}
TRANSFER_TASKS = (
    "sync-repo",
    "sync-code",
    "sync-output",
    "sync-logs",
    *(f"sync-{stage}-data-gcs-disk" for stage in STAGES),
)
EXECUTION_TASKS = tuple(f"bq-execution-{stage}" for stage in STAGES)
EXTRACTION_TASKS = {
    f"sync-{stage}-data{owner}-bq-gcs": f"bq-extraction-{stage}{owner}"
    for stage in STAGES
    for owner in ("", "-user")
}

# Number of each transfer log unit per billed gigabyte.
UNITS_PER_GB = {"GiB": 1.0, "MiB": 1e3, "KiB": 1e6, "B": 1e9}
# Matches the text after the last slash in a transfer log, e.g. "1.5 GiB."
TRANSFER_SIZE_PATTERN = (
    rf"(?U)^\s*([0-9]+(?:\.[0-9]+)?) ({'|'.join(UNITS_PER_GB)})\S\s*\z"
)

PLACEHOLDER_JOB_ID = "#"
ALL_ZONES = "all"
# Name prefix and length that identify temporary result tables, whose storage is not billed.
TEMPORARY_PREFIX = "anon"
TEMPORARY_LENGTH = 44


def _run_columns() -> list[Column]:
    return [col("dag_id"), col("run_id").alias("workflow_id"), col("user_id")]


def _resource_id_column(resource_id: int) -> Column:
    return lit(resource_id).cast("bigint").alias("resource_id")


def compute_resource_usage(
    tasks_df: DataFrame, prices_df: DataFrame, now: datetime
) -> DataFrame:
    """Compute the uptime of each run's billable disk and VMs. Unfinished tasks use `now` as their end time.

    If a task is missing or the resource is unknown, a zero-cost placeholder row records that it was processed.
    """
    resource_ids_df = prices_df.groupBy("resource_desc").agg(
        F.min("resource_id").alias("resource_id")
    )
    lifetimes_df = pair_resource_tasks(
        tasks_df, {task: RESOURCE_TASKS[task] for task in BILLED_RESOURCES}
    ).join(resource_ids_df, col("created.resource") == col("resource_desc"), "left")
    is_billable = all_not_null("resource_id", "created.zone", "deleted")
    uptime = seconds_between(
        coalesce("created.end_date", timestamp_literal(now)),
        coalesce("deleted.end_date", timestamp_literal(now)),
    )
    return lifetimes_df.select(
        *_run_columns(),
        map_lookup(col("create_task"), BILLED_RESOURCES).alias("task_id"),
        when(is_billable, col("resource_id"))
        .otherwise(BASE_MACHINE)
        .alias("resource_id"),
        when(is_billable, col("created.zone")).otherwise(NO_ZONE).alias("zone"),
        when(is_billable, uptime).otherwise(0).alias("uptime_seconds"),
    )


def compute_transfer_usage(tasks_df: DataFrame) -> DataFrame:
    """Parse each transfer task's data volume from the end of its log. Nothing is billed if `parsed` is false."""
    log_tail = replace(substring_index("transfer_log", "/", -1), lit("\n"))
    size = regexp_extract(log_tail, TRANSFER_SIZE_PATTERN, 1).try_cast("double")
    volume_gb = size / map_lookup(
        regexp_extract(log_tail, TRANSFER_SIZE_PATTERN, 2), UNITS_PER_GB
    )
    duration_seconds = when(
        is_finite("duration"), F.round("duration").try_cast("bigint")
    ).otherwise(0)
    return tasks_df.filter(col("task_id").isin(*TRANSFER_TASKS)).select(
        *_run_columns(),
        "task_id",
        _resource_id_column(tariff.TRANSFER_RESOURCE_ID),
        lit(ALL_ZONES).alias("zone"),
        duration_seconds.alias("uptime_seconds"),
        volume_gb.isNotNull().alias("parsed"),
        coalesce(volume_gb, lit(0.0)).alias("volume_gb"),
    )


def compute_query_job_usage(
    tasks_df: DataFrame, job_history_df: DataFrame
) -> DataFrame:
    """Return one usage row per task and warehouse job, using bytes billed for queries and bytes read for extracts."""
    task_jobs_df = (
        tasks_df.filter(col("task_id").isin(*EXECUTION_TASKS, *EXTRACTION_TASKS))
        .select(*RUN_KEY, "task_id", posexplode("jobs").alias("position", "job"))
        .groupBy(
            *RUN_KEY, "task_id", translate("job.job_id", "\n'\"", "").alias("job_id")
        )
        .agg(min_by("job.num_bytes", "position").alias("num_bytes"))
    )
    jobs_df = job_history_df.select(
        "job_id",
        "location",
        "total_bytes_billed",
        seconds_between(col("created"), col("ended")).alias("seconds"),
    ).distinct()
    task_id = col("task_id")
    volume_bytes = when(
        task_id.isin(*EXECUTION_TASKS), col("total_bytes_billed")
    ).otherwise(col("num_bytes"))
    return lookup_join(task_jobs_df, jobs_df, ["job_id"], "inner").select(
        *_run_columns(),
        coalesce(map_lookup(task_id, EXTRACTION_TASKS), task_id).alias("task_id"),
        "job_id",
        _resource_id_column(tariff.QUERY_RESOURCE_ID),
        col("location").alias("zone"),
        col("seconds").alias("uptime_seconds"),
        (volume_bytes / tariff.GB_BYTES).alias("volume_gb"),
    )


def compute_run_usage(
    tasks_df: DataFrame, job_history_df: DataFrame, prices_df: DataFrame, now: datetime
) -> DataFrame:
    """Union resource, transfer and query usage into the usage table schema, with `now` as the registry timestamp."""
    usage_dfs = [
        compute_resource_usage(tasks_df, prices_df, now),
        compute_transfer_usage(tasks_df),
        compute_query_job_usage(tasks_df, job_history_df),
    ]
    return (
        union_all(usage_dfs)
        .withColumns(
            {
                "job_id": coalesce("job_id", lit(PLACEHOLDER_JOB_ID)),
                "registry_timestamp": timestamp_literal(now),
            }
        )
        .select(*USAGE.columns)
    )


def sandbox_jobs(job_history_df: DataFrame, backend_emails: Sequence[str]) -> DataFrame:
    """Return completed jobs from non-backend accounts, with `billed_bytes` added. Copy jobs are not billed."""
    billed_bytes = zeroifnull(
        when(col("job_type") != "copy", col("total_bytes_billed"))
    )
    completed_df = job_history_df.filter(
        (col("state") == "done") & ~col("user_email").isin(*backend_emails)
    )
    return completed_df.withColumn("billed_bytes", billed_bytes)


def compute_sandbox_usage(jobs_df: DataFrame) -> DataFrame:
    """Return a query usage row for each sandbox job, plus a storage row if it wrote a non-temporary table."""

    def build_usage_struct(
        resource_id: int,
        location_col: str,
        start_col: str,
        end_col: str,
        bytes_col: str,
    ) -> Column:
        return struct(
            col(location_col).alias("location"),
            _resource_id_column(resource_id),
            col(start_col).alias("start_timestamp"),
            col(end_col).alias("end_timestamp"),
            col(bytes_col).alias("total_bytes"),
        )

    query_usage = build_usage_struct(
        tariff.QUERY_RESOURCE_ID, "location", "created", "ended", "billed_bytes"
    )
    storage_usage = build_usage_struct(
        tariff.TABLE_STORAGE_RESOURCE_ID,
        "table_info.location",
        "table_info.created",
        "table_info.expires",
        "table_info.num_bytes",
    )
    is_temporary = col("destination").startswith(TEMPORARY_PREFIX) & (
        length("destination") == TEMPORARY_LENGTH
    )
    has_persistent_table = all_not_null("destination", "table_info") & ~is_temporary
    usage_structs = when(
        has_persistent_table, array(query_usage, storage_usage)
    ).otherwise(array(query_usage))
    return jobs_df.select("job_id", "user_email", inline(usage_structs)).distinct()


def compute_daily_query_totals(jobs_df: DataFrame) -> DataFrame:
    """Deduplicate sandbox jobs and aggregate job count and billed bytes by day and user email. Supports streaming."""
    return (
        jobs_df.select("job_id", "user_email", "created", "billed_bytes")
        .dropDuplicates(["job_id"])
        .groupBy(col("created").cast("date").alias("usage_date"), "user_email")
        .agg(
            count("*").alias("n_jobs"),
            F.sum("billed_bytes").alias("billed_bytes"),
            F.max("created").alias("last_created"),
        )
    )


def compute_daily_storage(
    usage_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the sandbox table count and stored bytes per user email at each midnight in the date range.

    Each table produces two delta events rather than one row per day. The deltas are summed by user email and
    day, so the size of each window partition in the running total is bounded by the length of the range.
    """

    def ceil_to_date(timestamp_col: str) -> Column:
        return date_add(
            (col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
        )

    def build_delta_event(day: Column, sign: int) -> Column:
        return struct(
            day.alias("day"),
            lit(sign).alias("tables"),
            (col("total_bytes") * sign).alias("bytes"),
        )

    valid_from = greatest(ceil_to_date("start_timestamp"), lit(start_date))
    valid_to = least(ceil_to_date("end_timestamp"), date_add(lit(end_date), 1))
    user_window = Window.partitionBy("user_email").orderBy("day")
    intervals_df = (
        usage_df.filter(
            (col("resource_id") == tariff.TABLE_STORAGE_RESOURCE_ID)
            & (valid_from < valid_to)
        )
        .select(
            "user_email",
            inline(
                array(build_delta_event(valid_from, 1), build_delta_event(valid_to, -1))
            ),
        )
        .groupBy("user_email", "day")
        .agg(F.sum("tables").alias("tables"), F.sum("bytes").alias("bytes"))
        .select(
            "user_email",
            "day",
            datediff(lead("day").over(user_window), "day").alias("n_days"),
            F.sum("tables").over(user_window).alias("n_tables"),
            F.sum("bytes").over(user_window).alias("stored_bytes"),
        )
        .filter(col("n_tables") > 0)
    )
    return intervals_df.withColumn(
        "offset", explode(sequence(lit(0), col("n_days") - 1))
    ).select(
        "user_email",
        date_add("day", "offset").alias("usage_date"),
        "n_tables",
        "stored_bytes",
    )
