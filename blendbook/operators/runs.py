"""Run-level start times, outcomes and retries, derived from the scheduler's task log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    greatest,
    lit,
    make_dt_interval,
    pmod,
    regexp_replace,
    size,
    sort_array,
    when,
    zeroifnull,
)

from blendbook.functions.logic import all_not_null
from blendbook.functions.parsing import null_if_empty
from blendbook.functions.times import run_id, timestamp_literal, week_start
from blendbook.operators.joins import lookup_join
from blendbook.operators.ordered import with_running_totals

RUN_KEY = ("dag_id", "run_id", "user_id")
PARAMETERS_TASK = "publish-run-parameters"
# The smallest machine type has a price in every zone, including a zero price in the "unknown" placeholder zone.
BASE_MACHINE = 1
NO_ZONE = "no zone"


def workflow_suffix(mode: str) -> str:
    """Return the suffix after the challenge in the name of a 'user' (submission) or 'inference' workflow."""
    return f"_{mode}_job"


def _exhausted_zone() -> Column:
    return null_if_empty(col("xcom.exhausted_zone"))


def _quota_zone() -> Column:
    return null_if_empty(col("xcom.quota_exceeded_zone"))


def _lacked_capacity() -> Column:
    return coalesce(_exhausted_zone(), _quota_zone()).isNotNull()


def _is_unfinished() -> Column:
    """Return an aggregate expression that is true if any task is running or has not started."""
    return bool_or(coalesce("state", lit("running")) == "running")


def compute_run_progress(tasks: DataFrame) -> DataFrame:
    """Flag whether each user's run has `finished`, even in failure. Workflows sharing a run id are billed as one."""
    return tasks.groupBy("user_id", "run_id").agg((~_is_unfinished()).alias("finished"))


def filter_finished_run_tasks(tasks: DataFrame, run_progress: DataFrame) -> DataFrame:
    return tasks.join(run_progress.filter("finished"), ["user_id", "run_id"], "semi")


def get_start_times(tasks: DataFrame) -> DataFrame:
    """Return the earliest task start time for each run that has started."""
    return (
        tasks.filter(all_not_null("start_date"))
        .groupBy(*RUN_KEY)
        .agg(F.min("start_date").alias("started_at"))
    )


def outcomes(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Return the notification type and recipient email for each submission run.

    A run that lacked capacity is 'suppressed' because its retry will send the notification.
    """
    n_failed = count_if(col("state").isin("failed", "upstream_failed"))
    outcome = (
        when(bool_or(_lacked_capacity()), "suppressed")
        .when(_is_unfinished(), "unfinished")
        .when(n_failed > 0, "user_job_failure")
        .otherwise("user_job_success")
    )
    per_run = (
        tasks.filter(col("dag_id").endswith(workflow_suffix("user")))
        .groupBy(*RUN_KEY)
        .agg(n_failed.alias("n_failed"), outcome.alias("outcome"))
    )
    runs_with_email = lookup_join(
        per_run, users.select("user_id", "user_email"), ["user_id"]
    )
    return runs_with_email.select(*RUN_KEY, "user_email", "n_failed", "outcome")


def find_capacity_failures(tasks: DataFrame, max_retries: int) -> DataFrame:
    """Return runs that lacked capacity and have retries left, with their `failed_zone` and an `exhausted` flag."""

    def get_run_parameter(name: str) -> Column:
        return F.max(when(col("task_id") == PARAMETERS_TASK, col(f"xcom.{name}")))

    return (
        tasks.filter(_lacked_capacity() | (col("task_id") == PARAMETERS_TASK))
        .groupBy(*RUN_KEY)
        .agg(
            F.min(_exhausted_zone()).isNotNull().alias("exhausted"),
            coalesce(F.min(_exhausted_zone()), F.min(_quota_zone())).alias(
                "failed_zone"
            ),
            zeroifnull(get_run_parameter("dag_retries")).alias("retried"),
            get_run_parameter("zone").alias("own_zone"),
        )
        .filter(all_not_null("failed_zone") & (col("retried") < max_retries))
    )


def _get_latest_run_id_times(existing_run_ids: DataFrame, now: datetime) -> DataFrame:
    """Return each user's latest timestamp after `now` that is encoded in `existing_run_ids`."""
    timestamp_pattern = r"(?s)^.*-([0-8]\d{3})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
    timestamp = regexp_replace(
        "run_id", timestamp_pattern, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    return (
        existing_run_ids.filter(
            col("run_id").rlike(timestamp_pattern)
            & (timestamp > timestamp_literal(now))
        )
        .groupBy(regexp_replace("run_id", r"-\d{14}\z", "").alias("user_id"))
        .agg(F.max(timestamp).alias("latest"))
    )


def retries(
    failed_runs: DataFrame,
    existing_run_ids: DataFrame,
    prices: DataFrame,
    now: datetime,
) -> DataFrame:
    """Build a retry run for each capacity failure.

    A run that exceeded a quota stays in its zone. Runs from an exhausted zone are distributed across the other
    zones by a hash of their run key. Each user's new run ids increment by one second, starting after `now` or
    after their latest id in `existing_run_ids`, whichever is later.
    """
    zones = prices.filter(
        (col("resource_id") == BASE_MACHINE) & (col("zone") != NO_ZONE)
    ).agg(sort_array(collect_set("zone")))
    numbered_runs = with_running_totals(
        failed_runs, ["user_id"], ["run_id", "dag_id"], {"number": lit(1)}
    ).withColumn("other_zones", array_remove(zones.scalar(), col("failed_zone")))
    zone_index = pmod(F.hash(*RUN_KEY), greatest(size("other_zones"), lit(1)))
    requested_at = coalesce("latest", timestamp_literal(now)) + make_dt_interval(
        secs=col("number")
    )
    return lookup_join(
        numbered_runs, _get_latest_run_id_times(existing_run_ids, now), ["user_id"]
    ).select(
        *RUN_KEY,
        when(col("exhausted"), "exhausted").otherwise("quota").alias("reason"),
        "failed_zone",
        (col("retried") + 1).alias("dag_retries"),
        when(col("exhausted"), get("other_zones", zone_index))
        .otherwise(col("own_zone"))
        .alias("zone"),
        run_id(col("user_id"), requested_at).alias("new_run_id"),
    )


def compute_shortage_rates(tasks: DataFrame) -> DataFrame:
    """Count VM creation attempts, failures and capacity shortages per zone and week."""
    task_id = col("task_id")
    attempts = tasks.filter(
        task_id.startswith("create-")
        & task_id.endswith("-vm")
        & col("state").isin("success", "failed")
        & all_not_null("start_date")
    )
    run_zones = tasks.filter(task_id == PARAMETERS_TASK).select(
        "dag_id", "run_id", "xcom.zone"
    )
    return (
        attempts.join(run_zones, ["dag_id", "run_id"], "left")
        .groupBy(
            coalesce("zone", lit("unknown")).alias("zone"),
            week_start("start_date").alias("week_start"),
        )
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("state") == "failed").alias("n_failed"),
            count(_exhausted_zone()).alias("n_exhausted"),
            count(_quota_zone()).alias("n_quota"),
            avg(_lacked_capacity().cast("double")).alias("shortage_rate"),
        )
    )
