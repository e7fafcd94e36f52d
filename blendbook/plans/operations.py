"""Operations jobs: notify users of run outcomes, retry failed runs and monitor capacity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blendbook import settings
from blendbook.operators import requests, resources, runs, sketches
from blendbook.plans.admission import enqueue
from blendbook.session import materialize
from blendbook.sources.schemas import OBJECTS, PRICES, TASKS, USERS
from blendbook.sources.warehouse import Warehouse


def run_outcome_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine the user notification for each submission: success, failure or none yet."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return runs.outcomes(warehouse.table(TASKS), warehouse.table(USERS))


def queue_retries(
    warehouse: Warehouse, failures: DataFrame, now: datetime
) -> DataFrame:
    """Enqueue a retry for each capacity failure that doesn't already have one, and return the new retries."""

    def enqueue_new_retries() -> DataFrame:
        objects = warehouse.table(OBJECTS)
        queued_requests = requests.read_requests(objects)
        unretried_failures = failures.join(
            requests.get_retried_runs(objects), ["dag_id", "run_id"], "anti"
        )
        existing_run_ids = queued_requests.select("run_id").union(
            warehouse.table(TASKS).select("run_id")
        )
        retries = materialize(
            runs.retries(
                unretried_failures, existing_run_ids, warehouse.table(PRICES), now
            )
        )
        enqueue(
            warehouse,
            "retries",
            materialize(requests.build_retry_configurations(retries, queued_requests)),
            now,
        )
        return retries

    return warehouse.atomically(OBJECTS, enqueue_new_retries)


def retry_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.NOW,
    max_retries: int = settings.MAX_RETRIES,
) -> DataFrame:
    """Enqueue one retry for each run that failed for lack of capacity or quota and has retries left.

    Each retry gets a run ID not already in the queue or task log, and inherits the original request's full configuration.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return queue_retries(
        warehouse, runs.find_capacity_failures(warehouse.table(TASKS), max_retries), now
    )


def leaked_resources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Find VMs and disks that have exceeded the training time limit without being deleted."""
    return resources.find_leaked_resources(
        Warehouse(spark, data_dir, output_dir).table(TASKS),
        now,
        settings.TRAINING_TIME_LIMIT,
    )


def zone_peak_concurrency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Return each zone's peak number of concurrent VMs and when it occurred, for sizing quotas."""
    return resources.compute_peak_concurrency(
        Warehouse(spark, data_dir, output_dir).table(TASKS), now
    )


def zone_exhaustion_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the rate of VM creation failures caused by capacity or quota exhaustion, per zone and week."""
    return runs.compute_shortage_rates(
        Warehouse(spark, data_dir, output_dir).table(TASKS)
    )


def approx_task_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate typical and worst-case durations of each task, for setting timeouts."""
    return sketches.estimate_task_durations(
        Warehouse(spark, data_dir, output_dir).table(TASKS)
    )
