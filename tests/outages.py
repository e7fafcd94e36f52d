"""Simulate executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession

POLL_SECONDS = 0.01
JOBS_BETWEEN_FAILURES = 3


def _simulate_executor_loss(context: SparkContext) -> None:
    """Kill the latest task attempt before it reports its result, and unregister all existing shuffle output."""
    scala_context = context._jsc.sc()
    scala_context.killTaskAttempt(
        scala_context.taskScheduler().nextTaskId() - 1, False, "simulated loss"
    )
    scala_context.env().mapOutputTracker().removeOutputsOnExecutor(
        scala_context.env().executorId()
    )


def _inject_executor_failures(context: SparkContext, finished: threading.Event) -> int:
    failure_count, next_failure_job_id = 0, 0
    while not finished.wait(POLL_SECONDS):
        if (
            latest_job_id := max(context.statusTracker().getActiveJobsIds(), default=-1)
        ) >= next_failure_job_id:
            _simulate_executor_loss(context)
            failure_count = failure_count + 1
            next_failure_job_id = latest_job_id + JOBS_BETWEEN_FAILURES
    return failure_count


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss every few Spark jobs in this block, forcing task retries and shuffle recomputation."""
    finished = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(
            _inject_executor_failures, spark.sparkContext, finished
        )
        try:
            yield
        finally:
            finished.set()
    assert failure_count_future.result() > 0
