"""Run user scripts concurrently, isolating failures and enforcing timeouts."""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, sha2
from pyspark.sql.types import NumericType

from blendbook.models.features import filled_sql
from blendbook.operators.user_sql import Sandbox
from blendbook.session import run_concurrently, create_literal_df, new_scratch_folder
from blendbook.sources.files import FileSystemClient

# Table name that submitted scripts use to query the panel.
PANEL_TABLE = "panel"
MAX_CONCURRENT_SCRIPTS = 32
SCRIPTS_PER_FETCH = 4096
POLL_SECONDS = 0.5
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

OK = "ok"
SQL_FAILED = "sql_failed"
TIMEOUT = "timeout"

RUNS_SCHEMA = "script_id string, columns array<string>, status string, error string, seconds double"
INPUT_ROWS_SCHEMA = (
    "script_id string, draw bigint, obs_date date, ticker string, values array<double>"
)


class ModelInputs(NamedTuple):
    """Results of running user scripts against the panel.

    `runs` has one row per script with the names of its numeric `columns`, its `status`, `error` and `seconds`.
    `rows` has the output of all scripts, with the imputed `values` of those columns and a pseudorandom `draw`.
    """

    runs: DataFrame
    rows: DataFrame


def script_id() -> Column:
    """Hash the script text so that submissions with an identical or null script share one run."""
    return coalesce(sha2("script", 256), lit("none"))


class TimeBudget:
    """Execution time limit for one thread's Spark jobs. Time queued behind other threads' tasks is not counted."""

    def __init__(self, spark_context: SparkContext, timeout: timedelta):
        self._context = spark_context
        self._limit = timeout
        self._group = uuid.uuid4().hex
        self.seconds = 0.0

    @property
    def is_spent(self) -> bool:
        return self.seconds > self._limit.total_seconds()

    def _is_waiting(self) -> bool:
        tracker = self._context.statusTracker()
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(self._group))
        )
        stages = [
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job.status == "RUNNING"
            for stage_id in job.stageIds
        ]
        return bool(stages) and not any(
            stage and stage.numActiveTasks for stage in stages
        )

    def _watch(self, stop_event: threading.Event) -> None:
        poll_time = time.monotonic()
        while not stop_event.wait(POLL_SECONDS):
            previous_poll_time = poll_time
            poll_time = time.monotonic()
            if not self._is_waiting():
                self.seconds += poll_time - previous_poll_time
            # Cancel on every poll: a query runs as several jobs, and the timeout may expire between two of them.
            if self.is_spent:
                self._context.cancelJobGroup(self._group)

    @contextmanager
    def enforced(self) -> Iterator[None]:
        """Apply the time limit to this thread's subsequent jobs. On timeout, cancel them and raise TimeoutError."""
        stop_event = threading.Event()
        self._context.setJobGroup(
            self._group, "A user's script", interruptOnCancel=True
        )
        self._context.setLocalProperty(
            "spark.scheduler.pool", threading.current_thread().name
        )
        threading.Thread(target=self._watch, args=[stop_event], daemon=True).start()
        try:
            yield
        except Exception as error:
            if self.is_spent:
                raise TimeoutError(f"Stopped after {self._limit}.") from error
            raise
        finally:
            stop_event.set()


def _to_model_input(output_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Validate a script's output schema and return its lowercase numeric column names and its model input rows."""
    column_names = [name.lower() for name in output_df.columns]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"The script's output has a column name twice: {output_df.columns}."
        )
    aliases = {name: f"c{index}" for index, name in enumerate(column_names)}
    column_types = {
        name: field.dataType for name, field in zip(column_names, output_df.schema)
    }
    for name, expected_type in ("obs_date", "date"), ("ticker", "string"):
        if name not in column_types or column_types[name].typeName() != expected_type:
            raise ValueError(
                f"The script's output has no {expected_type} column named {name}."
            )
    numeric_cols = [
        name for name in column_names if isinstance(column_types[name], NumericType)
    ]
    values_sql = ", ".join(
        filled_sql(f"double({aliases[name]})") for name in numeric_cols
    )
    # Hash the non-numeric columns to force their evaluation, so that an error in any of them fails the script.
    non_numeric_sql = ", ".join(
        f"string({aliases[name]})" for name in column_names if name not in numeric_cols
    )
    return numeric_cols, output_df.toDF(*aliases.values()).selectExpr(
        f"xxhash64(monotonically_increasing_id(), {non_numeric_sql}) AS draw",
        f"{aliases['obs_date']} AS obs_date",
        f"{aliases['ticker']} AS ticker",
        f"CAST(array({values_sql}) AS array<double>) AS values",
    )


def _run_script(
    sandbox: Sandbox,
    folder: str,
    allowance: TimeBudget,
    identity: str,
    script: str | None,
) -> tuple:
    columns, status, error_message = None, OK, None
    try:
        with allowance.enforced():
            columns, model_input_df = _to_model_input(sandbox.run(script))
            model_input_df.withColumn("script_id", lit(identity)).write.parquet(
                f"{folder}/{identity}"
            )
    except (
        PySparkException,
        Py4JJavaError,
        RecursionError,
        TimeoutError,
        ValueError,
    ) as error:
        status = TIMEOUT if isinstance(error, TimeoutError) else SQL_FAILED
        error_message = f"{type(error).__name__}: {error}".strip().splitlines()[0]
    return identity, columns, status, error_message, allowance.seconds


def _stage_panel(panel_df: DataFrame) -> DataFrame:
    """Stage the panel as Parquet, since every script scans it. Sorting by ticker enables data skipping."""
    staging_dir = new_scratch_folder(panel_df.sparkSession)
    panel_df.sortWithinPartitions("ticker").write.options(**SMALL_PAGE_OPTIONS).parquet(
        staging_dir
    )
    return panel_df.sparkSession.read.schema(panel_df.schema).parquet(staging_dir)


def run_scripts(
    submissions_df: DataFrame, panel_df: DataFrame, timeout: timedelta
) -> ModelInputs:
    """Run each distinct submitted `script` against the panel as a Spark query with its own timeout.

    This isolates errors and runaway queries. It does not protect against a script designed to exhaust
    executor memory, which would require a separate cluster.
    """
    spark = submissions_df.sparkSession
    sandbox = Sandbox(_stage_panel(panel_df), PANEL_TABLE)
    runs_dir, rows_dir = (
        FileSystemClient(spark).new_folder(new_scratch_folder(spark)) for _ in range(2)
    )
    scripts_df = submissions_df.select(script_id(), "script").distinct()
    run_script = partial(_run_script, sandbox, rows_dir)
    for batch in batched(scripts_df.toLocalIterator(), SCRIPTS_PER_FETCH):
        tasks = (
            partial(run_script, TimeBudget(spark.sparkContext, timeout), *row)
            for row in batch
        )
        results = run_concurrently(spark, *tasks, at_once=MAX_CONCURRENT_SCRIPTS)
        create_literal_df(spark, results, RUNS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(runs_dir)
    return ModelInputs(
        spark.read.schema(RUNS_SCHEMA).parquet(runs_dir),
        spark.read.schema(INPUT_ROWS_SCHEMA).parquet(
            rows_dir, recursiveFileLookup=True
        ),
    )
