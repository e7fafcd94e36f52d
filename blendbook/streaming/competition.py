"""Streaming jobs for the competition: run requests, messages, deliveries and live scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from blendbook.functions import losses
from blendbook.operators import messages, participants, requests, scoring
from blendbook.operators.blending import ROUND_KEY
from blendbook.operators.guards import filter_by_batch_keys
from blendbook.operators.participants import ENTRY_KEY
from blendbook.operators.requests import REQUEST_KEY
from blendbook.plans.selections import get_live_predictions
from blendbook.session import run_concurrently, materialize
from blendbook.sources.schemas import OBJECTS, TARGETS, TASKS, Table
from blendbook.sources.warehouse import MicroBatch, Warehouse
from blendbook.streaming.runner import (
    await_all,
    upsert_and_compact,
    append_stream,
    start,
    read_table_or_empty,
)

NOTIFICATIONS = "notifications"
TRIGGERED_RUNS = "triggered_runs"
FAILED_REQUESTS = "failed_requests"
USER_ARRIVALS = "user_arrivals"
ROUND_PROGRESS = "round_progress"
REQUEST_STATUSES = Table(
    "request_statuses",
    {
        "dag_id": "string",
        "run_id": "string",
        "n_requests": "bigint",
        "n_valid": "bigint",
        "user_id": "string",
        "status": "string",
    },
    key=REQUEST_KEY,
    optional=("user_id",),
)
LIVE_SCORES = Table(
    "live_scores",
    {
        "challenge": "string",
        "user_id": "string",
        "n_matched": "bigint",
        "last_obs_date": "date",
        "log_loss": "double",
    },
    key=ENTRY_KEY,
)


def request_queue_drain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    active: bool = True,
    interval: str | None = None,
) -> DataFrame:
    """Drain the queue of run requests, and return the status of every run that was ever requested.

    Each valid new run is recorded once in `triggered_runs` with its configuration, for the scheduler to
    pick up. The other requests are written to `failed_requests`. If `active` is False, nothing is consumed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def process_requests(new_requests: DataFrame, batch: MicroBatch) -> None:
        new_requests = materialize(new_requests)
        previous_statuses = warehouse.table(REQUEST_STATUSES)
        tasks = warehouse.table(TASKS)
        statuses = materialize(
            requests.compute_run_statuses(
                new_requests, previous_statuses, tasks, warehouse.challenges.names
            )
        )
        runs_to_trigger = statuses.filter("starts_now").select(
            *REQUEST_KEY, "user_id", "configuration"
        )
        run_concurrently(
            spark,
            lambda: warehouse.append(TRIGGERED_RUNS, runs_to_trigger, batch),
            lambda: warehouse.append(
                FAILED_REQUESTS, requests.failed_requests(new_requests, statuses), batch
            ),
        )
        # Write the statuses last, because a replay must read the same statuses that this batch started from.
        upsert_and_compact(warehouse, REQUEST_STATUSES, statuses, REQUEST_KEY, batch)

    if active:
        queue = requests.read_requests(warehouse.stream(OBJECTS))
        await_all(
            start(warehouse, REQUEST_STATUSES.name, queue, process_requests, interval)
        )
    return warehouse.table(REQUEST_STATUSES)


def notification_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Decode sign-up and submission messages as they arrive. Malformed messages are kept and flagged."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return append_stream(
        warehouse,
        NOTIFICATIONS,
        messages.decode_messages(warehouse.stream(OBJECTS)),
        interval,
    )


def stream_round_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each round's total and on-time delivery counts as prediction files arrive."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    arrivals = participants.get_first_delivery_times(warehouse.stream(OBJECTS))

    def update_round_progress(updates: DataFrame, batch: MicroBatch) -> None:
        updates = materialize(updates)
        upsert_and_compact(
            warehouse, USER_ARRIVALS, updates, [*ROUND_KEY, "user_id"], batch
        )
        # A late file can make a user's first arrival time earlier, so the affected rounds are recomputed.
        affected_arrivals = filter_by_batch_keys(
            warehouse.table(USER_ARRIVALS),
            updates.select(*ROUND_KEY).distinct(),
            ROUND_KEY,
        )
        upsert_and_compact(
            warehouse,
            ROUND_PROGRESS,
            participants.round_progress(affected_arrivals),
            ROUND_KEY,
            batch,
        )

    await_all(
        start(warehouse, ROUND_PROGRESS, arrivals, update_round_progress, interval)
    )
    return read_table_or_empty(
        warehouse, ROUND_PROGRESS, participants.round_progress(arrivals)
    )


def stream_live_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Update each user's live log-loss as the targets for their earlier predictions arrive."""
    warehouse = Warehouse(spark, data_dir, output_dir)

    def update_scores(targets: DataFrame, batch: MicroBatch) -> None:
        targets = scoring.binary(targets).filter(
            col("challenge").isin(warehouse.challenges.binary)
        )
        # Collect the batch's challenges and date range as literals, so that predicate pushdown skips other predictions.
        challenges, min_date, max_date = targets.agg(
            collect_set("challenge"), F.min("obs_date"), F.max("obs_date")
        ).first()
        predictions = get_live_predictions(warehouse, challenges).filter(
            col("obs_date").between(min_date, max_date)
        )
        batch_scores = materialize(
            scoring.binary_pairs(predictions, targets)
            .groupBy(*ENTRY_KEY)
            .agg(
                F.sum("copies").alias("n_matched"),
                F.max("obs_date").alias("last_obs_date"),
                scoring.mean_loss(losses.log_loss).alias("log_loss"),
            )
        )
        merged_scores = (
            batch_scores.unionByName(
                filter_by_batch_keys(
                    warehouse.table(LIVE_SCORES), batch_scores, ENTRY_KEY
                )
            )
            .groupBy(*ENTRY_KEY)
            .agg(
                F.sum("n_matched").alias("n_matched"),
                F.max("last_obs_date").alias("last_obs_date"),
                losses.weighted_mean(col("log_loss"), col("n_matched")).alias(
                    "log_loss"
                ),
            )
        )
        upsert_and_compact(warehouse, LIVE_SCORES, merged_scores, ENTRY_KEY, batch)

    await_all(
        start(
            warehouse,
            LIVE_SCORES.name,
            warehouse.stream(TARGETS),
            update_scores,
            interval,
        )
    )
    return warehouse.table(LIVE_SCORES)
