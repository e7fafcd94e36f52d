"""Streaming jobs for billing and metering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from blendbook import settings
from blendbook.operators import balances, charges, costing, metering, resources
from blendbook.operators.guards import filter_by_batch_keys
from blendbook.session import materialize
from blendbook.sources.schemas import LEDGER, PRICES, TASKS, USAGE, WAREHOUSE_JOBS
from blendbook.sources.warehouse import MicroBatch, Warehouse
from blendbook.streaming.runner import (
    await_all,
    upsert_and_compact,
    upsert_stream,
    append_stream,
    start,
    read_table_or_empty,
)

RUN_CHARGES = "streamed_run_charges"
UNPRICED_USAGE = "unpriced_usage"
LIVE_BALANCES = "live_balances"
SANDBOX_DAYS = "sandbox_daily_totals"
RESOURCE_LIFETIMES = "resource_lifetimes"


def stream_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Post incoming usage to the ledger as one row per run, updating it as late data arrives.

    The streaming state holds the unrounded total, so a run is rounded once regardless of how its rows are split
    across batches. Runs posted by another job are skipped, and rows without a price are quarantined in
    `unpriced_usage`. Returns the runs that this stream has posted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    priced_usage = costing.price_usage(warehouse.stream(USAGE), warehouse.table(PRICES))
    totals = charges.whole_run_charges(priced_usage)
    key = list(LEDGER.key)

    def claim_and_upsert(updates: DataFrame, batch: MicroBatch) -> None:
        claimed_runs = filter_by_batch_keys(
            read_table_or_empty(warehouse, RUN_CHARGES, totals), updates, key
        )
        posted_by_other_jobs = filter_by_batch_keys(
            warehouse.table(LEDGER), updates, key
        ).join(claimed_runs, key, "anti")
        pending_charges = materialize(updates.join(posted_by_other_jobs, key, "anti"))
        # Claim the runs first, so that a replay of this batch can identify its own ledger rows.
        upsert_and_compact(warehouse, RUN_CHARGES, pending_charges, key, batch)
        warehouse.upsert(
            LEDGER,
            charges.to_ledger_rows(pending_charges, charges.RUN_WORKFLOW),
            key,
            batch,
        )

    def post_charges(updates: DataFrame, batch: MicroBatch) -> None:
        warehouse.atomically(
            LEDGER, partial(claim_and_upsert, materialize(updates), batch)
        )

    def quarantine_unpriced(unpriced_usage: DataFrame, batch: MicroBatch) -> None:
        warehouse.append(UNPRICED_USAGE, unpriced_usage, batch)

    await_all(
        start(warehouse, RUN_CHARGES, totals, post_charges, interval),
        start(
            warehouse,
            UNPRICED_USAGE,
            priced_usage.filter(~charges.is_chargeable()),
            quarantine_unpriced,
            interval,
        ),
    )
    return read_table_or_empty(warehouse, RUN_CHARGES, totals)


def stream_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Incrementally update each user's credit and wallet balances as ledger rows arrive.

    When a row is replaced, e.g. by `stream_ledger` or `ledger_late_usage_merge`, the old row is retracted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    sign = col("sign")
    sort_key = struct("transaction_timestamp", "workflow_id")
    latest, latest_retracted = (
        F.max(when(sign == value, sort_key)) for value in (1, -1)
    )
    totals = (
        warehouse.changes(LEDGER)
        .withColumn("amount", col("amount") * sign)
        .groupBy("user_id")
        .agg(
            *balances.balance_totals(),
            F.sum(sign).alias("n_transactions"),
            # Once the latest row is retracted, the state cannot identify the new latest, so it is looked up in the ledger.
            when(~latest.eqNullSafe(latest_retracted), latest["workflow_id"]).alias(
                "last_workflow_id"
            ),
        )
    )

    def upsert_balances(updates: DataFrame, batch: MicroBatch) -> None:
        updates = materialize(updates)
        unresolved = updates.filter(col("last_workflow_id").isNull())
        if not unresolved.isEmpty():
            lookup = (
                filter_by_batch_keys(warehouse.table(LEDGER), unresolved, ["user_id"])
                .groupBy("user_id")
                .agg(F.max(sort_key)["workflow_id"].alias("looked_up"))
            )
            resolved_id = coalesce("last_workflow_id", "looked_up")
            updates = (
                updates.join(lookup, "user_id", "left")
                .withColumn("last_workflow_id", resolved_id)
                .drop("looked_up")
            )
        upsert_and_compact(warehouse, LIVE_BALANCES, updates, ["user_id"], batch)

    await_all(start(warehouse, LIVE_BALANCES, totals, upsert_balances, interval))
    return read_table_or_empty(warehouse, LIVE_BALANCES, totals)


def stream_sandbox_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Maintain each user's daily sandbox job count and billed bytes, deduplicating repeated jobs."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    jobs = metering.sandbox_jobs(
        warehouse.stream(WAREHOUSE_JOBS), settings.BACKEND_EMAILS
    )
    return upsert_stream(
        warehouse,
        SANDBOX_DAYS,
        metering.compute_daily_query_totals(jobs),
        ["usage_date", "user_email"],
        interval,
    )


def stream_resource_uptime(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Record the lifetime of each machine or disk once both its create and delete tasks have arrived."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return append_stream(
        warehouse,
        RESOURCE_LIFETIMES,
        resources.compute_completed_lifetimes(warehouse.stream(TASKS)),
        interval,
    )
