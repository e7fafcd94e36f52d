"""Billing: price usage, book charges and payments to the ledger, and report on balances."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from blendbook import settings
from blendbook.functions.money import to_money
from blendbook.functions.times import timestamp_literal
from blendbook.operators import balances, charges, costing, runs
from blendbook.operators.guards import ACCEPTED, INCOMPLETE, KEY_CLASH
from blendbook.plans.admission import accepted, admit, book_ledger_entries
from blendbook.session import create_literal_df, materialize
from blendbook.sources.objects import PLATFORM_BUCKET, filter_by_prefix
from blendbook.sources.schemas import (
    LEDGER,
    OBJECTS,
    PRICES,
    SANDBOX_USAGE,
    TASKS,
    USAGE,
    USERS,
)
from blendbook.sources.warehouse import Warehouse

BALANCES_TABLE = "user_balances"


def _load_priced_usage(warehouse: Warehouse) -> DataFrame:
    return costing.price_usage(warehouse.table(USAGE), warehouse.table(PRICES))


def _load_priced_sandbox_usage(warehouse: Warehouse) -> DataFrame:
    return costing.price_sandbox_usage(
        warehouse.table(SANDBOX_USAGE), warehouse.table(PRICES)
    )


def book_new_usage(warehouse: Warehouse) -> DataFrame:
    """Validate and book charges for usage after the watermarks, saving the earliest watermark as write metadata."""
    saved_watermark = warehouse.note(LEDGER, "booked_until")
    watermarks = charges.read_watermarks(
        warehouse.table(LEDGER),
        datetime.fromisoformat(saved_watermark) if saved_watermark else None,
    )
    usage = _load_priced_usage(warehouse).filter(
        col("registry_timestamp") > timestamp_literal(watermarks.runs)
    )
    sandbox = _load_priced_sandbox_usage(warehouse).filter(
        col("start_timestamp") > timestamp_literal(watermarks.sandbox)
    )
    candidates = charges.run_charges(usage).unionByName(
        charges.sandbox_charges(sandbox, warehouse.table(USERS))
    )
    return admit(warehouse, LEDGER, candidates, booked_until=min(watermarks))


def refresh_balances(warehouse: Warehouse) -> DataFrame:
    """Rebuild the balances table atomically, so a slower concurrent run cannot overwrite it with stale data."""

    def rebuild() -> DataFrame:
        return warehouse.replace(
            BALANCES_TABLE,
            balances.current_balances(warehouse.table(USERS), warehouse.table(LEDGER)),
        )

    return warehouse.atomically(BALANCES_TABLE, rebuild)


def usage_costing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the platform cost and billable amount for each metered usage row."""
    priced = _load_priced_usage(Warehouse(spark, data_dir, output_dir))
    return priced.select(*USAGE.key, "currency", "cloud_cost", "cloud_billable")


def sandbox_costing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price every sandbox query and stored table, once per account with a matching email address."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    priced = costing.with_user_ids(
        _load_priced_sandbox_usage(warehouse), warehouse.table(USERS)
    )
    return priced.select(
        *SANDBOX_USAGE.key,
        "price_zone",
        "user_id",
        "currency",
        "cloud_cost",
        "cloud_billable",
    )


def ledger_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book usage after the ledger's watermarks, with one charge per run and per sandbox day.

    Returns every charge with its status. Charges marked 'incomplete' (missing price or account) or 'key_clash'
    are quarantined without blocking the others. Late-arriving usage behind the watermark is handled by
    `ledger_late_usage_merge`.
    """
    validated = book_new_usage(Warehouse(spark, data_dir, output_dir))
    verdict = col("verdict")
    status = (
        when(verdict == ACCEPTED, charges.BOOKED)
        .when(verdict == INCOMPLETE, INCOMPLETE)
        .otherwise(KEY_CLASH)
    )
    return validated.select(
        *LEDGER.key,
        "workflow_type",
        "currency",
        "transaction_timestamp",
        "amount",
        status.alias("status"),
    )


def billing_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scheduled_at: datetime | None = None,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Book new usage, then refresh every user's credits and wallet. Scheduled every ten minutes.

    A run more than an hour behind schedule skips booking, so a backlog of runs clears quickly. Balances
    are rebuilt from the stored ledger, so it is safe to restart between the two writes.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if scheduled_at and now - scheduled_at > settings.BILLING_GRACE:
        booked = create_literal_df(spark, [], LEDGER.ddl)
    else:
        booked = accepted(book_new_usage(warehouse))
    user_totals = booked.groupBy("user_id").agg(
        count("*").alias("n_booked"), F.sum("amount").alias("charged")
    )
    return (
        refresh_balances(warehouse)
        .join(user_totals, "user_id", "left")
        .select(
            "user_id",
            zeroifnull("n_booked").alias("n_booked"),
            to_money("charged").alias("charged"),
            "credits",
            "wallet",
        )
    )


def credits_wallet_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of every account's spendable credits and prize wallet from the ledger."""
    return refresh_balances(Warehouse(spark, data_dir, output_dir))


def topup_booking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book each incoming payment once as a top-up, and quarantine invalid and duplicate payments."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    payment_files = filter_by_prefix(
        warehouse.table(OBJECTS), "topups/", PLATFORM_BUCKET
    )
    return book_ledger_entries(
        warehouse,
        "payments",
        partial(charges.top_ups, payment_files),
        ["object_name"],
        charges.TOP_UP,
    )


def ledger_late_usage_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprice every run, including late-arriving usage, and upsert new or changed charges into the ledger.

    Returns the changes. The merge is atomic and idempotent.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def merge() -> DataFrame:
        expected_charges = charges.whole_run_charges(_load_priced_usage(warehouse))
        changes = materialize(
            charges.find_charge_upserts(expected_charges, warehouse.table(LEDGER))
        )
        # Deduplicate: a run that appears twice in the ledger produces two changes but needs only one charge.
        warehouse.upsert(
            LEDGER,
            charges.to_ledger_rows(changes, charges.RUN_WORKFLOW).distinct(),
            LEDGER.key,
        )
        return changes

    return warehouse.atomically(LEDGER, merge)


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the ledger against all usage to find missing charges, incorrect amounts and charges without usage."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return charges.reconcile_ledger(
        _load_priced_usage(warehouse),
        _load_priced_sandbox_usage(warehouse),
        warehouse.table(USERS),
        warehouse.table(LEDGER),
    )


def margin_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up cost and revenue by month, resource and zone, with subtotals and the count of unpriced rows."""
    return costing.rollup_margins(
        _load_priced_usage(Warehouse(spark, data_dir, output_dir))
    )


def account_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every ledger row with the user's running credit and wallet balances."""
    return balances.running_balances(
        Warehouse(spark, data_dir, output_dir).table(LEDGER)
    )


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through: date = settings.PERIOD_END,
) -> DataFrame:
    """Return each user's monthly opening credits, top-ups, spending and closing credits, including inactive months."""
    return balances.monthly_balances(
        Warehouse(spark, data_dir, output_dir).table(LEDGER), through
    )


def overdrawn_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the runs that started while the user's credit balance was negative."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    start_times = runs.get_start_times(warehouse.table(TASKS))
    return balances.with_credits_at_start(start_times, warehouse.table(LEDGER)).filter(
        col("credits") < 0
    )
