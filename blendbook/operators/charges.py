"""Convert priced usage and payments to ledger rows, and reconcile the ledger against usage."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when

from blendbook import settings
from blendbook.functions.logic import is_finite, is_true, all_not_null
from blendbook.functions.money import MONEY_TYPE, charge
from blendbook.functions.parsing import (
    json_number,
    json_string,
    parse_json_object,
    parse_timestamp,
)
from blendbook.functions.times import timestamp_literal
from blendbook.operators.costing import with_user_ids
from blendbook.operators.guards import filter_by_batch_keys
from blendbook.operators.joins import lookup_join
from blendbook.session import materialize
from blendbook.sources.schemas import LEDGER

# Workflow and transaction types of the ledger.
RUN_WORKFLOW = "user-job"
SANDBOX_WORKFLOW = "bq-sandbox"
TOP_UP = "top-up"
PRIZE = "prize"
CLOUD_COST = "cloud-cost"

BOOKED = "booked"
INITIAL_WATERMARK = datetime(2000, 1, 1)


class Watermarks(NamedTuple):
    """Timestamps up to which run usage and sandbox usage have been booked."""

    runs: datetime
    sandbox: datetime


def _latest_transaction_time(condition: Column) -> Column:
    return F.max(when(condition, col("transaction_timestamp")))


def read_watermarks(ledger: DataFrame, since: datetime | None = None) -> Watermarks:
    """Read both watermarks in one pass. Using them as literals lets the usage scans skip old files.

    `since` is a known lower bound for both watermarks, which lets this scan skip old ledger files too.
    """
    workflow_type = col("workflow_type")
    recent_entries = (
        ledger.filter(col("transaction_timestamp") >= timestamp_literal(since))
        if since
        else ledger
    )
    runs, sandbox = recent_entries.agg(
        _latest_transaction_time(~workflow_type.isin(SANDBOX_WORKFLOW, TOP_UP, PRIZE)),
        _latest_transaction_time(workflow_type == SANDBOX_WORKFLOW),
    ).first()
    if since and since > INITIAL_WATERMARK and not (runs and sandbox):
        return read_watermarks(ledger)
    return Watermarks(runs or INITIAL_WATERMARK, sandbox or INITIAL_WATERMARK)


def to_ledger_rows(df: DataFrame, workflow_type: str) -> DataFrame:
    """Conform rows with a key, timestamp and amount to the ledger schema, using the workflow type's defaults."""
    is_cost = workflow_type in (RUN_WORKFLOW, SANDBOX_WORKFLOW)
    defaults = {
        "workflow_type": lit(workflow_type),
        "currency": lit(settings.CURRENCY),
        "external_transaction_id": lit(None).cast("string"),
        "transaction_side": lit(not is_cost),
        "transaction_type": lit(CLOUD_COST if is_cost else workflow_type),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols).select(*LEDGER.columns)


def run_charges(priced_usage: DataFrame) -> DataFrame:
    """Aggregate usage into one ledger row per run, currency and metering timestamp."""
    totals = priced_usage.groupBy(
        *LEDGER.key,
        "currency",
        col("registry_timestamp").alias("transaction_timestamp"),
    ).agg(charge(F.sum("cloud_billable")).alias("amount"))
    return to_ledger_rows(totals, RUN_WORKFLOW)


def _daily_sandbox_usage(priced_usage: DataFrame, users: DataFrame) -> DataFrame:
    """Sum sandbox usage per email and day. Aggregating before the user join avoids skew from heavy users."""
    daily_usage = priced_usage.groupBy(
        "user_email", col("start_timestamp").cast("date").alias("day"), "currency"
    ).agg(
        F.sum("cloud_billable").alias("cloud_billable"),
        F.min("start_timestamp").alias("first_start"),
        F.max("start_timestamp").alias("last_start"),
    )
    workflow_id = concat(lit("bq_sandbox-"), col("day").cast("string"))
    return with_user_ids(daily_usage, users).withColumn("workflow_id", workflow_id)


def sandbox_charges(priced_usage: DataFrame, users: DataFrame) -> DataFrame:
    """Build one ledger row per account, day and currency, timestamped at the start of the day's last job."""
    totals = (
        _daily_sandbox_usage(priced_usage, users)
        .groupBy(*LEDGER.key, "currency")
        .agg(
            F.max("last_start").alias("transaction_timestamp"),
            charge(F.sum("cloud_billable")).alias("amount"),
        )
    )
    return to_ledger_rows(totals, SANDBOX_WORKFLOW)


def is_chargeable() -> Column:
    """Check that a priced usage row has a finite billable amount in the ledger's currency."""
    return is_true(is_finite("cloud_billable") & (col("currency") == settings.CURRENCY))


def whole_run_charges(priced_usage: DataFrame) -> DataFrame:
    """Sum each run's chargeable rows into one charge, rounding only the total. Supports streaming input."""
    return (
        priced_usage.filter(is_chargeable())
        .groupBy(*LEDGER.key)
        .agg(
            count("*").alias("n_rows"),
            F.max("registry_timestamp").alias("transaction_timestamp"),
            charge(F.sum("cloud_billable")).alias("amount"),
        )
    )


def find_charge_upserts(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return whole-run charges that are missing from the ledger ('insert') or differ in amount ('update')."""
    booked_charges = ledger.select(
        *LEDGER.key, "workflow_type", col("amount").alias("old_amount")
    )
    action = when(col("old_amount").isNull(), "insert").when(
        (col("workflow_type") == RUN_WORKFLOW) & (col("old_amount") != col("amount")),
        "update",
    )
    return (
        charges.join(booked_charges, list(LEDGER.key), "left")
        .select(
            *LEDGER.key,
            action.alias("action"),
            "old_amount",
            "amount",
            "transaction_timestamp",
        )
        .filter(all_not_null("action", "amount"))
    )


def reconcile_ledger(
    priced_usage: DataFrame,
    priced_sandbox_usage: DataFrame,
    users: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Find discrepancies between the ledger and usage: 'wrong_amount', 'orphan' charges and 'lost' usage.

    Unbooked usage is reported as lost once the ledger's watermark reaches it. Until then it is pending.
    """
    join_key = [*LEDGER.key, "workflow_type"]
    is_billable = col("cloud_billable").isNotNull()

    def compute_expected_charges(
        usage: DataFrame, workflow_type: str, timestamp_col: str
    ) -> DataFrame:
        watermark = ledger.filter(col("workflow_type") == workflow_type).agg(
            F.max("transaction_timestamp")
        )
        totals = usage.groupBy(*LEDGER.key).agg(
            charge(F.sum("cloud_billable")).alias("expected"),
            F.min(timestamp_col).alias("first_used"),
        )
        return totals.withColumns(
            {
                "workflow_type": lit(workflow_type),
                "overtaken": col("first_used") <= watermark.scalar(),
            }
        )

    daily_usage = _daily_sandbox_usage(
        priced_sandbox_usage.filter(is_billable), users
    ).filter(all_not_null("user_id"))
    expected_charges = compute_expected_charges(
        priced_usage.filter(is_billable), RUN_WORKFLOW, "registry_timestamp"
    ).unionByName(
        compute_expected_charges(daily_usage, SANDBOX_WORKFLOW, "first_start")
    )
    booked_charges = ledger.filter(
        col("workflow_type").isin(RUN_WORKFLOW, SANDBOX_WORKFLOW)
    ).select(*join_key, col("amount").alias("booked"))
    finding = (
        when(col("expected") != col("booked"), "wrong_amount")
        .when(col("first_used").isNull(), "orphan")
        .when(col("booked").isNull() & col("overtaken"), "lost")
    )
    return (
        expected_charges.join(booked_charges, join_key, "full")
        .select(*join_key, "expected", "booked", finding.alias("finding"))
        .filter(all_not_null("finding"))
    )


def top_ups(payment_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parse payment files and set each one's `status` to 'invalid', 'duplicate' or 'booked' (to be booked).

    Payments are deduplicated by user and timestamp, keeping the earliest delivery.
    """
    payment_schema = "transaction_id: variant, user_id: variant, amount: variant, currency: variant, t_timestamp: variant"
    paid_at = parse_timestamp(json_string(col("payment.t_timestamp")))
    payment_cols = {
        "user_id": json_string(col("payment.user_id")),
        "workflow_id": concat(lit("topup-"), paid_at.cast("string")),
        "currency": json_string(col("payment.currency")),
        "external_transaction_id": json_string(col("payment.transaction_id")),
        "transaction_timestamp": paid_at,
        "amount": json_number(col("payment.amount"), MONEY_TYPE),
    }
    payments = materialize(
        payment_files.select(
            "object_name",
            "updated",
            parse_json_object(col("content"), payment_schema).alias("payment"),
        )
        .withColumns(payment_cols)
        .drop("payment")
    )

    is_valid = all_not_null(*payment_cols)
    first_deliveries = (
        payments.filter(is_valid)
        .groupBy(*LEDGER.key)
        .agg(F.min(struct("updated", "object_name"))["object_name"].alias("to_book"))
        .join(
            filter_by_batch_keys(ledger, payments, LEDGER.key), list(LEDGER.key), "anti"
        )
    )
    status = when(~is_valid, "invalid").when(
        col("object_name") == col("to_book"), BOOKED
    )
    return lookup_join(payments, first_deliveries, LEDGER.key).select(
        "object_name",
        *(when(is_valid, col(name)).alias(name) for name in payment_cols),
        status.otherwise("duplicate").alias("status"),
    )
