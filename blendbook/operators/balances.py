"""Credit and wallet balances: current, running, monthly and as of the start of a run."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from blendbook.functions.money import (
    credits_change,
    to_money,
    moves_credits,
    signed_amount,
    wallet_change,
)
from blendbook.functions.times import month_start
from blendbook.operators.charges import TOP_UP
from blendbook.operators.joins import union_all
from blendbook.operators.ordered import with_running_totals


def balance_totals() -> list[Column]:
    """Return aggregate expressions that sum ledger rows into spendable credit and prize wallet balances."""
    return [
        to_money(F.sum(credits_change())).alias("credits"),
        to_money(F.sum(wallet_change())).alias("wallet"),
    ]


def current_balances(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each user's credit and wallet balances. The ledger is aggregated to one row per user before the join."""
    totals = ledger.groupBy("user_id").agg(*balance_totals())
    return users.join(totals, "user_id", "left").select(
        "user_id",
        to_money("credits").alias("credits"),
        to_money("wallet").alias("wallet"),
    )


def running_balances(ledger: DataFrame) -> DataFrame:
    """Return each ledger entry with the user's credit and wallet balances after that transaction."""
    entries = ledger.select(
        "user_id",
        "workflow_id",
        "transaction_timestamp",
        signed_amount().alias("signed_amount"),
        moves_credits().alias("moves_credits"),
    )
    sums = {
        "credits_after": when(col("moves_credits"), col("signed_amount")),
        "wallet_after": when(~col("moves_credits"), col("signed_amount")),
    }
    balances = with_running_totals(
        entries, ["user_id"], ["transaction_timestamp", "workflow_id"], sums
    )
    return balances.withColumns({name: to_money(name) for name in sums}).drop(
        "moves_credits"
    )


def monthly_balances(ledger: DataFrame, end_date: date) -> DataFrame:
    """Return each user's monthly credit statements, from their first transaction through the month of `end_date`."""
    last_month = lit(end_date.replace(day=1))
    is_top_up = col("transaction_type") == TOP_UP
    active_months = (
        ledger.withColumn("busy_month", month_start("transaction_timestamp"))
        .filter(moves_credits() & (col("busy_month") <= last_month))
        .groupBy("user_id", "busy_month")
        .agg(
            count("*").alias("n_transactions"),
            to_money(F.sum(when(is_top_up, signed_amount()))).alias("topped_up"),
            to_money(F.sum(when(~is_top_up, -signed_amount()))).alias("spent"),
        )
    )

    # The window runs over one row per active month. Each row is then exploded to forward-fill inactive months.
    month_window = Window.partitionBy("user_id").orderBy("busy_month")
    all_months = active_months.withColumns(
        {
            "closing": to_money(
                F.sum(col("topped_up") - col("spent")).over(month_window)
            ),
            "until": coalesce(
                add_months(lead("busy_month").over(month_window), -1), last_month
            ),
        }
    ).withColumn(
        "month_start",
        explode(sequence("busy_month", "until", expr("INTERVAL 1 MONTH"))),
    )

    def zero_if_inactive(column: str) -> Column:
        return when(col("month_start") == col("busy_month"), col(column)).otherwise(0)

    return all_months.select(
        "user_id",
        "month_start",
        zero_if_inactive("n_transactions").alias("n_transactions"),
        to_money(
            col("closing") - zero_if_inactive("topped_up") + zero_if_inactive("spent")
        ).alias("opening"),
        to_money(zero_if_inactive("topped_up")).alias("topped_up"),
        to_money(zero_if_inactive("spent")).alias("spent"),
        "closing",
    )


def with_credits_at_start(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the user's `credits` and `last_topup_at` to each run, as of its `started_at`.

    Runs and transactions are unioned into one timeline per user to avoid a range join.
    """
    credit_changes = (
        ledger.filter(moves_credits())
        .groupBy("user_id", col("transaction_timestamp").alias("moment"))
        .agg(
            F.sum(signed_amount()).alias("change"),
            bool_or(col("transaction_type") == TOP_UP).alias("paid"),
        )
    )
    # Transactions have a null run_id and nulls sort first, so those at exactly a run's start time are included.
    timeline = with_running_totals(
        union_all([runs.withColumn("moment", col("started_at")), credit_changes]),
        ["user_id"],
        ["moment", "run_id", "dag_id"],
        sums={"credits": col("change")},
        maxima={"last_topup_at": when(col("paid"), col("moment"))},
    )
    return timeline.filter(col("run_id").isNotNull()).select(
        *runs.columns, to_money("credits").alias("credits"), "last_topup_at"
    )
