"""Payouts, audits and leaderboards derived from each round's prize pool shares."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lag,
    lit,
    substr,
    when,
)

from blendbook.functions.money import to_money, prize
from blendbook.functions.parsing import parse_date
from blendbook.operators.charges import BOOKED, PRIZE
from blendbook.operators.guards import KEY_CLASH
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.ordered import with_rank
from blendbook.sources.schemas import LEDGER, POOLS, SHARES

# A prize's workflow ID is this prefix followed by the round date.
PRIZE_PREFIX = "prize-"


def with_prizes(
    shares: DataFrame, pools: DataFrame, default_pool: Decimal
) -> DataFrame:
    """Add each share's `pool` (falling back to `default_pool`), prize `amount` and ledger `workflow_id`."""
    pool = coalesce("amount", lit(default_pool))
    return shares.join(pools, list(POOLS.key), "left").withColumns(
        {
            "pool": pool,
            "amount": prize(col("prize_percentage"), pool),
            "workflow_id": concat(lit(PRIZE_PREFIX), col("ref_date").cast("string")),
        }
    )


def filter_unpaid_rounds(prizes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the prizes for round dates that have no prize entries in the ledger."""
    paid_rounds = (
        ledger.filter(col("workflow_id").startswith(PRIZE_PREFIX))
        .select("workflow_id")
        .distinct()
    )
    return lookup_join(prizes, paid_rounds, ["workflow_id"], "anti")


def with_payout_status(prizes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each prize with its payout `status`.

    The ledger allows one prize per user and date. If none exists yet, the prize with the lowest `problem_id`
    is marked 'booked'. All others are marked 'key_clash'.
    """
    paid_keys = ledger.filter(col("workflow_id").startswith(PRIZE_PREFIX)).select(
        *LEDGER.key, lit(True).alias("paid")
    )
    first_challenge = F.min("problem_id").over(Window.partitionBy(*LEDGER.key))
    status = when(
        col("paid").isNull() & (col("problem_id") == first_challenge), BOOKED
    ).otherwise(KEY_CLASH)
    flagged_prizes = prizes.join(paid_keys, list(LEDGER.key), "left")
    return flagged_prizes.select(
        *SHARES.key, "workflow_id", "amount", status.alias("status")
    )


def audit_pools(prizes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile prizes with the ledger per round date: pool, due and paid totals, and under/overpaid user counts."""
    amounts_due = prizes.select("workflow_id", "user_id", col("amount").alias("due"))
    payments = ledger.filter(col("transaction_type") == PRIZE).select(
        "workflow_id", "user_id", col("amount").alias("paid")
    )
    totals = (
        union_all([amounts_due, payments])
        .groupBy("workflow_id", "user_id")
        .agg(to_money(F.sum("due")).alias("due"), to_money(F.sum("paid")).alias("paid"))
        .groupBy("workflow_id")
        .agg(
            to_money(F.sum("due")).alias("due_total"),
            to_money(F.sum("paid")).alias("paid_total"),
            count_if(col("paid") < col("due")).alias("n_underpaid"),
            count_if(col("paid") > col("due")).alias("n_overpaid"),
        )
    )
    pool_totals = (
        prizes.select(*POOLS.key, "workflow_id", "pool")
        .distinct()
        .groupBy("ref_date", "workflow_id")
        .agg(to_money(F.sum("pool")).alias("pool_total"))
    )
    return pool_totals.join(totals, "workflow_id").drop("workflow_id")


def leaderboard(users: DataFrame, ledger: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the prizes for the latest paid round, with each user's name and share in each challenge."""
    payments = ledger.filter(col("transaction_type") == PRIZE).select(
        "user_id",
        substr("workflow_id", lit(len(PRIZE_PREFIX) + 1)).alias("round"),
        "amount",
    )
    return (
        payments.filter(col("round") == payments.agg(F.max("round")).scalar())
        .withColumn("ref_date", parse_date(col("round")))
        .join(users, "user_id")
        .join(shares, ["user_id", "ref_date"], "left")
        .select(
            "user_id",
            "username",
            col("problem_id").alias("challenge"),
            "ref_date",
            col("prize_percentage").alias("weight"),
            col("amount").alias("prize"),
        )
    )


def compute_standings(prizes: DataFrame) -> DataFrame:
    """Compute each user's rank, previous rank and cumulative winnings, per challenge and round."""
    # Each user has one row per round, so the window partitions stay small.
    user_window = Window.partitionBy("problem_id", "user_id").orderBy("ref_date")
    return with_rank(
        prizes, ["problem_id", "ref_date"], -col("prize_percentage")
    ).select(
        "problem_id",
        "ref_date",
        "user_id",
        "place",
        lag("place").over(user_window).alias("previous_place"),
        to_money(F.sum("amount").over(user_window)).alias("total_prize"),
    )
