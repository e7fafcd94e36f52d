"""Prize jobs: allocate each round's pool by fitted mixture weight, pay the prizes and rank the winners."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from blendbook import settings
from blendbook.functions.logic import all_not_null
from blendbook.functions.money import prize
from blendbook.functions.times import timestamp_literal
from blendbook.operators import prizes
from blendbook.operators.blending import ROUND_KEY
from blendbook.operators.charges import PRIZE
from blendbook.operators.mixture import MixtureProblem
from blendbook.operators.mixture_fit import fit_mixture
from blendbook.plans.admission import append_new, book_ledger_entries
from blendbook.plans.ensembles import fit_and_publish
from blendbook.plans.rounds import read_round_members
from blendbook.plans.selections import get_live_predictions, get_targets
from blendbook.session import create_literal_df, materialize
from blendbook.sources.documents import read_mixtures, write_mixtures
from blendbook.sources.schemas import LEDGER, POOLS, SHARES, USERS
from blendbook.sources.warehouse import Warehouse

LEADERBOARD_TABLE = "leaderboard"


def _prize_from_weight(pool: Decimal) -> Column:
    return prize(col("weight"), lit(pool)).alias("prize")


def _load_recorded_prizes(warehouse: Warehouse, default_pool: Decimal) -> DataFrame:
    return prizes.with_prizes(
        warehouse.table(SHARES), warehouse.table(POOLS), default_pool
    )


def _pay_prizes(
    warehouse: Warehouse, prizes_due: DataFrame, now: datetime
) -> DataFrame:
    def build_payouts(ledger: DataFrame) -> DataFrame:
        return prizes.with_payout_status(prizes_due, ledger).withColumn(
            "transaction_timestamp", timestamp_literal(now)
        )

    return book_ledger_entries(
        warehouse, "prizes", build_payouts, SHARES.key, PRIZE
    ).drop("transaction_timestamp")


def _refresh_leaderboard(warehouse: Warehouse) -> DataFrame:
    leaderboard = prizes.leaderboard(
        warehouse.table(USERS), warehouse.table(LEDGER), warehouse.table(SHARES)
    )
    return warehouse.replace(LEADERBOARD_TABLE, leaderboard)


def _is_round(challenge: str, round_date: date) -> Column:
    return (col("ref_date") == round_date) & (col("problem_id") == challenge)


def _record_shares_if_absent(
    warehouse: Warehouse,
    challenge: str,
    round_date: date,
    pool: Decimal,
    users: DataFrame | None,
) -> None:
    """Fit and record a round's shares if none exist. Shares are written last, so they act as the commit marker."""
    if warehouse.table(SHARES).filter(_is_round(challenge, round_date)).isEmpty():
        predictions = get_live_predictions(warehouse, [challenge]).filter(
            col("round_date") == round_date
        )
        weights = fit_and_publish(
            warehouse, predictions, challenge, "prizes", round_date, among=users
        )
        pools = create_literal_df(
            warehouse.spark, [(round_date, challenge, pool)], POOLS.ddl
        )
        append_new(warehouse, POOLS, pools, POOLS.key)
        share_cols = {
            "ref_date": lit(round_date),
            "problem_id": lit(challenge),
            "prize_percentage": col("weight"),
        }
        warehouse.append(SHARES, weights.withColumns(share_cols))


def settle_round(
    warehouse: Warehouse,
    challenge: str,
    round_date: date,
    pool: Decimal,
    now: datetime,
    users: DataFrame | None = None,
) -> DataFrame:
    """Record and pay a round's prizes, optionally restricted to `users`, and return the recorded settlement."""
    warehouse.atomically(
        SHARES,
        partial(
            _record_shares_if_absent, warehouse, challenge, round_date, pool, users
        ),
    )
    round_prizes = _load_recorded_prizes(warehouse, pool).filter(
        _is_round(challenge, round_date)
    )
    _pay_prizes(warehouse, round_prizes, now)
    _refresh_leaderboard(warehouse)

    # Shares recorded by an external system have no unrounded weights or fit loss.
    if weights_dir := warehouse.published(challenge, "prizes", round_date):
        round_prizes = round_prizes.join(
            read_mixtures(warehouse.spark, weights_dir), "user_id", "left"
        )
    else:
        round_prizes = round_prizes.selectExpr(
            "*", "double(prize_percentage) AS weight", "double(NULL) AS fit_loss"
        )
    return round_prizes.select(
        "user_id", "weight", col("amount").alias("prize"), "fit_loss"
    )


def prize_round(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = settings.PANEL_CHALLENGE,
    round_date: date = settings.FINISHED_ROUND,
    pool: Decimal | None = None,
    active_only: bool = False,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Settle a finished round: fit weights on its realised targets, pay the prizes and refresh the leaderboard.

    `pool` defaults to the challenge's configured pool. `active_only` restricts the fit to the users that
    `inference_round` published for this round. Raises `NoTargetsError` before any write if targets are not yet available.

    The job is idempotent: the pool and shares are recorded once, and prizes are paid from that record. A rerun skips
    the fit, pays only outstanding prizes and returns the same settlement, regardless of late-arriving files. Use
    `prize_backfill` to refit.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    default_pool = warehouse.challenges.with_rounds(challenge).pool
    users = (
        read_round_members(warehouse, challenge, round_date) if active_only else None
    )
    settlement = settle_round(
        warehouse,
        challenge,
        round_date,
        Decimal(default_pool if pool is None else pool),
        now,
        users,
    )
    return settlement.join(warehouse.table(USERS), "user_id", "left").select(
        "user_id", "username", "weight", "prize", "fit_loss"
    )


def prize_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pool: Decimal = settings.PRIZE_POOL,
) -> DataFrame:
    """Refit all finished rounds of all binary challenges in one batched fit and recompute their prizes.

    Overwrites the weights published by any previous backfill. No prizes are paid.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    binary_challenges = warehouse.challenges.binary
    predictions = get_live_predictions(warehouse, binary_challenges).filter(
        all_not_null("round_date")
    )
    problem = MixtureProblem.of_predictions(
        predictions, get_targets(warehouse, binary_challenges), ROUND_KEY
    )
    weights = materialize(fit_mixture(problem.with_case_dated("round_date")))
    with warehouse.publish("prize_backfill") as publish_dir:
        write_mixtures(weights, publish_dir, by=ROUND_KEY)
    return weights.select(
        *ROUND_KEY, "user_id", "weight", _prize_from_weight(pool), "fit_loss"
    )


def prize_payout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    default_pool: Decimal = settings.PRIZE_POOL,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Pay the recorded shares of all rounds not yet in the ledger, in a single write.

    Each round's pool is read from the `prize_pool` table, falling back to `default_pool`. A second prize for the
    same user and date conflicts with the ledger's key and is reported in `prizes_quarantine`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    prizes_due = prizes.filter_unpaid_rounds(
        _load_recorded_prizes(warehouse, default_pool), warehouse.table(LEDGER)
    )
    return _pay_prizes(warehouse, prizes_due, now)


def prize_pool_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    default_pool: Decimal = settings.PRIZE_POOL,
) -> DataFrame:
    """Reconcile each date's pools with the prizes due and paid, to detect rounding drift and missing payouts."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return prizes.audit_pools(
        _load_recorded_prizes(warehouse, default_pool), warehouse.table(LEDGER)
    )


def leaderboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the public leaderboard from the latest paid round and return it sorted by prize, descending."""
    return _refresh_leaderboard(Warehouse(spark, data_dir, output_dir)).orderBy(
        desc("prize"), "user_id"
    )


def leaderboard_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    default_pool: Decimal = settings.PRIZE_POOL,
) -> DataFrame:
    """Return each user's rank, previous rank and cumulative winnings per round."""
    return prizes.compute_standings(
        _load_recorded_prizes(Warehouse(spark, data_dir, output_dir), default_pool)
    )
