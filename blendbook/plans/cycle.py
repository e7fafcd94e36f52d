"""End-to-end job for a competition round, from user submissions to prize payouts."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from blendbook import settings
from blendbook.functions.money import to_money
from blendbook.operators import participants
from blendbook.operators.joins import lookup_join
from blendbook.operators.participants import ENTRY_KEY
from blendbook.plans import handover
from blendbook.plans.all_users import (
    read_panel_features,
    run_submissions,
    load_submissions,
)
from blendbook.plans.prizes import settle_round
from blendbook.plans.rounds import blend_round, read_round_members
from blendbook.plans.selections import get_holdout_predictions
from blendbook.session import run_concurrently, materialize
from blendbook.sources.documents import read_mixtures
from blendbook.sources.schemas import MODELS, OBJECTS, USERS
from blendbook.sources.warehouse import Warehouse

CYCLE_REPORTS_TABLE = "cycle_reports"


def _run_round(
    warehouse: Warehouse,
    challenge: str,
    round_date: date,
    prize_pool: Decimal,
    time_limit: timedelta,
    now: datetime,
) -> DataFrame:
    spark = warehouse.spark
    key_cols = list(ENTRY_KEY)
    users = warehouse.table(USERS)
    joined_users = participants.get_joined_users(
        users, warehouse.table(OBJECTS)
    ).filter(col("challenge") == challenge)
    entrants = load_submissions(
        warehouse, joined_users.join(warehouse.table(MODELS), key_cols, "semi")
    )

    def predict(panel: DataFrame) -> DataFrame:
        return run_submissions(entrants, panel, time_limit).usable_predictions()

    _, live_predictions = run_concurrently(
        spark,
        lambda: handover.store_holdout(
            warehouse,
            entrants,
            predict(read_panel_features(warehouse, "evaluation")),
            now,
        ),
        lambda: materialize(
            predict(read_panel_features(warehouse, "inference", round_date))
        ),
    )
    holdout_counts = (
        get_holdout_predictions(warehouse, [challenge])
        .groupBy(*key_cols)
        .agg(count("*").alias("n_holdout"))
    )
    evaluated = materialize(holdout_counts.join(entrants, key_cols, "semi"))
    handover.list_models(warehouse, entrants, evaluated, now)
    active_users = participants.active_users(
        users, warehouse.table(OBJECTS), [challenge]
    )
    members = materialize(active_users.join(evaluated, key_cols, "semi"))
    round_date_col = lit(round_date).alias("round_date")
    member_predictions = lookup_join(
        live_predictions, members, key_cols, "semi"
    ).select("*", round_date_col)
    handover.deliver_predictions(
        warehouse, entrants.select(*key_cols, round_date_col), member_predictions, now
    )
    blend = blend_round(warehouse, challenge, round_date, members)
    prizes = settle_round(
        warehouse,
        challenge,
        round_date,
        prize_pool,
        now,
        read_round_members(warehouse, challenge, round_date),
    )

    weights = read_mixtures(
        spark, warehouse.published(challenge, "metamodel", round_date)
    )
    return (
        weights.join(evaluated.select("user_id", "n_holdout"), "user_id")
        .join(
            live_predictions.groupBy("user_id").agg(count("*").alias("n_delivered")),
            "user_id",
            "left",
        )
        .join(
            prizes.select("user_id", col("weight").alias("prize_weight"), "prize"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "n_holdout",
            zeroifnull("n_delivered").alias("n_delivered"),
            col("weight").alias("blend_weight"),
            "fit_loss",
            blend.agg(avg("pred")).scalar().alias("blend_mean"),
            zeroifnull("prize_weight").alias("prize_weight"),
            to_money("prize").alias("prize"),
            prizes.agg(F.max("fit_loss")).scalar().alias("prize_loss"),
        )
    )


def competition_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = settings.PANEL_CHALLENGE,
    round_date: date = settings.FINISHED_ROUND,
    time_limit: timedelta = settings.INFERENCE_TIME_LIMIT,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Run a competition round end to end, with each stage reading the previous stage's published output.

    Entrants are the users who joined the round and have a saved model. Their scripts and models run on the holdout
    and on the round's data, and only these new predictions are used. Entrants with a holdout prediction are the
    round's members. Member weights are fitted on the holdout for the published blend, and on the round's outcome
    to split the challenge's prize pool. Returns each member's prediction counts, weights and prize.

    Raises `NoTargetsError` if either fit has no targets. A rerun returns the stored result without duplicate payouts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    prize_pool = Decimal(warehouse.challenges.with_rounds(challenge).pool)
    report_table = f"{CYCLE_REPORTS_TABLE}.{challenge}.{round_date}"
    if warehouse.exists(report_table):
        return warehouse.table(report_table)
    return warehouse.replace(
        report_table,
        _run_round(warehouse, challenge, round_date, prize_pool, time_limit, now),
    )
