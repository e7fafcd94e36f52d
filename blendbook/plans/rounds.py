"""Weekly round jobs: select participants, track prediction deliveries and publish the blended predictions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from blendbook import settings
from blendbook.functions.logic import all_not_null
from blendbook.functions.times import run_id, timestamp_literal
from blendbook.operators import blending, participants
from blendbook.operators.blending import ROUND_KEY
from blendbook.operators.joins import lookup_join
from blendbook.operators.participants import ENTRY_KEY
from blendbook.operators.requests import with_configuration
from blendbook.plans.admission import enqueue, exclude_existing_rows
from blendbook.plans.ensembles import ROUND_WEIGHTS, fit_and_publish
from blendbook.plans.selections import (
    get_holdout_predictions,
    get_live_predictions,
    get_predictions,
)
from blendbook.session import run_concurrently, materialize
from blendbook.sources.documents import read_mixtures, read_user_lists, write_user_lists
from blendbook.sources.schemas import OBJECTS, SHARES, USERS
from blendbook.sources.shards import write_predictions
from blendbook.sources.warehouse import Warehouse

ROUND_PREDICTIONS_TABLE = "round_predictions"
STORED_ROUNDS_TABLE = "stored_rounds"


def eligible_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.INFERENCE_TIME,
    everyone_active: bool = False,
) -> DataFrame:
    """Return users with a trained model, assigning an inference run ID to those who joined the open round.

    Publishes each challenge's list of active users. `everyone_active` is for test environments.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model_owners = materialize(
        participants.get_model_owners(
            warehouse.table(USERS), warehouse.table(OBJECTS), warehouse.challenges.names
        )
        .withColumn("active", col("active") | lit(everyone_active))
        .withColumn(
            "run_id",
            when(col("active"), run_id(col("user_id"), timestamp_literal(now))),
        )
    )
    with warehouse.publish("active_users") as publish_dir:
        write_user_lists(model_owners.filter("active"), publish_dir)
    return model_owners


def join_round_reminder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reminder recipients per challenge: non-deleted users who have not joined the open round."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return participants.get_reminder_recipients(
        warehouse.table(USERS), warehouse.table(OBJECTS), warehouse.challenges.names
    )


def pending_inference_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenges: Sequence[str] | None = None,
    round_date: date = settings.OPEN_ROUND,
) -> DataFrame:
    """Return active users who have not delivered predictions yet. An empty result means the round is complete."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    challenges = challenges or warehouse.challenges.binary
    return participants.find_pending_users(
        warehouse.table(USERS), warehouse.table(OBJECTS), challenges, round_date
    )


def blend_round(
    warehouse: Warehouse, challenge: str, round_date: date, active_users: DataFrame
) -> DataFrame:
    """Fit and publish weights for `active_users`, then blend their live predictions using the saved weights."""
    spark = warehouse.spark
    round_scope = {"challenge": challenge, "round_date": round_date}
    metamodel_path = (challenge, "metamodel", round_date)
    round_path = (challenge, "rounds", round_date)
    if warehouse.published(*metamodel_path):
        warehouse.replace(
            ROUND_WEIGHTS, warehouse.table(ROUND_WEIGHTS).limit(0), scope=round_scope
        )
    for path in (round_path, metamodel_path):
        warehouse.withdraw(*path)

    fit_and_publish(
        warehouse,
        get_holdout_predictions(warehouse, [challenge]),
        *metamodel_path,
        among=active_users,
    )
    weights = read_mixtures(spark, warehouse.published(*metamodel_path))
    round_cols = {name: lit(value) for name, value in round_scope.items()} | {
        "performance": col("fit_loss")
    }

    predictions = get_live_predictions(warehouse, [challenge]).filter(
        (col("round_date") == round_date) & blending.is_valid_prediction()
    )
    blend = materialize(
        blending.published_blend(predictions, weights).withColumn(
            "fit_loss", lit(weights.first().fit_loss)
        )
    )
    missing_users = active_users.join(weights, "user_id", "semi").join(
        predictions.select("user_id").distinct(), "user_id", "anti"
    )
    with warehouse.publish(*round_path) as publish_dir:
        run_concurrently(
            spark,
            lambda: warehouse.replace(
                ROUND_WEIGHTS, weights.withColumns(round_cols), scope=round_scope
            ),
            lambda: write_user_lists(active_users, f"{publish_dir}/active_users"),
            lambda: write_user_lists(missing_users, f"{publish_dir}/undelivered"),
            lambda: write_predictions(blend, f"{publish_dir}/blend"),
        )
    return blend


def read_round_members(
    warehouse: Warehouse, challenge: str, round_date: date
) -> DataFrame:
    """Read the list of active users published with a round's blend."""
    round_dir = warehouse.published(challenge, "rounds", round_date)
    if not round_dir:
        raise LookupError(
            f"The round {round_date} of {challenge} has not been run in {warehouse.output_dir}."
        )
    return read_user_lists(warehouse.spark, f"{round_dir}/active_users")


def inference_round(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = settings.PANEL_CHALLENGE,
    round_date: date = settings.OPEN_ROUND,
) -> DataFrame:
    """Run the weekly round: fit weights on the active users' holdout predictions and blend their live predictions.

    Unpublishes this round's previous output, then publishes the weights, the blend, and the lists of active users
    and ensemble members with no valid predictions. Raises `NoTargetsError` if there are no targets to fit on.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    challenges = [warehouse.challenges.with_rounds(challenge).name]
    active_users = materialize(
        participants.active_users(
            warehouse.table(USERS), warehouse.table(OBJECTS), challenges
        )
    )
    return blend_round(warehouse, challenge, round_date, active_users)


def round_rerun_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = settings.PANEL_CHALLENGE,
    round_date: date = settings.OPEN_ROUND,
) -> DataFrame:
    """Overwrite one round's partition with its participants' predictions, preserving other partitions.

    Rounds that have never been stored are backfilled first. Returns the resulting row and user counts per round.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    predictions = get_live_predictions(warehouse).filter(all_not_null("round_date"))
    new_rounds = materialize(
        exclude_existing_rows(
            warehouse,
            STORED_ROUNDS_TABLE,
            predictions.select(*ROUND_KEY).distinct(),
            ROUND_KEY,
        )
    )
    if not new_rounds.isEmpty():
        new_predictions = lookup_join(predictions, new_rounds, ROUND_KEY, "semi")
        warehouse.replace(
            ROUND_PREDICTIONS_TABLE,
            new_predictions,
            scope=new_rounds,
            partition_by=ROUND_KEY,
        )
        warehouse.append(STORED_ROUNDS_TABLE, new_rounds)

    joined_users = participants.get_joined_users(
        warehouse.table(USERS), warehouse.table(OBJECTS)
    )
    round_predictions = predictions.filter(
        (col("challenge") == challenge) & (col("round_date") == round_date)
    )
    stored_predictions = warehouse.replace(
        ROUND_PREDICTIONS_TABLE,
        lookup_join(round_predictions, joined_users, ENTRY_KEY, "semi"),
        scope={"challenge": challenge, "round_date": round_date},
        partition_by=ROUND_KEY,
    )
    # Partition paths don't distinguish empty strings from nulls. A challenge is never null, so restore "".
    by_round = stored_predictions.fillna({"challenge": ""}).groupBy(*ROUND_KEY)
    return by_round.agg(
        count("*").alias("n_rows"), count_distinct("user_id").alias("n_users")
    )


def bot_submission_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = settings.BOT_SUBMISSION_TIME,
) -> DataFrame:
    """Enqueue each platform bot's weekly submission for every challenge it is enabled for."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    bots = participants.get_active_bots(
        warehouse.table(USERS), warehouse.table(OBJECTS)
    ).drop("bucket_id")
    requests = materialize(participants.build_submission_requests(bots, now))
    enqueue(warehouse, "bots", with_configuration(requests), now)
    return requests


def round_marker_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the participation markers the website must 'set' or 'clear' before the next round opens.

    Participants must rejoin each round, while enabled platform bots always participate.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return participants.compute_marker_changes(
        warehouse.table(USERS), warehouse.table(OBJECTS), warehouse.challenges.names
    )


def submission_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the users in each monthly sign-up cohort who uploaded code, trained a model, went live and won a share."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    users = warehouse.table(USERS)
    objects = warehouse.table(OBJECTS)
    shares = warehouse.table(SHARES)
    return participants.compute_funnel(
        users, objects, get_predictions(warehouse), shares, warehouse.challenges.names
    )
