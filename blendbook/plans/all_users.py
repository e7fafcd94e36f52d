"""Batch training and inference for all users: run each user's SQL and apply their saved model to its output."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    when,
    zeroifnull,
)

from blendbook import settings
from blendbook.operators import participants, scoring, user_models
from blendbook.operators.isolation import OK, SQL_FAILED, run_scripts
from blendbook.operators.participants import ENTRY_KEY
from blendbook.plans import handover
from blendbook.plans.selections import get_targets
from blendbook.plans.uploads import publish_quality_reports
from blendbook.session import run_concurrently, materialize
from blendbook.sources.documents import write_user_documents
from blendbook.sources.schemas import FEATURES, MODELS, OBJECTS, PANEL, SCRIPTS, USERS
from blendbook.sources.warehouse import Warehouse

INFERENCE_OUTCOMES_TABLE = "inference_outcomes"


def read_panel_features(
    warehouse: Warehouse, layer: str, obs_date: date | None = None
) -> DataFrame:
    """Read a layer's keys and features, optionally for one date. Labels are never exposed to user scripts."""
    features = (
        warehouse.table(PANEL)
        .filter(col("layer") == layer)
        .select("obs_date", "ticker", *FEATURES)
    )
    return features.filter(col("obs_date") == obs_date) if obs_date else features


def load_submissions(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Load the script and saved model for each (challenge, user_id) pair, with nulls where either is missing."""
    join_keys = list(ENTRY_KEY)
    return materialize(
        users.select(*join_keys)
        .join(warehouse.table(SCRIPTS), join_keys, "left")
        .join(warehouse.table(MODELS), join_keys, "left")
    )


def run_submissions(
    submissions: DataFrame, panel: DataFrame, time_limit: timedelta
) -> user_models.Scored:
    """Run scripts and models on panel rows, and return each run's status and the predictions of successful runs."""
    inputs = run_scripts(submissions, panel, time_limit)
    return user_models.score_models(
        materialize(user_models.checked_models(submissions, inputs)), inputs, time_limit
    )


def inference_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenges: Sequence[str] | None = None,
    round_date: date = settings.OPEN_ROUND,
    time_limit: timedelta = settings.INFERENCE_TIME_LIMIT,
    now: datetime = settings.INFERENCE_TIME,
) -> DataFrame:
    """Run every active user's SQL and saved model on all of the round's rows, and return each run's status.

    The status is 'ok', 'sql_failed', 'model_failed' or 'timeout'; one user's failure does not affect other users.
    `time_limit` applies to a user's script and model combined. Predictions are stored as the users' deliveries for
    `pending_inference_jobs` and `inference_round` to read. By default, all challenges with rounds are run.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    challenge_names = [
        warehouse.challenges.with_rounds(name).name
        for name in challenges or warehouse.challenges.binary
    ]
    active_users = participants.active_users(
        warehouse.table(USERS), warehouse.table(OBJECTS), challenge_names
    )
    round_features = read_panel_features(warehouse, "inference", round_date)
    scored = run_submissions(
        load_submissions(warehouse, active_users), round_features, time_limit
    )

    round_date_col = lit(round_date).alias("round_date")
    report = scored.outcomes.select(
        "challenge", round_date_col, "user_id", "status", "n_predictions", "error"
    )
    handover.deliver_predictions(
        warehouse, report, scored.predictions().select("*", round_date_col), now
    )
    for name in challenge_names:
        challenge_report = report.filter(col("challenge") == name)
        warehouse.replace(
            INFERENCE_OUTCOMES_TABLE,
            challenge_report,
            scope={"challenge": name, "round_date": round_date},
        )
    return report


def _publish_reports(warehouse: Warehouse, results: DataFrame) -> None:
    """Publish each user's metric and quality report (a certificate or a list of issues)."""
    is_ok = col("status") == OK
    issues = array(
        when(~is_ok, concat(lit("process."), "status")),
        when(zeroifnull("n_predictions") == 0, "transform.artifact_count"),
        when(col("n_unkeyed") > 0, "transform.column_not_null"),
    )
    metrics = create_map(lit(scoring.LOG_LOSS.name), "log_loss").alias("metrics")
    with warehouse.publish("training") as folder:
        write_user_documents(
            results.select(*ENTRY_KEY, "status", metrics), f"{folder}/metrics"
        )
        publish_quality_reports(
            results.withColumn("failed", array_compact(issues)), folder
        )


def train_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_limit: timedelta = settings.TRAINING_TIME_LIMIT,
    scoring_limit: timedelta = settings.INFERENCE_TIME_LIMIT,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Refit every saved model on the output of its user's SQL, evaluate it on the holdout and publish it.

    Training preserves a model's type and terms and refits its parameters. The status is the first that applies of
    'sql_failed', 'model_failed', 'untrainable' (a class is missing from the training data), 'timeout' and 'ok'.
    Models that are 'ok' are saved for inference and registered for eligibility, and their holdout predictions are
    stored for the mixture fit. Other users' previous registrations and predictions are removed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    key_cols = list(ENTRY_KEY)
    is_ok = col("status") == OK
    challenge_names = warehouse.challenges.binary
    submissions = load_submissions(
        warehouse,
        warehouse.table(MODELS).filter(col("challenge").isin(challenge_names)),
    )
    training, holdout = run_concurrently(
        spark,
        lambda: run_scripts(
            submissions, read_panel_features(warehouse, "training"), training_limit
        ),
        lambda: run_scripts(
            submissions, read_panel_features(warehouse, "evaluation"), scoring_limit
        ),
    )

    failed_runs = holdout.runs.filter(col("status") == SQL_FAILED)
    training = training._replace(
        runs=training.runs.join(failed_runs, "script_id", "anti").unionByName(
            failed_runs
        )
    )
    models = materialize(user_models.checked_models(submissions, training))
    trained = materialize(
        user_models.train_models(
            models, training, get_targets(warehouse, challenge_names), training_limit
        )
    )
    warehouse.replace(
        MODELS, trained.filter(is_ok), scope=trained.filter(is_ok).select(*key_cols)
    )

    saved_models = materialize(
        user_models.checked_models(
            load_submissions(warehouse, trained.filter(is_ok)), holdout
        )
    )
    scored = user_models.score_models(saved_models, holdout, scoring_limit)
    scores = scoring.LOG_LOSS.evaluate(
        scored.binary_pairs(get_targets(warehouse, challenge_names)), key_cols
    )
    results = materialize(
        trained.withColumnRenamed("status", "training_status")
        .join(scored.outcomes, key_cols, "left")
        .join(scores.withColumnRenamed("score", "log_loss"), key_cols, "left")
        .withColumn("status", coalesce("status", "training_status"))
        .withColumns(
            {name: when(is_ok, zeroifnull(name)) for name in ("n_train", "n_matched")}
        )
        .drop("terms")
    )
    run_concurrently(
        spark,
        lambda: handover.list_models(warehouse, results, results.filter(is_ok), now),
        lambda: handover.store_holdout(warehouse, results, scored.predictions(), now),
        lambda: _publish_reports(warehouse, results),
    )
    return results.select(*key_cols, "status", "n_train", "n_matched", "log_loss")
