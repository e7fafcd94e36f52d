"""Scoring jobs: evaluate users' predictions on the holdout set and in live rounds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from blendbook.functions import losses
from blendbook.functions.logic import is_finite
from blendbook.models.features import select_layer
from blendbook.operators import participation, scoring, sketches
from blendbook.operators.joins import union_all
from blendbook.operators.participants import ENTRY_KEY
from blendbook.plans.selections import (
    get_holdout_predictions,
    get_live_predictions,
    get_predictions,
    get_targets,
)
from blendbook.settings import COUNT_CHALLENGE
from blendbook.sources.schemas import PANEL
from blendbook.sources.warehouse import Warehouse


def _load_live_pairs(warehouse: Warehouse) -> DataFrame:
    return scoring.binary_pairs(
        get_live_predictions(warehouse, warehouse.challenges.binary),
        get_targets(warehouse),
    )


def eval_log_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's holdout log-loss. Predictions outside [0, 1] are clipped, not dropped."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return scoring.score_all_users(
        get_holdout_predictions(warehouse, warehouse.challenges.binary),
        scoring.binary(get_targets(warehouse, warehouse.challenges.binary)),
        scoring.mean_loss(losses.log_loss).alias("log_loss"),
    )


def eval_mape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = COUNT_CHALLENGE
) -> DataFrame:
    """Compute each user's holdout mean absolute percentage error and count the zero targets that inflate it."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    holdout = get_holdout_predictions(warehouse, [challenge])
    pairs = scoring.percentage_pairs(
        holdout.filter(is_finite("pred")), get_targets(warehouse, [challenge])
    )
    return (
        union_all([pairs, holdout.select("user_id")])
        .groupBy("user_id")
        .agg(
            zeroifnull(F.sum("copies")).alias("n_matched"),
            scoring.pair_count(col("target_variable") == 0).alias("n_zero_targets"),
            scoring.mean_loss(losses.percentage_error).alias("mape"),
        )
    )


def plugin_metric_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metrics: Mapping[str, scoring.Metric]
) -> DataFrame:
    """Score the holdout predictions of each challenge in `metrics` with its corresponding metric."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return scoring.evaluate(
        get_holdout_predictions(warehouse).filter(is_finite("pred")),
        get_targets(warehouse),
        metrics,
    )


def plugin_metric_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's exact holdout ROC AUC through the plugin interface for challenge owners' metrics."""
    metrics = dict.fromkeys(
        Warehouse(spark, data_dir, output_dir).challenges.binary, scoring.AUC
    )
    scores = plugin_metric_scores(spark, data_dir, output_dir, metrics=metrics)
    return scores.select(
        *ENTRY_KEY, "n_positive", "n_negative", col("score").alias("auc")
    )


def round_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's live log-loss and rank for every round with known targets."""
    return scoring.rank_users_by_round(
        _load_live_pairs(Warehouse(spark, data_dir, output_dir))
    )


def holdout_live_gap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each user's holdout and live log-loss to detect overfitting."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    pairs = scoring.binary_pairs(
        get_predictions(warehouse, warehouse.challenges.binary), get_targets(warehouse)
    )
    return scoring.compare_holdout_to_live(pairs)


def prediction_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each user's live predicted probabilities with the observed positive rate, in ten bins."""
    return scoring.compute_calibration(
        _load_live_pairs(Warehouse(spark, data_dir, output_dir))
    )


def prediction_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's coverage of each round's ticker list and count their rows outside that list."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    inference_panel = select_layer(warehouse.table(PANEL), "inference")
    return participation.compute_coverage(
        get_live_predictions(warehouse, warehouse.challenges.binary), inference_panel
    )


def participation_streaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's round count and their longest and current streaks of consecutive rounds."""
    return participation.compute_streaks(
        get_live_predictions(Warehouse(spark, data_dir, output_dir))
    )


def approx_prediction_spread(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the prediction spread and distinct ticker count per challenge, stage and date."""
    return sketches.estimate_prediction_spread(
        get_predictions(Warehouse(spark, data_dir, output_dir))
    )
