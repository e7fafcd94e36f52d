"""Ensemble jobs: fit, apply and evaluate the metamodel, a weighted mixture of all users' predictions."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blendbook.operators import blending, scoring
from blendbook.operators.joins import lookup_join
from blendbook.operators.mixture import (
    MixtureProblem,
    NoTargetsError,
    run_expectation_maximisation,
)
from blendbook.operators.mixture_fit import fit_mixture
from blendbook.plans.selections import (
    get_holdout_predictions,
    get_live_predictions,
    get_targets,
)
from blendbook.session import run_concurrently, materialize
from blendbook.settings import PANEL_CHALLENGE
from blendbook.sources import documents
from blendbook.sources.schemas import OBJECTS, SHARES, Table
from blendbook.sources.shards import write_predictions
from blendbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

WEIGHTS_TABLE = "metamodel_weights"
UNREADABLE_MIXTURES_TABLE = "unreadable_metamodels"
# Weights fitted and published by `inference_round`.
ROUND_WEIGHTS = Table(
    "round_weights",
    {
        "challenge": "string",
        "round_date": "date",
        "user_id": "string",
        "weight": "double",
        "performance": "double",
    },
)


def _publish_weights(
    warehouse: Warehouse, weights: DataFrame, challenge: str, *path: object
) -> None:
    with warehouse.publish(challenge, *path) as folder:
        documents.write_mixtures(weights.filter(col("challenge") == challenge), folder)


def fit_and_publish(
    warehouse: Warehouse,
    predictions: DataFrame,
    challenge: str,
    *path: object,
    among: DataFrame | None = None,
) -> DataFrame:
    """Fit weights for all users, or those in `among`, publish them under the challenge's `path` and return them."""
    problem = MixtureProblem.of_predictions(
        predictions, get_targets(warehouse, [challenge]), among=among
    )
    if not problem.case_counts:
        raise NoTargetsError(
            f"No target of {challenge} lies in the dates that were predicted."
        )
    weights = materialize(fit_mixture(problem))
    _publish_weights(warehouse, weights, challenge, *path)
    return weights


def _load_round_weights(warehouse: Warehouse, mixtures: DataFrame) -> DataFrame:
    """Load weights from the saved mixture documents, overriding any round present in `ROUND_WEIGHTS`."""
    fitted_weights = warehouse.table(ROUND_WEIGHTS)
    fitted_rounds = fitted_weights.select(*blending.ROUND_KEY).distinct()
    return lookup_join(
        documents.explode_mixture_weights(mixtures),
        fitted_rounds,
        blending.ROUND_KEY,
        "anti",
    ).unionByName(fitted_weights)


def metamodel_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenges: Sequence[str] | None = None,
    guarded: bool = False,
) -> DataFrame:
    """Fit the mixture weights that minimise holdout log-loss for each challenge.

    The weights are published as JSON. A challenge without targets is logged and skipped. By default all binary
    challenges are fitted. If `guarded` is set, only files accepted by `prediction_key_guard` are used.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    challenges = challenges or warehouse.challenges.binary
    holdout = get_holdout_predictions(warehouse, challenges, guarded)
    targets = get_targets(warehouse, challenges)
    weights = materialize(fit_mixture(MixtureProblem.of_predictions(holdout, targets)))
    fitted_challenges = {
        row.challenge for row in weights.select("challenge").distinct().collect()
    }
    for challenge in sorted(set(challenges) - fitted_challenges):
        logger.warning(
            "Challenge %s has no targets in the dates that were predicted, and is not fitted.",
            challenge,
        )
    run_concurrently(
        spark,
        *(
            partial(_publish_weights, warehouse, weights, name, "holdout_metamodel")
            for name in fitted_challenges
        ),
    )
    return weights


def metamodel_em_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = PANEL_CHALLENGE,
    steps: int = 10,
) -> DataFrame:
    """Return holdout mixture weights after `steps` deterministic EM iterations, starting from uniform weights."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    holdout = get_holdout_predictions(warehouse, [challenge])
    targets = get_targets(warehouse, [challenge])
    return run_expectation_maximisation(
        MixtureProblem.of_predictions(holdout, targets), steps
    )


def holdout_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated targets used to score a holdout fit: those within the predicted date range."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    challenges = warehouse.challenges.binary
    date_ranges = blending.prediction_date_ranges(
        get_holdout_predictions(warehouse, challenges).filter(
            blending.is_valid_prediction()
        )
    )
    targets = scoring.binary(get_targets(warehouse, challenges))
    return scoring.deduplicate_targets(
        blending.join_targets_to_ranges(
            targets, materialize(date_ranges.drop("n_users"))
        )
    )


def prediction_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise all users' predictions for each holdout target, imputing missing predictions as 0.5."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    challenges = warehouse.challenges.binary
    return blending.prediction_stats_by_target(
        get_holdout_predictions(warehouse, challenges),
        get_targets(warehouse, challenges),
    )


def metamodel_weights_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved mixture documents into the weights table and record unreadable ones in a separate table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    mixtures = materialize(documents.parse_saved_mixtures(warehouse.table(OBJECTS)))
    unreadable = mixtures.filter(~col("readable")).select("challenge", "object_name")
    prize_column_mapping = {"challenge": "problem_id", "round_date": "ref_date"}
    weights = _load_round_weights(warehouse, mixtures).withColumnsRenamed(
        prize_column_mapping
    )
    stored_weights, _ = run_concurrently(
        spark,
        lambda: warehouse.replace(WEIGHTS_TABLE, weights),
        lambda: warehouse.replace(UNREADABLE_MIXTURES_TABLE, unreadable),
    )
    return stored_weights


def metamodel_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend each round's predictions with the weights saved for that round, and publish the blends as CSV."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    weights = _load_round_weights(
        warehouse, documents.parse_saved_mixtures(warehouse.table(OBJECTS))
    )
    blends = materialize(
        blending.published_blend(
            get_live_predictions(warehouse), materialize(weights), blending.ROUND_KEY
        )
    )
    with warehouse.publish("blends") as folder:
        write_predictions(blends, folder, by=blending.ROUND_KEY)
    return blends


def metamodel_contribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each rewarded user's leave-one-out contribution to their round's blend."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return blending.leave_one_out_losses(
        get_live_predictions(warehouse), get_targets(warehouse), warehouse.table(SHARES)
    )


def metamodel_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the previous round's prize shares as blend weights against an equal-weight baseline, per round."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return blending.backtest(
        get_live_predictions(warehouse), get_targets(warehouse), warehouse.table(SHARES)
    )


def metamodel_optimality_gap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an upper bound on the optimality gap of each round's recorded shares, without refitting."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return blending.optimality_gaps(
        get_live_predictions(warehouse), get_targets(warehouse), warehouse.table(SHARES)
    )
