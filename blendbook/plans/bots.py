"""Platform bots: built-in models that serve as baselines for users and ensure every round has participants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blendbook.functions.losses import log_loss, weighted_mean
from blendbook.models import baselines
from blendbook.models.base import Model
from blendbook.models.features import select_layer
from blendbook.models.gradient import (
    LogisticModel,
    MomentumSigmoidModel,
    SoftmaxNetModel,
)
from blendbook.models.trees import BoostedTreesModel
from blendbook.operators import scoring
from blendbook.operators.mixture import MixtureProblem, NoTargetsError
from blendbook.operators.mixture_fit import fit_mixture
from blendbook.plans.selections import get_targets
from blendbook.session import run_concurrently, materialize
from blendbook.settings import PANEL_CHALLENGE
from blendbook.sources.documents import write_mixtures
from blendbook.sources.schemas import PANEL
from blendbook.sources.shards import write_predictions
from blendbook.sources.warehouse import Warehouse

ENSEMBLE_MODELS = {
    "prior": baselines.PriorModel(),
    "logistic": LogisticModel(),
    "trees": BoostedTreesModel(n_trees=100),
}


def _train_bot(warehouse: Warehouse, bot: str, model: Model) -> str:
    """Train a bot on the training layer, and return the published model directory."""
    with warehouse.publish(PANEL_CHALLENGE, "artifacts", bot) as model_dir:
        model.train(select_layer(warehouse.table(PANEL), "training"), model_dir)
    return warehouse.published(PANEL_CHALLENGE, "artifacts", bot)


def _publish_holdout(warehouse: Warehouse, bot: str, predictions: DataFrame) -> None:
    with warehouse.publish(PANEL_CHALLENGE, "evaluation", bot) as folder:
        write_predictions(predictions, folder)


def _run_bot(warehouse: Warehouse, bot: str, model: Model, *layers: str) -> DataFrame:
    """Train a bot, score the layers with its saved model and publish its holdout predictions."""
    panel = warehouse.table(PANEL).filter(col("layer").isin(*layers))
    scored = materialize(
        model.score(panel, _train_bot(warehouse, bot, model)).select(
            "layer", "obs_date", "ticker", "pred"
        )
    )
    _publish_holdout(warehouse, bot, scored.filter(col("layer") == "evaluation"))
    return scored


def class_priors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the row count and proportion of each training label."""
    return baselines.class_distribution(
        select_layer(Warehouse(spark, data_dir, output_dir).table(PANEL), "training")
    )


def prior_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout with a baseline that always predicts the training set's positive class rate."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = baselines.PriorModel()
    scored = _run_bot(warehouse, "prior", model, "evaluation")
    model_params = model.load(
        spark, warehouse.published(PANEL_CHALLENGE, "artifacts", "prior")
    )
    count_cols = (
        lit(model_params[name]).cast("bigint").alias(name)
        for name in ("n_train", "n_positive")
    )
    return scored.select("obs_date", "ticker", *count_cols, "pred")


def spike_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Score the holdout with eight uniform-probability baselines, each perturbed on a random fraction of rows."""
    panel = Warehouse(spark, data_dir, output_dir).table(PANEL)
    return baselines.spike_predictions(
        select_layer(panel, "training"), select_layer(panel, "evaluation"), seed
    )


def logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: LogisticModel = LogisticModel(),
) -> DataFrame:
    """Train a ridge logistic regression on the feature panel and score the holdout."""
    return _run_bot(
        Warehouse(spark, data_dir, output_dir), "logistic", model, "evaluation"
    ).drop("layer")


def sigmoid_sgd_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: MomentumSigmoidModel = MomentumSigmoidModel(),
) -> DataFrame:
    """Train a single sigmoid unit using two full-batch gradient steps with momentum, and score the holdout."""
    return _run_bot(
        Warehouse(spark, data_dir, output_dir), "sigmoid", model, "evaluation"
    ).drop("layer")


def softmax_net_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: SoftmaxNetModel = SoftmaxNetModel(),
) -> DataFrame:
    """Train a small neural network with a two-class softmax, and score the training rows and the holdout."""
    return _run_bot(
        Warehouse(spark, data_dir, output_dir),
        "softmax",
        model,
        "training",
        "evaluation",
    )


def boosted_trees_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: BoostedTreesModel = BoostedTreesModel(),
) -> DataFrame:
    """Train 500 gradient-boosted trees, and score the training rows and the holdout."""
    return _run_bot(
        Warehouse(spark, data_dir, output_dir), "trees", model, "training", "evaluation"
    )


def bot_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly ensemble job: train each bot, score the holdout in a single scan and fit the mixture weights.

    Returns each model's log loss and weight, along with the log loss of the mixture.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model_dirs = run_concurrently(
        spark,
        *(
            partial(_train_bot, warehouse, bot, model)
            for bot, model in ENSEMBLE_MODELS.items()
        ),
    )
    holdout = select_layer(warehouse.table(PANEL), "evaluation")
    for (bot, model), model_dir in zip(ENSEMBLE_MODELS.items(), model_dirs):
        holdout = model.score(holdout, model_dir).withColumnRenamed("pred", bot)
    scored = materialize(holdout.select("obs_date", "ticker", *ENSEMBLE_MODELS))
    run_concurrently(
        spark,
        *(
            partial(
                _publish_holdout, warehouse, bot, scored.withColumnRenamed(bot, "pred")
            )
            for bot in ENSEMBLE_MODELS
        ),
    )

    targets = scoring.deduplicate_targets(
        scoring.binary(get_targets(warehouse, [PANEL_CHALLENGE]))
    )
    problem = MixtureProblem.of_columns(
        scored.join(targets, ["obs_date", "ticker"]), list(ENSEMBLE_MODELS)
    )
    if not problem.case_counts:
        raise NoTargetsError("No holdout row has a target.")
    weights = materialize(fit_mixture(problem))
    with warehouse.publish(PANEL_CHALLENGE, "bot_ensemble") as folder:
        write_mixtures(weights, folder)

    model_loss = weighted_mean(
        log_loss(col("target_variable"), col("pred")), col("copies")
    )
    losses = (
        problem.cases.unpivot(
            ["target_variable", "copies"], list(ENSEMBLE_MODELS), "user_id", "pred"
        )
        .groupBy("user_id")
        .agg(model_loss.alias("model_loss"))
    )
    return weights.join(losses, "user_id").select(
        col("user_id").alias("model"), "n_cases", "model_loss", "weight", "fit_loss"
    )
