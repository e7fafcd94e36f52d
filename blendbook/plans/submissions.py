"""Submission jobs: train and evaluate a user's model, and run inference for the live rounds."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blendbook import settings
from blendbook.functions.logic import is_finite, all_not_null
from blendbook.models.base import Model
from blendbook.models.features import filter_labelled, select_layer, layer_to_score
from blendbook.models.gradient import LogisticModel
from blendbook.models.plugins import MOMENTUM_MODEL
from blendbook.operators import quality
from blendbook.operators.joins import union_all
from blendbook.plans import handover
from blendbook.plans.datasets import LAYER_TABLES, user_dataset
from blendbook.plans.selections import get_targets
from blendbook.plans.uploads import get_configured_metrics, publish_quality_reports
from blendbook.session import run_concurrently, create_literal_df, materialize
from blendbook.sources.objects import list_folder
from blendbook.sources.schemas import PANEL
from blendbook.sources.shards import (
    PREDICTION_HEADER,
    PREDICTION_SCHEMA,
    export_tables,
    load_tables,
    read_raw_csv_fields,
    read_predictions,
    write_predictions,
)
from blendbook.sources.warehouse import Warehouse

# In platform-written predictions, only empty fields count as missing, because "NA" is a valid ticker.
OUTPUT_RULES = {
    "common": {"artifact_count": ">=1"},
    "transform": {
        "number_of_columns": 3,
        "column_names": PREDICTION_HEADER,
        "column_not_empty": (0, 1, 2),
    },
}


def _export_and_reload_layers(
    warehouse: Warehouse, path: tuple, layers: dict[str, DataFrame]
) -> list[DataFrame]:
    """Export layers as CSV shards and read them back, so models never read directly from the warehouse."""
    tables = {LAYER_TABLES[layer]: df for layer, df in layers.items()}
    with warehouse.publish(*path) as publish_dir:
        export_tables(warehouse.spark, tables, publish_dir)
    schemas = {name: df.schema for name, df in tables.items()}
    return list(
        load_tables(warehouse.spark, warehouse.published(*path), schemas).values()
    )


def _train_user_model(
    warehouse: Warehouse,
    challenge: str,
    user_id: str,
    model: Model,
    training: DataFrame,
) -> str:
    with warehouse.publish(challenge, "artifacts", user_id) as model_dir:
        model.train(training, model_dir)
    return warehouse.published(challenge, "artifacts", user_id)


def _with_entry_key(df: DataFrame, challenge: str, user_id: str) -> DataFrame:
    return df.withColumns({"challenge": lit(challenge), "user_id": lit(user_id)})


def _evaluate_submission(
    warehouse: Warehouse, challenge: str, user_id: str, loaded: DataFrame
) -> tuple[int, int, float | None]:
    """Evaluate the `loaded` predictions and publish the score. Returns (row count, matched pair count, score)."""
    metric = get_configured_metrics(warehouse)[challenge]
    pairs = metric.pairs(
        loaded.where(is_finite("pred")), get_targets(warehouse, [challenge])
    )
    n_matched, score = metric.evaluate(pairs, ["challenge"]).select(
        "n_matched", "score"
    ).first() or (0, None)
    with warehouse.publish(challenge, "metrics", user_id) as publish_dir:
        warehouse.files.create_json(f"{publish_dir}/metrics.json", {metric.name: score})
    return loaded.count(), n_matched, score


def _withdraw_outputs(
    warehouse: Warehouse, challenge: str, user_id: str, entry: DataFrame, now: datetime
) -> None:
    if warehouse.published(challenge, "artifacts", user_id):
        empty_df = _with_entry_key(
            create_literal_df(warehouse.spark, [], PREDICTION_SCHEMA),
            challenge,
            user_id,
        )
        handover.list_models(warehouse, entry, empty_df, now)
        handover.store_holdout(warehouse, entry, empty_df, now)
    for output in ("quality", "metrics", "evaluation", "artifacts"):
        warehouse.withdraw(challenge, output, user_id)


def _certify_outputs(warehouse: Warehouse, challenge: str, user_id: str) -> bool:
    """Run data quality checks on the output files and publish a certificate or an issue report."""
    spark = warehouse.spark
    model_files = list_folder(
        spark, warehouse.published(challenge, "artifacts", user_id), challenge
    )
    predictions = read_raw_csv_fields(
        spark, warehouse.published(challenge, "evaluation", user_id)
    )
    outputs = {"process": model_files.select("object_name"), "transform": predictions}
    output_rows = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in outputs.items()
    )
    check_results = materialize(
        quality.run_quality_checks(
            _with_entry_key(output_rows, challenge, user_id), OUTPUT_RULES
        )
    )
    with warehouse.publish(challenge, "quality", user_id) as publish_dir:
        publish_quality_reports(check_results, publish_dir)
    return not quality.build_certificates(check_results).isEmpty()


def submission_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = settings.PANEL_CHALLENGE,
    user_id: str = settings.HOUSE_USER,
    model: Model = LogisticModel(),
    script: str | None = None,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Run one submission: export the data, train, score the holdout, evaluate the result and certify it.

    The user's optional `script` transforms each layer first. Their previous outputs are unpublished at the
    start, so a failed run leaves no stale score or certificate. The new model makes the user eligible for rounds,
    and its holdout predictions are used to fit mixture weights. Returns a single summary row.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    entry = create_literal_df(
        spark,
        [(warehouse.challenges[challenge].name, user_id)],
        "challenge string, user_id string",
    )
    _withdraw_outputs(warehouse, challenge, user_id, entry, now)

    load_layer = partial(user_dataset, warehouse, user_id, script=script)
    layers = {
        "training": load_layer("training"),
        "evaluation": load_layer("evaluation").where(
            all_not_null("obs_date") & (col("ticker") != "")
        ),
    }
    training, holdout = _export_and_reload_layers(
        warehouse, (challenge, "submission_data", user_id), layers
    )
    model_dir = _train_user_model(warehouse, challenge, user_id, model, training)
    with warehouse.publish(challenge, "evaluation", user_id) as publish_dir:
        write_predictions(model.score(holdout, model_dir), publish_dir)

    published_predictions = read_predictions(
        spark, warehouse.published(challenge, "evaluation", user_id)
    )
    holdout_predictions = materialize(
        _with_entry_key(published_predictions, challenge, user_id)
    )
    n_train, evaluation, certified, *_ = run_concurrently(
        spark,
        filter_labelled(layers["training"]).count,
        partial(
            _evaluate_submission, warehouse, challenge, user_id, holdout_predictions
        ),
        partial(_certify_outputs, warehouse, challenge, user_id),
        partial(handover.list_models, warehouse, entry, entry, now),
        partial(handover.store_holdout, warehouse, entry, holdout_predictions, now),
    )
    schema = "n_train bigint, n_scored bigint, n_matched bigint, log_loss double, certified boolean"
    return create_literal_df(spark, [(n_train, *evaluation, certified)], schema)


def inference_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    challenge: str = settings.PANEL_CHALLENGE,
    user_id: str = settings.HOUSE_USER,
    model: Model = LogisticModel(),
    model_dir: str | None = None,
    script: str | None = None,
    now: datetime = settings.INFERENCE_TIME,
) -> DataFrame:
    """Score the live rounds with a user's saved model and publish the predictions, partitioned by round.

    Uses the model in `model_dir`, falling back to the user's latest submission. Raises `LookupError` if neither
    exists, except for `settings.HOUSE_USER`, whose model is trained on demand. The delivered predictions feed the
    completeness check and the blend, and a rerun overwrites them.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    load_layer = partial(user_dataset, warehouse, user_id, script=script)
    saved_model_dir = model_dir or warehouse.published(challenge, "artifacts", user_id)
    if not saved_model_dir and user_id != settings.HOUSE_USER:
        raise LookupError(f"{user_id} has no saved model for {challenge}.")
    layer = layer_to_score(warehouse.table(PANEL))

    def get_or_train_model() -> str:
        return saved_model_dir or _train_user_model(
            warehouse, challenge, user_id, model, load_layer("training")
        )

    def prepare_inference_data() -> DataFrame:
        return _export_and_reload_layers(
            warehouse,
            (challenge, "inference_data", user_id),
            {layer: load_layer(layer)},
        )[0]

    scored = model.score(
        *run_concurrently(spark, prepare_inference_data, get_or_train_model)
    )
    predictions = materialize(scored.select("obs_date", "ticker", "pred"))
    round_predictions = _with_entry_key(predictions, challenge, user_id).withColumn(
        "round_date", col("obs_date")
    )
    with warehouse.publish(challenge, "inference", user_id) as publish_dir:
        write_predictions(round_predictions, publish_dir, by=["round_date"])
    if layer == "inference":
        dated_predictions = round_predictions.where(all_not_null("round_date"))
        handover.deliver_predictions(
            warehouse,
            dated_predictions.select("challenge", "user_id", "round_date").distinct(),
            dated_predictions,
            now,
        )
    return predictions


def plugin_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    user_id: str = "momentum",
    model: Model = MOMENTUM_MODEL,
) -> DataFrame:
    """Train a user-defined model on the panel and score the live rounds, or the holdout if there are none.

    See `PandasModel` for the plugin interface. The job fails unless the output columns are date, ticker and pred.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    panel = warehouse.table(PANEL)
    model_dir = _train_user_model(
        warehouse,
        settings.PANEL_CHALLENGE,
        user_id,
        model,
        select_layer(panel, "training"),
    )
    return model.score(select_layer(panel, layer_to_score(panel)), model_dir).select(
        "obs_date", "ticker", "pred"
    )
