"""Model adapters for user-supplied training and scoring code."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, stddev_pop, when

from blendbook.models.features import LABEL, feature_vector, filled_sql, filter_labelled
from blendbook.models.gradient import probabilities
from blendbook.session import register_pickle_by_value
from blendbook.sources.files import FileSystemClient, resolve_arrow_location
from blendbook.sources.shards import PREDICTION_SCHEMA

register_pickle_by_value(__name__)

PREDICTION_COLUMNS = pa.schema(
    {"obs_date": pa.date32(), "ticker": pa.string(), "pred": pa.float64()}
)
MOMENTUM_FEATURE = "ret_close_12w"


def validate_predictions(output: object) -> pa.Table:
    """Convert scoring output to an Arrow table of obs_date, ticker and pred. Raise TypeError if it does not match."""
    if not isinstance(output, pd.DataFrame):
        raise TypeError(
            f"Scoring code must return a pandas DataFrame, not {type(output).__name__}."
        )
    names = [str(name).lower() for name in output.columns]
    if names != PREDICTION_COLUMNS.names:
        raise TypeError(
            f"Predictions must have exactly the columns {PREDICTION_COLUMNS.names}, not {names}."
        )
    table = pa.Table.from_pandas(
        output, preserve_index=False, nthreads=1
    ).rename_columns(names)
    for field, is_expected_type in zip(
        table.schema, (pa.types.is_date, pa.types.is_string, pa.types.is_floating)
    ):
        if len(table) and not (
            is_expected_type(field.type) or pa.types.is_null(field.type)
        ):
            raise TypeError(
                f"Column {field.name} of the predictions must not be of type {field.type}."
            )
    return (
        table.cast(PREDICTION_COLUMNS)
        if len(table)
        else PREDICTION_COLUMNS.empty_table()
    )


def _score_batches(
    predict: Callable, system: FileSystem, path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with system.open_input_file(path) as file:
        artifact = pickle.loads(file.read())
    for batch in batches:
        yield from validate_predictions(
            predict(artifact, batch.to_pandas())
        ).to_batches()


@dataclass(frozen=True)
class PandasModel:
    """Adapter for user-defined training and pandas scoring functions.

    `learn` takes the training layer as a Spark DataFrame and returns a picklable artifact.
    `predict` takes that artifact and an arbitrary batch of rows as a pandas DataFrame, and returns their obs_date,
    ticker and pred. Set `features` to the columns it needs to enable column pruning.

    Each task loads the artifact directly from the model directory, so its size is limited only by task memory.
    """

    learn: Callable[[DataFrame], Any]
    predict: Callable[[Any, pd.DataFrame], pd.DataFrame]
    features: Sequence[str] | None = None

    def train(self, training: DataFrame, model_dir: str) -> None:
        filesystem, directory = resolve_arrow_location(
            FileSystemClient(training.sparkSession).qualified(model_dir)
        )
        artifact = self.learn(training)
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(f"{directory}/model.pkl") as file:
            cloudpickle.dump(artifact, file)

    def score(self, rows: DataFrame, model_dir: str) -> DataFrame:
        filesystem, directory = resolve_arrow_location(
            FileSystemClient(rows.sparkSession).qualified(model_dir)
        )
        if self.features is not None:
            rows = rows.select("obs_date", "ticker", *self.features)
        return rows.mapInArrow(
            partial(_score_batches, self.predict, filesystem, f"{directory}/model.pkl"),
            PREDICTION_SCHEMA,
        )


@dataclass(frozen=True)
class SparkMlModel:
    """Adapter for any probabilistic `pyspark.ml` classifier with default column names, using imputed features."""

    classifier: Estimator

    def train(self, training: DataFrame, model_dir: str) -> None:
        labelled_df = filter_labelled(training).select(
            array_to_vector(feature_vector()).alias("features"),
            col(LABEL).cast("double").alias("label"),
        )
        Pipeline(stages=[self.classifier]).fit(labelled_df).save(
            f"{model_dir}/pipeline"
        )

    def score(self, rows: DataFrame, model_dir: str) -> DataFrame:
        pipeline = PipelineModel.load(f"{model_dir}/pipeline")
        scored_df = pipeline.transform(
            rows.withColumn("features", array_to_vector(feature_vector()))
        )
        return scored_df.select(
            *rows.columns, vector_to_array(col("probability"))[1].alias("pred")
        )


def _fit_momentum(training: DataFrame) -> dict:
    momentum = expr(filled_sql(MOMENTUM_FEATURE))
    stddev = when(F.min(momentum) < F.max(momentum), stddev_pop(momentum))
    return (
        training.agg(avg(momentum).alias("mean"), stddev.alias("deviation"))
        .first()
        .asDict()
    )


def _predict_momentum(saved: dict, rows: pd.DataFrame) -> pd.DataFrame:
    values = np.nan_to_num(
        rows[MOMENTUM_FEATURE].to_numpy(float), nan=0, posinf=0, neginf=0
    )
    scores = (
        (values - saved["mean"]) / saved["deviation"]
        if saved["deviation"]
        else np.zeros(len(rows))
    )
    return rows[["obs_date", "ticker"]].assign(pred=probabilities(scores))


# Built-in plugin: predicts the sigmoid of the standardised twelve-week return.
MOMENTUM_MODEL = PandasModel(_fit_momentum, _predict_momentum, [MOMENTUM_FEATURE])
