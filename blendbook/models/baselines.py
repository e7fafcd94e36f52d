"""Baseline models that ignore the features. A submission must outperform them to merit a prize."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from blendbook.functions.logic import all_not_null
from blendbook.models.base import ExpressionModel
from blendbook.models.features import LABEL, filter_labelled

# Each parameter combination defines one spike model.
SPIKE_PARAM_GRID = {
    "direction": [1, -1],
    "intensity": [0.05, 0.1],
    "sample_fraction": [0.1, 0.3],
}

COPIES_PER_CHUNK = 10_000


class PriorModel(ExpressionModel):
    """Predicts the fraction of positive training labels for every row, or null if there are no labels."""

    def fit(self, train_df: DataFrame) -> dict:
        n_train, n_positive = (
            filter_labelled(train_df).agg(count("*"), count_if(col(LABEL) == 1)).first()
        )
        return {"n_train": n_train, "n_positive": n_positive}

    def probability(self, artifact: dict) -> Column:
        return try_divide(lit(artifact["n_positive"]), lit(artifact["n_train"]))


def class_distribution(train_df: DataFrame) -> DataFrame:
    """Return each label's row count and share of the labelled rows."""
    counts = (
        train_df.filter(all_not_null(LABEL))
        .groupBy(LABEL)
        .agg(count("*").alias("n_rows"))
    )
    return counts.withColumn(
        "share", col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows in a `copy` column, using count and explode to avoid a window function."""
    chunk_start = explode(sequence(lit(1), "copies", lit(COPIES_PER_CHUNK)))
    chunk_end = least(col("start") + COPIES_PER_CHUNK - 1, "copies")
    chunks = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("start", chunk_start)
    )
    return chunks.repartition(*df.columns, "start").select(
        *df.columns, explode(sequence("start", chunk_end)).alias("copy")
    )


def spike_predictions(train_df: DataFrame, df: DataFrame, seed: int) -> DataFrame:
    """Return each spike model's predictions: 1 / n_classes, shifted for a random sample of rows.

    Sampling hashes the seed, model parameters and row, so it is deterministic across retries and repartitioning.
    """
    n_classes = train_df.agg(count_distinct(LABEL)).first()[0]
    expanded_df = _number_duplicates(
        df.select("obs_date", "ticker").filter(lit(n_classes > 0))
    )
    for name, values in SPIKE_PARAM_GRID.items():
        expanded_df = expanded_df.withColumn(name, explode(lit(values)))
    columns = [*SPIKE_PARAM_GRID, "obs_date", "ticker"]
    random_value = (
        shiftrightunsigned(xxhash64(lit(seed), *columns, "copy"), 11) / 2.0**53
    )
    is_spiked = random_value < col("sample_fraction")
    shift = when(is_spiked, col("direction") * col("intensity")).otherwise(0.0)
    return expanded_df.select(
        *columns,
        is_spiked.alias("spiked"),
        (1 / max(n_classes, 1) + shift).alias("pred"),
    )
