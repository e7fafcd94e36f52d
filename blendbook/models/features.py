"""Feature preparation for models: layer selection, missing value imputation and training set aggregation."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, nanvl

from blendbook.operators.vector_sums import VectorSumAggregator
from blendbook.session import register_pickle_by_value
from blendbook.sources.schemas import FEATURES

register_pickle_by_value(__name__)

LABEL = "target_variable"


def select_layer(panel: DataFrame, layer: str) -> DataFrame:
    """Return the user-facing rows of a layer. Only the training layer includes the label column."""
    layer_df = panel.filter(col("layer") == layer).drop("layer")
    return layer_df if layer == "training" else layer_df.drop(LABEL)


def layer_to_score(panel: DataFrame) -> str:
    """Return "inference" (the live rounds) if that layer has rows, otherwise "evaluation" (the holdout)."""
    return "evaluation" if select_layer(panel, "inference").isEmpty() else "inference"


def filter_labelled(training: DataFrame) -> DataFrame:
    return training.filter(col(LABEL).isin(0, 1))


# Expressions over all features use SQL strings because building them with the Column API takes seconds.
def _is_finite_sql(feature: str) -> str:
    return f"abs({feature}) < double('infinity')"


def filled_sql(feature: str) -> str:
    """Return a SQL expression that replaces a feature's null, NaN and infinite values with 0."""
    return f"if({_is_finite_sql(feature)}, {feature}, 0D)"


def feature_vector() -> Column:
    return expr(f"array({', '.join(map(filled_sql, FEATURES))})")


def missing_feature_count() -> Column:
    """Count the features in each row that `feature_vector` imputes."""
    return expr(
        sum_sql([f"if({_is_finite_sql(feature)}, 0, 1)" for feature in FEATURES])
    )


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since chaining hundreds of terms would overflow the analyser's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({sum_sql(terms[:middle])} + {sum_sql(terms[middle:])})"


def linear_score(parameters: Sequence[float]) -> Column:
    """Return the bias (the first parameter) plus the weighted sum of the features."""
    bias, *weights = parameters
    terms = [
        f"{weight!r}D * {filled_sql(feature)}"
        for feature, weight in zip(FEATURES, weights, strict=True)
    ]
    return expr(sum_sql([f"{bias!r}D", *terms]))


def sigmoid(score: Column) -> Column:
    """Convert a score to a probability. NaN scores, caused by extreme feature values, map to 0.5."""
    return nanvl(1 / (1 + exp(-score)), lit(0.5))


def _pack_blocks(
    recode: Callable | None, dtype: type, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = np.column_stack(batch.columns)
        if recode:
            matrix[:, 1:-1] = recode(matrix[:, 1:-1])
        yield pa.record_batch({"block": [matrix.astype(dtype, copy=False).tobytes()]})


def _block_sums(
    statistic: Callable, dtype: type, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    for block in batch["block"]:
        matrix = np.frombuffer(block.as_py(), dtype).reshape(-1, len(FEATURES) + 2)
        yield 0, statistic(matrix[:, :-1], matrix[:, -1])


class TrainingSet:
    """Context manager that caches the labelled rows on the executors as dense matrix blocks.

    `recode` optionally encodes the features more compactly, e.g. as bin indices. Blocks are stored as `dtype`.
    """

    def __init__(
        self,
        training: DataFrame,
        recode: Callable | None = None,
        dtype: type = np.float64,
    ):
        feature_exprs = (f"{filled_sql(feature)} AS {feature}" for feature in FEATURES)
        labelled_df = filter_labelled(training).selectExpr(
            "1D AS constant", *feature_exprs, f"double({LABEL}) AS label"
        )
        self._blocks = labelled_df.mapInArrow(
            partial(_pack_blocks, recode, dtype), "block binary"
        )
        self._dtype = dtype

    def __enter__(self) -> "TrainingSet":
        self._sums = VectorSumAggregator(self._blocks.persist())
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def total(
        self, statistic: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum `statistic(inputs, labels)` over all blocks in one pass. Input column 0 is the constant 1."""
        sums = self._sums.of(partial(_block_sums, statistic, self._dtype))
        return (
            sums[0]
            if sums
            else statistic(np.zeros((0, len(FEATURES) + 1), self._dtype), np.zeros(0))
        )
