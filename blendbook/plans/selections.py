"""Filtered reads of the predictions and targets tables, used as job inputs. Filters are pushed down to the scans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blendbook.sources.schemas import PREDICTIONS, TARGETS
from blendbook.sources.warehouse import Warehouse

ACCEPTED_PREDICTIONS_TABLE = "accepted_predictions"


def _filter_by_challenges(df: DataFrame, challenges: Sequence[str] | None) -> DataFrame:
    return df if challenges is None else df.filter(col("challenge").isin(*challenges))


def get_predictions(
    warehouse: Warehouse, challenges: Sequence[str] | None = None
) -> DataFrame:
    return _filter_by_challenges(warehouse.table(PREDICTIONS), challenges)


def get_holdout_predictions(
    warehouse: Warehouse,
    challenges: Sequence[str] | None = None,
    accepted_only: bool = False,
) -> DataFrame:
    """Return holdout predictions; if `accepted_only`, just from files the last `prediction_key_guard` run accepted."""
    predictions = warehouse.table(
        ACCEPTED_PREDICTIONS_TABLE if accepted_only else PREDICTIONS
    )
    return _filter_by_challenges(predictions, challenges).filter(
        col("stage") == "evaluation"
    )


def get_live_predictions(
    warehouse: Warehouse, challenges: Sequence[str] | None = None
) -> DataFrame:
    return get_predictions(warehouse, challenges).filter(col("stage") == "inference")


def get_targets(
    warehouse: Warehouse, challenges: Sequence[str] | None = None
) -> DataFrame:
    return _filter_by_challenges(warehouse.table(TARGETS), challenges)
