"""Integrity jobs: detect accounts that submit the same model and so share or multiply its prize."""

from pyspark.sql import DataFrame, SparkSession

from blendbook.operators import similarity
from blendbook.plans.selections import get_holdout_predictions, get_predictions
from blendbook.sources.warehouse import Warehouse


def identical_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find prediction files that duplicate another user's file for the same challenge, stage and round."""
    return similarity.find_duplicate_files(
        get_predictions(Warehouse(spark, data_dir, output_dir))
    )


def correlated_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_correlation: float = 0.9,
    min_shared: int = similarity.MIN_SHARED_KEYS,
) -> DataFrame:
    """Find pairs of users whose holdout predictions are highly correlated and therefore largely redundant."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    holdout = get_holdout_predictions(warehouse, warehouse.challenges.binary)
    return similarity.get_linked_user_pairs(
        similarity.build_similarity_graph(holdout, min_correlation, min_shared)
    )


def copycat_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_correlation: float = 0.99,
    min_shared: int = similarity.MIN_SHARED_KEYS,
) -> DataFrame:
    """Find connected components of accounts linked by near-duplicate holdout predictions."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    holdout = get_holdout_predictions(warehouse, warehouse.challenges.binary)
    return similarity.find_clusters(
        similarity.build_similarity_graph(holdout, min_correlation, min_shared)
    )
