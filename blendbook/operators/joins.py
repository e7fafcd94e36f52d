"""Join helpers for data with skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from blendbook.session import get_shuffle_partitions

TILE_ROWS = 256


def _get_column_types(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [dtype for _, dtype in df.select(*columns).dtypes]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on `join_keys`, to a lookup table with few rows per key. The join is null-safe.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides come directly
    from a shuffle. A side that was just aggregated by the same keys keeps its partitioning, which silently
    disables the skew join optimisation. Adding a hash of the keys to the join condition forces both sides to
    shuffle, and lets them sort on an integer instead of on strings.
    """
    if _get_column_types(df, join_keys) != _get_column_types(lookup_df, join_keys):
        raise TypeError(
            f"The keys {list(join_keys)} differ in type, so equal values would hash differently."
        )
    key_aliases = {key: f"_key_{key}" for key in join_keys}
    hash_condition = xxhash64(*key_aliases) == xxhash64(*key_aliases.values())
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [hash_condition, *key_conditions],
        how,
    ).drop(*key_aliases.values())


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, size: str
) -> DataFrame:
    """Perform a salted many-to-many inner join. On both sides, the `size` column must hold the key's row count.

    A hot key has a small input but is expensive to join, so AQE does not detect the skew. Its rows are salted
    into buckets on each side, and each pair of buckets is joined independently.
    """
    n_buckets = ceil(col(size) / TILE_ROWS).cast("int")

    def add_salt(df: DataFrame, salt_col: str, exploded_salt_col: str) -> DataFrame:
        salt = pmod(F.hash(*df.columns), n_buckets)
        return df.select(
            "*",
            salt.alias(salt_col),
            explode(sequence(lit(0), n_buckets - 1)).alias(exploded_salt_col),
        )

    salted_keys = [key, "_left_band", "_right_band"]
    n_partitions = get_shuffle_partitions(left_df.sparkSession)
    return (
        add_salt(left_df, "_left_band", "_right_band")
        .repartition(n_partitions, *salted_keys)
        .join(
            add_salt(right_df, "_right_band", "_left_band").drop(size).hint("merge"),
            salted_keys,
        )
        .drop("_left_band", "_right_band")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
