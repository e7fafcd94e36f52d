"""Checks for primary-key and not-null constraints, which Parquet doesn't enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from blendbook.functions.logic import all_not_null
from blendbook.operators.joins import lookup_join, union_all
from blendbook.session import materialize
from blendbook.sources.schemas import Table

ACCEPTED = "accepted"
INCOMPLETE = "incomplete"
KEY_CLASH = "key_clash"
ALREADY_STORED = "already_stored"


def filter_by_batch_keys(
    existing_df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose key appears in the batch.

    If the batch is materialized and small enough to broadcast, the table is filtered without a shuffle.
    """
    return lookup_join(existing_df, batch.select(*key).distinct(), key, "semi")


def validate_candidates(
    candidates: DataFrame,
    existing_df: DataFrame,
    table: Table,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add a `verdict` to each candidate row for `table`, using the first rule that matches.

    INCOMPLETE: a required column is null. ALREADY_STORED: an existing row matches it on all `compare_cols`,
    e.g. after a rerun. KEY_CLASH: an existing row or another complete candidate has its key. Otherwise ACCEPTED.
    """
    batch = materialize(candidates)
    is_complete = all_not_null(*table.required)
    compare_values = struct(
        *(col(name).cast(table.columns[name]).alias(name) for name in compare_cols)
    )

    # There are usually few conflicting keys, so they can be joined to the batch without another shuffle.
    duplicate_keys = (
        batch.filter(is_complete)
        .groupBy(*table.key)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    existing_matches = filter_by_batch_keys(
        existing_df, batch.filter(is_complete), table.key
    ).select(*table.key, compare_values.alias("_stored"))
    conflicts = (
        union_all([duplicate_keys, existing_matches])
        .groupBy(*table.key)
        .agg(F.max("_stored").alias("_stored"))
    )
    conflicts = materialize(conflicts).withColumn("_contested", lit(True))
    verdict = (
        when(~is_complete, INCOMPLETE)
        .when(col("_stored") == compare_values, ALREADY_STORED)
        .when(col("_contested"), KEY_CLASH)
        .otherwise(ACCEPTED)
    )
    return lookup_join(batch, conflicts, table.key).select(
        *batch.columns, verdict.alias("verdict")
    )


def count_constraint_violations(
    df: DataFrame,
    key: Sequence[str],
    required_cols: Sequence[str],
    nullable_key: Sequence[str] = (),
) -> DataFrame:
    """Return a single row with counts of total rows, incomplete rows, duplicate keys and surplus rows.

    Duplicates are only counted when all `key` columns are non-null. Nulls in `nullable_key` columns compare equal.
    """
    key_counts = df.groupBy(*key, *nullable_key).agg(
        count("*").alias("n_rows"),
        count_if(~all_not_null(*key, *required_cols)).alias("n_incomplete"),
    )
    is_duplicate = all_not_null(*key) & (col("n_rows") > 1)
    return key_counts.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        zeroifnull(F.sum("n_incomplete")).alias("n_incomplete"),
        count_if(is_duplicate).alias("n_repeated_keys"),
        zeroifnull(F.sum(when(is_duplicate, col("n_rows") - 1))).alias(
            "n_surplus_rows"
        ),
    )
