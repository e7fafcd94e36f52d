"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from blendbook.operators.joins import lookup_join
from blendbook.session import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (0 until the first non-null value) and maxima per group, including the current row.

    A window partitioned by `group_cols` would process an entire group in one task. Instead, the rows are
    range-partitioned into evenly sized blocks. Each block computes a local window and combines it with the
    group's totals from preceding blocks. `order_cols` must uniquely identify the rows within a group.
    """
    maxima = maxima or {}
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    partitioned = materialize(
        df.withColumns({**sums, **maxima})
        .repartitionByRange(*group_cols, *order_cols)
        .withColumn("_block", spark_partition_id())
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        partitioned.groupBy(*group_cols, "_block")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            *group_cols,
            "_block",
            count("*").over(preceding_window).alias("_earlier"),
            *(
                expr.over(preceding_window).alias(f"_carried_{name}")
                for name, expr in aggregates.items()
            ),
        )
        .filter(col("_earlier") > 0)
    )

    local_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: expr.over(local_window) for name, expr in aggregates.items()}
    )
    # Safe to broadcast: only a block's first group can start in an earlier block, so there are fewer rows than blocks.
    return lookup_join(
        local_totals, broadcast(preceding_totals), [*group_cols, "_block"]
    ).select(
        *(column for column in df.columns if column not in aggregates),
        *(
            (zeroifnull(name) + zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ),
        *(greatest(name, f"_carried_{name}").alias(name) for name in maxima),
    )


def with_rank(df: DataFrame, group_cols: Sequence[str], score: Column) -> DataFrame:
    """Add the rank as `place`: 1 plus the number of rows in the group with a lower score. Ties share a rank.

    Rows are aggregated by score before sorting, so any number of tied rows is ranked as a single row.
    """
    # Materialize the score: it is a join key, and recomputing a floating-point value could give a different result.
    scored = materialize(df.withColumn("_score", score))
    score_counts = scored.groupBy(*group_cols, "_score").agg(count("*").alias("_tied"))
    ranks = with_running_totals(
        score_counts, group_cols, ["_score"], {"_through": col("_tied")}
    ).select(*group_cols, "_score", (col("_through") - col("_tied") + 1).alias("place"))
    return lookup_join(scored, ranks, [*group_cols, "_score"]).drop("_score")
