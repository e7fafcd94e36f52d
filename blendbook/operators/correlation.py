"""Exact pairwise Pearson correlations between sparse series, over each pair's shared (date, ticker) keys.

A self-join of the predictions would produce one row per pair and key. Three techniques avoid that.

Tiling. Tickers are grouped into strips, and each strip's nodes are hashed into bands. One task multiplies the
dense matrix of two bands (a tile), aggregating hundreds of keys for all of its pairs at once.

Prefix filtering. Each node defers its most frequent tickers, as long as their total key count stays below the
minimum overlap. Two nodes with enough shared keys must then also share a ticker that neither deferred. A ticker
that every node defers therefore generates no candidate pairs; it is only looked up for candidates found elsewhere.

Cohorts. The nodes that retain a hot ticker after prefix filtering form its cohort, whose tiles receive their full
series across all tickers. Their pairs are evaluated within the task, which emits only the links. A node with many
hot tickers, such as a near-duplicate of a large file, joins only the first cohort to limit replication of its series.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    xxhash64,
)

from blendbook.operators import tiles
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.tiles import SUM_EXPRESSIONS, LinkRule, covariation
from blendbook.session import materialize, get_shuffle_partitions

TICKERS_PER_STRIP = 32
NODES_PER_BAND = 512
KEYS_PER_BAND = 2_000_000
# A ticker with more nodes than this is treated as a hot key.
CROWDED = 256
MAX_COHORTS_PER_NODE = 8
# A node with more keys than this would fill a tile on its own, so it is compared strip by strip instead.
MAX_COHORT_KEYS = KEYS_PER_BAND // 8


def _apply_per_tile(
    series: DataFrame,
    group_col: str,
    tile_func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash each group's nodes into bands and apply `tile_func` to the series of each pair of bands."""
    n_bands = ceil(
        greatest(
            approx_count_distinct("node", 0.1) / NODES_PER_BAND,
            F.sum("n_keys") / KEYS_PER_BAND,
        )
    )
    tile_key = [group_col, "low_band", "high_band"]
    n_partitions = get_shuffle_partitions(series.sparkSession)
    return (
        lookup_join(
            series,
            series.groupBy(group_col).agg(n_bands.alias("bands")),
            [group_col],
            "inner",
        )
        # Spread large groups across partitions before replicating their rows to tiles.
        .repartition(n_partitions, "node", "ticker_id")
        .withColumn("band", pmod(xxhash64("node"), "bands"))
        .withColumn("other", explode(sequence(lit(0), col("bands") - 1)))
        .withColumns(
            {"low_band": least("band", "other"), "high_band": greatest("band", "other")}
        )
        .drop("bands", "other", "crowd", "n_keys")
        .repartition(n_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(lambda table: tile_func(table), schema)
    )


def _meetings(series: DataFrame) -> DataFrame:
    """Compute partial sums for node pairs that share a key, with one row per pair and overlapping strip."""
    series_with_strip = series.withColumn(
        "strip", expr(f"ticker_id DIV {TICKERS_PER_STRIP}")
    )
    return _apply_per_tile(
        series_with_strip, "strip", tiles.partial_sums, tiles.PAIR_SCHEMA
    )


def _find_cohorts(kept: DataFrame) -> DataFrame:
    """Return each eligible node's `cohorts`, identified by the IDs of their hot tickers."""
    hot_ticker_sort_key = when(
        col("crowd") > CROWDED, struct(-col("crowd"), "ticker_id")
    )
    eligible_nodes = (
        kept.groupBy("node")
        .agg(
            F.min(hot_ticker_sort_key).alias("first"),
            count(hot_ticker_sort_key).alias("n_crowded"),
            F.sum("n_keys").alias("size"),
        )
        .filter(col("size") <= MAX_COHORT_KEYS)
    )
    return (
        lookup_join(
            kept.filter(hot_ticker_sort_key.isNotNull()),
            eligible_nodes,
            ["node"],
            "inner",
        )
        .filter(
            (col("n_crowded") <= MAX_COHORTS_PER_NODE)
            | (col("ticker_id") == col("first.ticker_id"))
        )
        .groupBy("node")
        .agg(collect_list("ticker_id").alias("cohorts"))
    )


def _select_deferred_tickers(series: DataFrame, min_shared: int) -> DataFrame:
    """Select each node's most frequent tickers while their cumulative key count stays below `min_shared`."""
    frequency_window = Window.partitionBy("node").orderBy(
        col("crowd").desc(), "ticker_id"
    )
    return (
        series.select(
            "node",
            "ticker_id",
            "crowd",
            "n_keys",
            row_number().over(frequency_window).alias("rank"),
        )
        # The rank limit is applied before the shuffle, so the running sum never processes all of a node's rows.
        .filter(col("rank") < min_shared)
        .withColumn("held", F.sum("n_keys").over(frequency_window))
        .filter(col("held") < min_shared)
        .select("node", "ticker_id")
    )


def _lookup_deferred_terms(
    pairs: DataFrame, deferred_tickers: DataFrame, series: DataFrame
) -> DataFrame:
    """Look up each pair's sum terms for the tickers that either node deferred."""
    pair_tickers = union_all(
        lookup_join(
            pairs, deferred_tickers.withColumnRenamed("node", side), [side], "inner"
        )
        for side in "ab"
    ).distinct()
    for side in "ab":
        points = series.select(
            col("node").alias(side),
            "ticker_id",
            map_from_entries("points").alias(f"of_{side}"),
        )
        pair_tickers = lookup_join(pair_tickers, points, [side, "ticker_id"], "inner")
    return (
        pair_tickers.select("a", "b", "of_b", explode("of_a").alias("day", "x"))
        .withColumn("y", col("of_b")[col("day")])
        .filter(col("y").isNotNull())
        .selectExpr(
            "a", "b", *(f"{term} AS {name}" for name, term in SUM_EXPRESSIONS.items())
        )
    )


def _sum_by_pair(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in SUM_EXPRESSIONS)
    )


@dataclass
class Links:
    """Links between nodes. Links within cohorts may be too numerous to materialize, so they are computed lazily."""

    rule: LinkRule
    listed: DataFrame
    cohort_series: DataFrame | None

    def _with_cohorts(
        self,
        non_cohort_df: DataFrame,
        tile_func: Callable[[LinkRule, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        if self.cohort_series is None:
            return non_cohort_df
        return non_cohort_df.unionByName(
            _apply_per_tile(
                self.cohort_series, "cohort", partial(tile_func, self.rule), schema
            )
        )

    def pairs(self) -> DataFrame:
        """Return every linked pair of nodes a < b, with `n_shared` and `correlation`."""
        sums = self._with_cohorts(self.listed, tiles.links, tiles.PAIR_SCHEMA)
        pearson = covariation(sums, "x", "y") / sqrt(
            covariation(sums, "x", "x") * covariation(sums, "y", "y")
        )
        n_shared = col("n").cast("bigint")
        return sums.select(
            "a",
            "b",
            n_shared.alias("n_shared"),
            least(pearson, lit(1.0)).alias("correlation"),
        )

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Return (`node`, `joined_to`) edges with the same connected components as the links.

        `nodes` supplies each node's `n_users`. A node's `n_linked` values sum to the user count of its linked nodes.
        """
        directed_edges = union_all(
            self.listed.selectExpr(f"{src} node", f"{dst} joined_to")
            for src, dst in ("ab", "ba")
        )
        edges_with_counts = lookup_join(
            directed_edges,
            nodes.selectExpr("node joined_to", "n_users n_linked"),
            ["joined_to"],
        )
        return self._with_cohorts(
            edges_with_counts, tiles.neighbours, tiles.NEIGHBOUR_SCHEMA
        )


def find_links(observations: DataFrame, rule: LinkRule) -> Links:
    """Find all pairs of nodes that satisfy the link rule.

    `observations` has one `value` per challenge, ticker, obs_date and node, plus the node's n_users. For
    numerical stability, each node's values should be centred and have roughly unit scale.
    """
    points = collect_list(struct(unix_date("obs_date").alias("day"), "value")).alias(
        "points"
    )
    per_ticker = observations.groupBy("challenge", "ticker", "node", "n_users")
    ticker_series = materialize(per_ticker.agg(count("*").alias("n_keys"), points))
    # Tickers with similar node counts tend to share nodes, so assigning IDs in this order keeps strips dense.
    tickers = materialize(
        ticker_series.groupBy("challenge", "ticker")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
        .sortWithinPartitions("challenge", "crowd", "ticker")
        .withColumn("ticker_id", monotonically_increasing_id())
    )
    series = lookup_join(ticker_series, tickers, ["challenge", "ticker"], "inner").drop(
        "challenge", "ticker"
    )

    is_hot_ticker = col("crowd") > CROWDED
    if tickers.filter(is_hot_ticker).isEmpty():
        partial_sums = _meetings(
            series.withColumn("cohorts", lit(None).cast("array<bigint>"))
        )
        cohort_series = None
    else:
        series = materialize(series)
        deferred_tickers = materialize(
            _select_deferred_tickers(series.filter(is_hot_ticker), rule.min_shared)
        )
        prefix_series = lookup_join(
            series, deferred_tickers, ["node", "ticker_id"], "anti"
        )
        cohorts = materialize(_find_cohorts(prefix_series))
        candidate_sums = materialize(
            _sum_by_pair(_meetings(lookup_join(prefix_series, cohorts, ["node"])))
        )
        partial_sums = candidate_sums.unionByName(
            _lookup_deferred_terms(
                candidate_sums.select("a", "b"),
                deferred_tickers,
                series.filter(is_hot_ticker),
            )
        )
        cohort_series = lookup_join(series, cohorts, ["node"], "inner").withColumn(
            "cohort", explode("cohorts")
        )
    sums = _sum_by_pair(partial_sums)
    return Links(rule, materialize(sums.filter(rule.holds(sums))), cohort_series)
