"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from blendbook.operators.joins import lookup_join
from blendbook.session import materialize, scratch_scope


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "child", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return lookup_join(edges, _min_parents(edges), ["child"]).select(
        new_child.alias("child"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child has exactly one parent and no children."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return node_stats.filter((col("is_child") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). A chain of n nodes takes about log n iterations, and no adjacency list is collected.
    """
    with scratch_scope(links.sparkSession) as persist_result:
        edges = materialize(
            links.filter(col(src_col) != col(dst_col))
            .select(
                greatest(src_col, dst_col).alias("child"),
                least(src_col, dst_col).alias("parent"),
            )
            .distinct()
        )
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
        members = edges.select(
            explode(array("child", "parent")).alias("node"),
            col("parent").alias("component"),
        )
        return persist_result(members.distinct())
