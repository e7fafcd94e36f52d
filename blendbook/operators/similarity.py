"""Detect users with duplicate or near-duplicate predictions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from blendbook.functions.fingerprints import fingerprint
from blendbook.operators.blending import usable_predictions
from blendbook.operators.components import connected_components
from blendbook.operators.correlation import Links, find_links
from blendbook.operators.joins import lookup_join, tiled_join, union_all
from blendbook.operators.participants import ENTRY_KEY
from blendbook.operators.tiles import LinkRule
from blendbook.operators.uploads import FILE_KEY
from blendbook.session import materialize

MIN_SHARED_KEYS = 20
CONTENT_COLUMNS = ("obs_date", "ticker", "pred")


def find_duplicate_files(predictions: DataFrame) -> DataFrame:
    """Return files whose rows exactly match another user's file for the same challenge, stage and round."""
    files = materialize(
        predictions.groupBy(*FILE_KEY).agg(
            count("*").alias("n_rows"),
            fingerprint(*CONTENT_COLUMNS).alias("fingerprint"),
        )
    )
    group_key = ["challenge", "stage", "round_date", "fingerprint"]
    groups = files.groupBy(*group_key).agg(
        F.min("user_id").alias("first_user"), count("*").alias("n_users")
    )
    duplicates = lookup_join(
        files, groups.filter(col("n_users") > 1), group_key, "inner"
    )
    return duplicates.select(*FILE_KEY, "first_user", "n_users", "n_rows")


class SimilarityGraph(NamedTuple):
    """A graph in which users with identical usable predictions share a node, so duplicates are never compared.

    `members` has columns challenge, user_id, node, n_users (users in the node) and n_keys (keys it predicts).
    """

    members: DataFrame
    links: Links


def build_similarity_graph(
    predictions: DataFrame, min_correlation: float, min_shared: int = MIN_SHARED_KEYS
) -> SimilarityGraph:
    """Link the users of a challenge whose predictions correlate over at least `min_shared` common keys."""
    usable_preds = materialize(usable_predictions(predictions))
    pred_range = F.max("pred") - F.min("pred")
    file_stats = materialize(
        usable_preds.groupBy(*ENTRY_KEY)
        .agg(
            count("*").alias("n_keys"),
            avg("pred").alias("centre"),
            # Use a tolerance because averaging duplicates can add floating-point error to a constant series.
            when(pred_range > 1e-14 * F.max("pred"), pred_range).alias("width"),
            fingerprint(*CONTENT_COLUMNS).alias("fingerprint"),
        )
        .filter(col("width").isNotNull() & (col("n_keys") >= min_shared))
        .withColumn("file_id", monotonically_increasing_id())
    )
    nodes = file_stats.groupBy("challenge", "fingerprint").agg(
        F.min("file_id").alias("node"), count("*").alias("n_users")
    )
    members = materialize(
        lookup_join(file_stats, nodes, ["challenge", "fingerprint"], "inner").drop(
            "fingerprint"
        )
    )

    node_preds = lookup_join(
        usable_preds, members.filter(col("file_id") == col("node")), ENTRY_KEY, "inner"
    )
    normalised_pred = (col("pred") - col("centre")) / col("width")
    links = find_links(
        node_preds.withColumn("value", normalised_pred),
        LinkRule(min_shared, min_correlation),
    )
    return SimilarityGraph(
        members.select(*ENTRY_KEY, "node", "n_users", "n_keys"), links
    )


def get_linked_user_pairs(graph: SimilarityGraph) -> DataFrame:
    """Return all linked user pairs, with user_a < user_b. Users with identical predictions are linked too."""
    members = graph.members
    nodes = members.select("node", "n_users", "n_keys").distinct()
    self_links = nodes.filter(col("n_users") > 1).selectExpr(
        "node a", "node b", "n_keys n_shared", "1D correlation"
    )
    links = lookup_join(
        union_all([graph.links.pairs(), self_links]),
        nodes.selectExpr("node b", "n_users"),
        ["b"],
        "inner",
    )
    user_links = lookup_join(
        links, members.selectExpr("node a", "challenge", "user_id one"), ["a"], "inner"
    )
    return (
        tiled_join(
            user_links,
            members.selectExpr("node b", "n_users", "user_id other"),
            key="b",
            size="n_users",
        )
        .filter((col("a") != col("b")) | (col("one") < col("other")))
        .select(
            "challenge",
            least("one", "other").alias("user_a"),
            greatest("one", "other").alias("user_b"),
            "n_shared",
            "correlation",
        )
    )


def find_clusters(graph: SimilarityGraph) -> DataFrame:
    """Return each linked user's link count, cluster size and cluster id (the cluster's smallest user id)."""
    nodes = graph.members.groupBy("node", "n_users").agg(
        F.min("user_id").alias("first_user")
    )
    neighbours = materialize(graph.links.neighbours(nodes))
    linked_nodes = materialize(
        nodes.join(
            neighbours.groupBy("node").agg(F.sum("n_linked").alias("n")), "node", "left"
        )
        .join(connected_components(neighbours, "node", "joined_to"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", col("n_users") - 1 + zeroifnull("n"))
        .filter(col("n_links") > 0)
    )
    clusters = linked_nodes.groupBy("component").agg(
        F.min("first_user").alias("cluster_id"), F.sum("n_users").alias("cluster_size")
    )
    labels = lookup_join(linked_nodes, clusters, ["component"]).select(
        "node", "cluster_id", "cluster_size", "n_links"
    )
    return lookup_join(
        graph.members.select(*ENTRY_KEY, "node"), labels, ["node"], "inner"
    ).drop("node")
