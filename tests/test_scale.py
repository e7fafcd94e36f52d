"""Test the operators that distribute large and skewed tables across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    rank,
    sha2,
    spark_partition_id,
    substring,
    zeroifnull,
)

from blendbook.operators.components import connected_components
from blendbook.operators.joins import lookup_join, tiled_join
from blendbook.operators.ordered import with_running_totals, with_rank
from blendbook.operators.vector_sums import VectorSumAggregator
from blendbook.plans import billing, metering, scores
from blendbook.session import create_literal_df, materialize
from tests.support import (
    holdout_prediction,
    physical_plan,
    sample_dir,
    target_row,
    collect_sorted_tuples,
)


@pytest.fixture
def eager_skew_splitting(configure, no_broadcasts):
    """Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and some keys are null."""
    return spark.range(0, 6000, 1, 6).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 301 END AS key",
        "id",
        "if(id % 5 = 0, NULL, hash(id) % 100) AS value",
    )


def test_lookup_join_allows_skew_splitting_unlike_plain_join(
    skewed, eager_skew_splitting
):
    counts_df = skewed.groupBy("key").agg(count("*").alias("n"))
    assert "skew=true" not in physical_plan(skewed.join(counts_df, "key", "left"))
    assert "skew=true" in physical_plan(lookup_join(skewed, counts_df, ["key"]))
    assert lookup_join(skewed, counts_df, ["key"], "inner").count() == skewed.count()


def test_lookup_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError):
        lookup_join(skewed, skewed.selectExpr("int(key) AS key"), ["key"])


def test_scoring_uses_skew_join_for_hot_ticker(data, run, eager_skew_splitting):
    for part in range(4):
        tickers = ["HOT"] * 500 + [f"T{n}" for n in range(100)]
        data.add(
            predictions=[
                holdout_prediction(f"u{part}-{n}", ticker, n / 600)
                for n, ticker in enumerate(tickers)
            ]
        )
    data.add(targets=[target_row(ticker, 1) for ticker in tickers])
    assert "skew=true" in physical_plan(run(scores.eval_log_loss))


def test_materialized_table_is_broadcast_only_below_threshold(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.adaptive.enabled": "false",
        }
    )

    def is_broadcast(text_length: int) -> bool:
        text = substring(sha2(col("key").cast("string"), 512), 1, text_length)
        lookup_df = materialize(
            skewed.select("key").distinct().withColumn("text", text).coalesce(1)
        )
        return "BroadcastHashJoin" in physical_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )

    assert is_broadcast(4)
    assert not is_broadcast(128)


def test_tiled_join_returns_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr("blendbook.operators.joins.TILE_ROWS", 4)
    df = spark.range(40).selectExpr(
        "if(id < 30, 0, id) AS key", "if(id < 30, 30, 1) AS size", "id"
    )
    left = df.withColumnRenamed("id", "a")
    right = df.withColumnRenamed("id", "b")
    assert collect_sorted_tuples(
        tiled_join(left, right, "key", "size"), "a", "b"
    ) == collect_sorted_tuples(left.join(right, "key"), "a", "b")


def test_running_totals_match_window_functions_and_split_hot_key_across_partitions(
    skewed, many_partitions
):
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "*", zeroifnull(F.sum("value").over(window)), F.max("value").over(window)
    )
    actual = with_running_totals(
        skewed, ["key"], ["id"], {"total": col("value")}, {"top": col("value")}
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)
    hot_key_rows_per_task = (
        actual.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert hot_key_rows_per_task.count() > 1


def test_with_rank_matches_window_rank(skewed, many_partitions):
    expected = skewed.withColumn(
        "place", rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted_tuples(
        with_rank(skewed, ["key"], col("value"))
    ) == collect_sorted_tuples(expected)


def test_vector_sums_with_multi_level_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr("blendbook.operators.vector_sums.FAN_IN", 2)

    def emit_keyed_vectors(batch):
        for value in batch["id"].to_pylist():
            yield value % 2, np.array([1, value])

    sums = VectorSumAggregator(spark.range(0, 100, 1, 7)).of(emit_keyed_vectors)
    assert {key: vector.tolist() for key, vector in sums.items()} == {
        0: [50, 2450],
        1: [50, 2500],
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(300, 599))]
    edges += [tuple(rng.sample(range(600, 800), 2)) for _ in range(120)]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        create_literal_df(spark, edges + edges[:5], "a int, b int"), "a", "b"
    )
    assert collect_sorted_tuples(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_plans_push_down_filters_prune_columns_and_avoid_shuffles(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(scores.eval_log_loss(spark, sample_dir("sf0.001")))
    assert "EqualTo(stage,evaluation)" in plan and "uploaded_at" not in plan
    plan = physical_plan(metering.transfer_metering(spark, sample_dir("sf0.001")))
    assert "In(task_id" in plan and "xcom" not in plan and "Exchange" not in plan
    assert "Exchange hashpartitioning" not in physical_plan(
        billing.usage_costing(spark, sample_dir("sf0.001"))
    )
