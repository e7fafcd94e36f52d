import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, trim, when

from blendbook.llm.exact_dedup import find_exact_duplicates
from blendbook.llm.ranges import RangePartitioner, to_sortable_bytes
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    random_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    docs_df = create_corpus_df(
        spark, [(1, "ab"), (2, "a b"), (3, "ab\n"), (4, "AB"), (5, None), (6, "")]
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    ) == [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 5, 2),
        (6, 5, 2),
    ]


def test_groups_spanning_range_partitions_match_brute_force(spark):
    rng = random.Random(1)
    prefix = random_text(rng, 40)
    long_text = random_text(rng, 150_000)
    hot_key_texts = [
        text + " " * rng.randrange(4)
        for text in (prefix, prefix + "!")
        for _ in range(150)
    ]
    shared_prefix_texts = [f"{prefix} {i % 70}" for i in range(100)]
    rows = with_edge_case_rows(
        assign_doc_ids(
            [
                *EDGE_CASE_TEXTS,
                *hot_key_texts,
                *shared_prefix_texts,
                long_text,
                long_text + "x",
                "\t" + long_text,
                "a\x00",
            ]
        )
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(create_corpus_df(spark, rows))
    ) == brute_force.exact_duplicate_groups(rows)


def test_supports_custom_normalization_and_ranking(spark):
    docs_df = create_corpus_df(spark, [(1, "Ab"), (2, "aB  "), (3, "a b")])
    result_df = find_exact_duplicates(
        docs_df, normalise=lambda text: F.lower(trim(text)), rank=lambda _: lit(0)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_range_partitions_are_ordered_and_split_skewed_values(spark):
    skewed_value = when(col("id") % 3 > 0, 7).otherwise(col("id"))
    keys_df = spark.range(-3000, 3000).select(
        concat(to_sortable_bytes(skewed_value), to_sortable_bytes(col("id"))).alias(
            "key"
        )
    )
    partitioner = RangePartitioner(keys_df, col("key"), 16)
    partition_stats = collect_sorted_tuples(
        keys_df.groupBy(partitioner.of(col("key"))).agg(
            F.min("key"), F.max("key"), count("*")
        )
    )
    assert [stats[0] for stats in partition_stats] == list(range(partitioner.count))
    assert all(
        lower[2] < upper[1]
        for lower, upper in zip(partition_stats, partition_stats[1:])
    )
    assert max(stats[3] for stats in partition_stats) < 6000 / 4
