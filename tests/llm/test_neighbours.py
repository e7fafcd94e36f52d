import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from blendbook.llm import jobs
from blendbook.llm.neighbours import build_index, recall, search_index
from blendbook.llm.vantage_tree import TreeSearch, build_tree
from blendbook.session import create_literal_df
from tests.llm import brute_force
from tests.support import collect_sorted_tuples


def create_vector_df(spark, rows):
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        {name: lit(name) for name in ("shard", "block", "score", "rank", "query_id")}
    )


def test_search_is_exact_with_relaxation_one(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(700, 4)) * rng.lognormal(size=(700, 1))).tolist()
    edge_case_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [1.0, -math.inf, 0.0, 0.0],
        [9.0],
        [1.0] * 6,
    ]
    rows = list(
        enumerate([*edge_case_vectors, *vectors, *[[5.0, 5.1, 5.2, 5.3]] * 300])
    )
    rows += [(None, vectors[0]), rows[20]]
    vectors_df = create_vector_df(spark, rows)
    query_ids = {*range(10), *range(0, 1100, 10)}
    index_df = build_index(vectors_df, leaf_size=8, shard_values=1500)
    result_df = search_index(
        index_df,
        vectors_df.filter(col("vec_id").isin(query_ids)),
        k=12,
        relaxation=1,
        block_values=200,
    )
    assert index_df.select("shard").distinct().count() == 3
    assert collect_sorted_tuples(result_df) == brute_force.top_k_neighbours(
        rows, query_ids, 12
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_vectors):
    rows = [(vec_id, [1.0 - vec_id, 0.5]) for vec_id in range(n_vectors)]
    vectors_df = create_vector_df(spark, rows)
    assert collect_sorted_tuples(
        search_index(build_index(vectors_df), vectors_df, k=20)
    ) == brute_force.top_k_neighbours(rows, {0, 1, 2}, 20)


@pytest.mark.parametrize("length_spread", [0, 0.5])
def test_recall_is_at_least_90_percent_with_relaxation_two(spark, length_spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 64))[rng.integers(0, 30, 6000)] + rng.normal(
        size=(6000, 64)
    )
    vectors *= rng.lognormal(sigma=length_spread, size=(6000, 1))
    inner_products = vectors[::20] @ vectors.T
    inner_products[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    expected = [
        (20 * query_idx, int(vec_id))
        for query_idx, top_k_ids in enumerate(np.argsort(-inner_products)[:, :20])
        for vec_id in top_k_ids
    ]
    vectors_df = create_vector_df(spark, enumerate(vectors.tolist()))
    result_df = search_index(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        k=20,
        relaxation=2,
    )
    assert (
        recall(
            result_df, create_literal_df(spark, expected, "query_id long, vec_id long")
        )
        >= 0.9
    )


def make_near_duplicate_vectors(longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Return test vectors and the exact top-20 neighbours of every 20th vector.

    A third of the vectors are near-duplicates. All have unit norm except the last, whose norm is `longest`.
    """
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = rng.normal(size=64) + 0.1 * rng.normal(size=(1000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-1] *= longest
    inner_products = vectors[::20] @ vectors.T
    inner_products[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    return vectors, np.argsort(-inner_products)[:, :20]


def test_job_finds_exact_neighbours_among_near_duplicates_below_max_norm(
    spark, tmp_path
):
    vectors, top_k_ids = make_near_duplicate_vectors(longest=1.1)
    create_vector_df(spark, enumerate(vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = {
        (20 * query_idx, rank + 1, int(vec_id))
        for (query_idx, rank), vec_id in np.ndenumerate(top_k_ids)
    }
    assert (
        set(
            collect_sorted_tuples(
                jobs.nearest_neighbours(spark, str(tmp_path)),
                "query_id",
                "rank",
                "vec_id",
            )
        )
        == expected
    )


@pytest.mark.parametrize("longest", [1.02, 1.1, 1.4])
def test_relaxed_search_finds_near_duplicates_despite_norm_outlier(longest):
    vectors, top_k_ids = make_near_duplicate_vectors(longest)
    ids = np.arange(len(vectors))
    result_ids = TreeSearch(
        build_tree(ids, vectors, leaf_size=128),
        ids[::20],
        vectors[::20],
        20,
        relaxation=2,
    ).ids
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(top_k_ids, result_ids)
            ]
        )
        >= 0.95
    )


def test_triangle_inequality_pruning_increases_with_relaxation():
    points = np.random.default_rng(3).normal(size=(4000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = build_tree(np.arange(4000), points, leaf_size=16)
    exact_comparisons, relaxed_comparisons = (
        TreeSearch(tree, np.arange(100), points[:100], 5, relaxation).compared
        for relaxation in (1, 3)
    )
    assert relaxed_comparisons < 0.6 * exact_comparisons < 0.2 * 100 * 4000
