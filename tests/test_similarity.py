import math
from datetime import timedelta

import numpy as np
import pytest

from blendbook.operators import correlation, similarity
from blendbook.plans import integrity, integrity_sql
from blendbook.sources.schemas import PREDICTIONS
from tests.support import (
    HOLDOUT_DATE,
    assert_same_rows,
    holdout_prediction,
    rows,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def file(user_id: str, preds, first_key: int = 0) -> list[dict]:
    """Build a user's prediction rows for consecutive keys, with three dates per ticker."""
    return [
        holdout_prediction(
            user_id,
            f"T{key // 3}",
            pred,
            obs_date=HOLDOUT_DATE + timedelta(weeks=key % 3),
        )
        for key, pred in enumerate(preds, first_key)
    ]


def test_identical_submissions_handles_nulls_nans_and_duplicates(data, run):
    records = [("A", 0.0), ("A", 0.0), (None, math.nan), ("B", None)]
    submissions = {
        "ann": records,
        "Bob": [*records[:0:-1], ("A", -0.0)],
        "cyd": records[1:],
        "dee": [("A", 5e-324), *records[1:]],
    }
    data.add(
        predictions=[
            holdout_prediction(user, *record)
            for user in submissions
            for record in submissions[user]
        ]
    )
    assert collect_sorted_tuples(
        run(integrity.identical_submissions),
        "user_id",
        "first_user",
        "n_users",
        "n_rows",
    ) == [
        ("Bob", "Bob", 2, 4),
        ("ann", "Bob", 2, 4),
    ]


@pytest.mark.parametrize("crowded", [30, 1000])
def test_partial_overlaps_match_brute_force_comparison(data, run, monkeypatch, crowded):
    monkeypatch.setattr("blendbook.operators.tiles.KEYS_AT_ONCE", 25)
    monkeypatch.setattr(correlation, "MAX_COHORT_KEYS", 19)
    monkeypatch.setattr("blendbook.operators.joins.TILE_ROWS", 2)
    for name, value in {
        "CROWDED": crowded,
        "NODES_PER_BAND": 16,
        "TICKERS_PER_STRIP": 8,
    }.items():
        monkeypatch.setattr(correlation, name, value)
    rng = np.random.default_rng(5)
    signal = rng.uniform(0.2, 0.8, 60)
    key_probabilities = np.linspace(1, 0.15, 60)
    predictions = []
    for user in range(70):
        preds = (signal + rng.normal(0, rng.choice([0.015, 0.05, 0.2]), 60)).clip(0, 1)
        user_rows = [
            row
            for row, prob in zip(file(f"u{user}", preds), key_probabilities)
            if rng.random() < prob
        ]
        predictions += user_rows + [
            row | {"user_id": f"u{user} copy {n}"}
            for row in user_rows
            for n in range(3 * (user % 20 == 0))
        ]
    data.add(predictions=predictions)
    for job, sql in (
        (integrity.correlated_submissions, integrity_sql.CORRELATED_SUBMISSIONS),
        (integrity.copycat_clusters, integrity_sql.COPYCAT_CLUSTERS),
    ):
        expected = run_duckdb_sql(sql, data.path)
        assert len(expected) > 20
        assert_same_rows(rows(run(job)), expected)


def test_correlation_requires_twenty_shared_keys_and_nonzero_variance(data, run):
    preds = np.linspace(0.1, 0.9, 40)
    data.add(
        predictions=[
            *file("base", preds),
            *file("twenty", [*preds[20:], *[0.5] * 9], 20),
            *file("nineteen", [*[0.5] * 9, *preds[:19]], -9),
            *file("faint", 0.5 + preds * 1e-9, 100),
            *file("faint too", 0.3 + preds * 1e-9, 100),
            *file("flat here", [0.9, *[0.1] * 30], 199) * 3,
            *file("flat here too", [*[0.7] * 30, 0.2], 200),
        ]
    )
    assert collect_sorted_tuples(
        run(integrity.correlated_submissions).drop("challenge")
    ) == [
        ("base", "twenty", 20, pytest.approx(1)),
        ("faint", "faint too", 40, pytest.approx(1)),
    ]


def test_near_duplicates_are_clustered_transitively(data, run):
    values = np.random.default_rng(6).random(20 * 13)
    data.add(
        predictions=[
            row
            for n in range(12)
            for row in file(f"u{n * 5 % 12:02}", values[20 * n : 20 * n + 40], 20 * n)
        ]
    )
    actual = collect_sorted_tuples(
        run(integrity.copycat_clusters), "cluster_id", "cluster_size", "n_links"
    )
    assert actual == [("u00", 12, 1)] * 2 + [("u00", 12, 2)] * 10


def test_exact_duplicates_skip_pairwise_comparison(data, warehouse):
    values = np.random.default_rng(7).random(25)
    data.add(
        predictions=[row for user in range(2000) for row in file(f"u{user:04}", values)]
        + file("z", values / 2)
    )
    graph = similarity.build_similarity_graph(warehouse.table(PREDICTIONS), 0.99)
    assert graph.links.pairs().count() == 1
    assert (
        collect_sorted_tuples(
            similarity.find_clusters(graph), "cluster_id", "cluster_size", "n_links"
        )
        == [("u0000", 2001, 2000)] * 2001
    )


def test_hot_tickers_alone_do_not_generate_candidate_pairs(data, run, monkeypatch):
    candidate_dfs = []
    find_candidates = correlation._meetings
    monkeypatch.setattr(
        correlation,
        "_meetings",
        lambda series: candidate_dfs.append(find_candidates(series))
        or candidate_dfs[-1],
    )
    rng = np.random.default_rng(8)
    submissions = [
        file(f"u{n}", rng.random(18)) + file(f"u{n}", rng.random(3), 18 + 3 * n)
        for n in range(400)
    ]
    near_duplicate = [
        row | {"user_id": "v", "pred": row["pred"] / 2} for row in submissions[0]
    ]
    data.add(
        predictions=[
            row for submission in [*submissions, near_duplicate] for row in submission
        ]
    )
    assert collect_sorted_tuples(
        run(integrity.correlated_submissions), "user_a", "user_b", "n_shared"
    ) == [("u0", "v", 21)]
    assert candidate_dfs[0].count() == 1


def test_partial_overlaps_with_enough_shared_keys_skip_pair_enumeration(
    data, run, monkeypatch
):
    candidate_dfs = []
    find_candidates = correlation._meetings
    monkeypatch.setattr(
        correlation,
        "_meetings",
        lambda series: candidate_dfs.append(find_candidates(series))
        or candidate_dfs[-1],
    )
    rng = np.random.default_rng(10)
    submissions = [
        file(f"u{n}", rng.random(27)) + file(f"u{n}", rng.random(6), 27 + 3 * n)
        for n in range(800)
    ]
    near_duplicate = [
        row | {"user_id": "v", "pred": row["pred"] / 2} for row in submissions[5][:30]
    ]
    data.add(
        predictions=[
            row for submission in [*submissions, near_duplicate] for row in submission
        ]
    )
    assert collect_sorted_tuples(
        run(integrity.correlated_submissions), "user_a", "user_b", "n_shared"
    ) == [("u5", "v", 30)]
    assert candidate_dfs[0].isEmpty()


def test_near_duplicate_cohort_is_clustered_without_pair_enumeration(
    data, warehouse, monkeypatch
):
    for name, value in {"CROWDED": 20, "NODES_PER_BAND": 16}.items():
        monkeypatch.setattr(correlation, name, value)
    rng = np.random.default_rng(9)
    drift = rng.normal(0, 0.012, (80, 30)) * np.where(np.arange(80) % 25, 1, 5)[:, None]
    user_preds = (rng.uniform(0.2, 0.8, 30) + drift.cumsum(axis=0)).clip(0, 1)
    user_preds[::7, 4] = math.nan
    submissions = [file(f"u{n}", preds) for n, preds in enumerate(user_preds)]
    submissions += [
        file("exact copy", user_preds[3]),
        file("outsider", [*user_preds[60], 0.5]),
        file("bystander", [0.5, *user_preds[9]], 30),
    ]
    data.add(predictions=[row for submission in submissions for row in submission])

    graph = similarity.build_similarity_graph(warehouse.table(PREDICTIONS), 0.99)
    expected_pairs = [
        pair
        for pair in run_duckdb_sql(integrity_sql.CORRELATED_SUBMISSIONS, data.path)
        if pair["correlation"] >= 0.99
    ]
    assert graph.links.listed.isEmpty() and any(
        pair["user_a"] == "outsider" for pair in expected_pairs
    )
    assert_same_rows(rows(similarity.get_linked_user_pairs(graph)), expected_pairs)
    expected_clusters = run_duckdb_sql(integrity_sql.COPYCAT_CLUSTERS, data.path)
    assert len({row["cluster_id"] for row in expected_clusters}) > 1
    assert_same_rows(rows(similarity.find_clusters(graph)), expected_clusters)
