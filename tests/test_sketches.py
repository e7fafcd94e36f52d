"""Test that approximate aggregates are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from blendbook.operators import sketches
from blendbook.plans import metering, operations, scores
from tests.support import rows, sample_dir, run_duckdb_sql


def assert_near_rank(estimate: float, values: list[float], quantile: float) -> None:
    sorted_values = sorted(values)
    tolerance = 0.01 * len(values) + 1
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate) + 1 - tolerance
        <= quantile * len(values)
        <= bisect_right(sorted_values, estimate) + tolerance
    )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_task_durations(spark):
    sql = """SELECT dag_id, task_id, list(duration) AS durations FROM task_instances
             WHERE state = 'success' AND isfinite(duration) GROUP BY ALL"""
    exact = {
        (row["dag_id"], row["task_id"]): row["durations"]
        for row in run_duckdb_sql(sql, sample_dir("sf0.1"))
    }
    for row in rows(operations.approx_task_durations(spark, sample_dir("sf0.1"))):
        durations = exact.pop((row["dag_id"], row["task_id"]))
        assert (row["n_tasks"], row["max_seconds"]) == (len(durations), max(durations))
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_near_rank(row[name], durations, quantile)
    assert not exact


def test_prediction_spread(spark):
    sql = """SELECT challenge, stage, obs_date, list(pred) AS preds, count(DISTINCT ticker) AS n_tickers
             FROM predictions WHERE obs_date IS NOT NULL AND isfinite(pred) GROUP BY ALL"""
    exact = {
        (row["challenge"], row["stage"], row["obs_date"]): row
        for row in run_duckdb_sql(sql, sample_dir("sf0.1"))
    }
    for row in rows(scores.approx_prediction_spread(spark, sample_dir("sf0.1"))):
        group = exact.pop((row["challenge"], row["stage"], row["obs_date"]))
        assert (row["n_rows"], row["n_tickers"]) == (
            len(group["preds"]),
            approx_count(group["n_tickers"]),
        )
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_near_rank(row[name], group["preds"], quantile)
    assert not exact


def test_weekly_users(spark):
    sql = "SELECT date_trunc('week', registry_timestamp)::DATE AS week, user_id, workflow_id FROM cloud_usage"
    usage = run_duckdb_sql(sql, sample_dir("sf0.1"))
    estimates = rows(metering.approx_weekly_users(spark, sample_dir("sf0.1")))
    assert sorted(row["week_start"] for row in estimates) == sorted(
        {row["week"] for row in usage}
    )
    for row in estimates:
        week = row["week_start"]
        weekly_usage = [
            (record["user_id"], record["workflow_id"])
            for record in usage
            if record["week"] == week
        ]
        four_week_users = {
            record["user_id"]
            for record in usage
            if week - timedelta(weeks=3) <= record["week"] <= week
        }
        assert row["n_rows"] == len(weekly_usage)
        assert row["weekly_users"] == approx_count(
            len({user for user, _ in weekly_usage})
        )
        assert row["weekly_runs"] == approx_count(len(set(weekly_usage)))
        assert row["four_week_users"] == approx_count(len(four_week_users))


def test_four_week_window_uses_calendar_weeks_with_gaps_and_high_cardinality(spark):
    usage_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id",
        "'run' AS workflow_id",
        "TIMESTAMP_NTZ '2024-04-01' + make_dt_interval(array(0, 21, 28)[int(id % 3)]) AS registry_timestamp",
    )
    estimates = [
        row["four_week_users"]
        for row in rows(
            sketches.estimate_weekly_activity(usage_df).orderBy("week_start")
        )
    ]
    assert estimates == [
        approx_count(100_000),
        approx_count(200_000),
        approx_count(200_000),
    ]
