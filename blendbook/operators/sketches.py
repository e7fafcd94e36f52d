"""Approximate monitoring metrics from mergeable sketches, whose size is bounded regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from blendbook.functions.logic import is_finite, all_not_null
from blendbook.functions.times import week_start

# Quantiles have a relative rank error of at most 1/2,000; distinct counts have a standard error of 0.8%.
QUANTILE_ACCURACY = 2000
DISTINCT_SKETCH_BITS = 14


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return an aggregate expression for each named quantile, all computed from one sketch."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def _distinct_sketch(*columns: str) -> Column:
    return hll_sketch_agg(
        when(all_not_null(*columns), xxhash64(*columns)), DISTINCT_SKETCH_BITS
    )


def estimate_task_durations(tasks: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of successful task durations, per workflow and task."""
    return (
        tasks.filter((col("state") == "success") & is_finite("duration"))
        .groupBy("dag_id", "task_id")
        .agg(
            count("*").alias("n_tasks"),
            *_quantiles("duration", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
            F.max("duration").alias("max_seconds"),
        )
    )


def estimate_weekly_activity(usage: DataFrame) -> DataFrame:
    """Estimate distinct users and runs per week. Four-week user counts merge weekly sketches to avoid a rescan."""
    weekly_sketches = usage.groupBy(week_start("registry_timestamp").alias("week")).agg(
        count("*").alias("n_rows"),
        _distinct_sketch("user_id").alias("users"),
        _distinct_sketch("user_id", "workflow_id").alias("runs"),
    )

    def get_current_week_value(value: Column) -> Column:
        return F.max(when(col("weeks_later") == 0, value))

    return (
        weekly_sketches.withColumn("weeks_later", explode(lit([0, 1, 2, 3])))
        .groupBy(date_add("week", col("weeks_later") * 7).alias("week_start"))
        .agg(
            get_current_week_value(col("n_rows")).alias("n_rows"),
            get_current_week_value(hll_sketch_estimate("users")).alias("weekly_users"),
            get_current_week_value(hll_sketch_estimate("runs")).alias("weekly_runs"),
            hll_sketch_estimate(hll_union_agg("users")).alias("four_week_users"),
        )
        .filter(all_not_null("n_rows"))
    )


def estimate_prediction_spread(predictions: DataFrame) -> DataFrame:
    """Estimate prediction quantiles and distinct ticker counts per challenge, stage and date."""
    return (
        predictions.filter(all_not_null("obs_date") & is_finite("pred"))
        .groupBy("challenge", "stage", "obs_date")
        .agg(
            count("*").alias("n_rows"),
            *_quantiles("pred", {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
            hll_sketch_estimate(_distinct_sketch("ticker")).alias("n_tickers"),
        )
    )
