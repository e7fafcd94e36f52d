"""Prediction coverage and participation streaks for the weekly rounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
    zeroifnull,
)

from blendbook.functions.logic import is_true, all_not_null
from blendbook.operators.joins import lookup_join
from blendbook.operators.participants import ENTRY_KEY
from blendbook.session import materialize


def compute_coverage(
    live_predictions: DataFrame, inference_panel: DataFrame
) -> DataFrame:
    """Count covered tickers, missing tickers and rows outside the round's ticker universe, per round and user."""
    file_key = ["challenge", "round_date", "user_id"]
    universe = (
        inference_panel.filter(all_not_null("obs_date", "ticker"))
        .select("obs_date", "ticker")
        .distinct()
    )
    expected_counts = universe.groupBy(col("obs_date").alias("round_date")).agg(
        count("*").alias("n_expected")
    )

    in_universe = is_true(col("listed") & (col("obs_date") == col("round_date")))
    covered_ticker = when(in_universe & col("pred").between(0, 1), col("ticker"))
    counts_by_file = (
        lookup_join(
            live_predictions,
            universe.withColumn("listed", lit(True)),
            ["obs_date", "ticker"],
        )
        .filter(all_not_null("round_date"))
        .groupBy(*file_key)
        .agg(
            count_distinct(covered_ticker).alias("n_covered"),
            count_if(~in_universe).alias("n_outside"),
        )
    )
    n_expected = zeroifnull("n_expected")
    return lookup_join(counts_by_file, expected_counts, ["round_date"]).select(
        *file_key,
        n_expected.alias("n_expected"),
        "n_covered",
        (n_expected - col("n_covered")).alias("n_missing"),
        "n_outside",
    )


def compute_streaks(live_predictions: DataFrame) -> DataFrame:
    """Compute the number of rounds joined and the longest and current streaks, per challenge and user.

    Each window partition holds one row per round, regardless of the number of users or predictions.
    """
    user_rounds = materialize(
        live_predictions.filter(all_not_null("round_date"))
        .select(*ENTRY_KEY, "round_date")
        .distinct()
    )
    latest_first = col("round_date").desc()
    calendar = (
        user_rounds.select("challenge", "round_date")
        .distinct()
        .withColumn(
            "age",
            row_number().over(Window.partitionBy("challenge").orderBy(latest_first)),
        )
    )
    # Gaps and islands: rounds in the same streak have the same number of missed rounds after them.
    missed_since = col("age") - row_number().over(
        Window.partitionBy(*ENTRY_KEY).orderBy(latest_first)
    )
    return (
        lookup_join(user_rounds, materialize(calendar), ["challenge", "round_date"])
        .withColumn("missed_since", missed_since)
        .groupBy(*ENTRY_KEY, "missed_since")
        .agg(
            count("*").alias("length"),
            F.min("round_date").alias("first"),
            F.max("round_date").alias("last"),
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            F.sum("length").alias("n_rounds"),
            F.min("first").alias("first_round"),
            F.max("last").alias("last_round"),
            F.max("length").alias("longest_streak"),
            zeroifnull(F.max(when(col("missed_since") == 0, col("length")))).alias(
                "current_streak"
            ),
        )
    )
