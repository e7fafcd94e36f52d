"""Weighted blends of user predictions.

Missing predictions are imputed as 0.5. A blend is therefore 0.5 plus a sum over the existing
predictions, so the dense user-by-target matrix is never built.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    unix_date,
    when,
    zeroifnull,
)

from blendbook.functions.logic import is_finite, all_not_null
from blendbook.functions.losses import (
    NEUTRAL_PROBABILITY,
    clip_probability,
    likelihood,
    log_loss,
    negative_log_likelihood,
    weighted_mean,
)
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.scoring import TARGET_KEY, binary, deduplicate_targets
from blendbook.session import materialize

ROUND_KEY = ("challenge", "round_date")


def is_valid_prediction() -> Column:
    """Check that a prediction is in [0, 1] and has a non-null date and ticker."""
    return all_not_null("obs_date", "ticker") & col("pred").between(0, 1)


def usable_predictions(
    predictions: DataFrame, group_cols: Sequence[str] = ("challenge",)
) -> DataFrame:
    """Filter to valid predictions and average each user's duplicates."""
    valid_preds = predictions.filter(is_valid_prediction())
    return valid_preds.groupBy(*group_cols, "user_id", "obs_date", "ticker").agg(
        avg("pred").alias("pred")
    )


def prediction_date_ranges(
    valid_preds: DataFrame, group_cols: Sequence[str] = ("challenge",)
) -> DataFrame:
    """Return the distinct user count and the first and last predicted date for each group."""
    return valid_preds.groupBy(*group_cols).agg(
        count_distinct("user_id").alias("n_users"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def join_targets_to_ranges(targets: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Join each target to every date range of its challenge that contains its date."""
    return lookup_join(targets, date_ranges, ["challenge"], "inner").filter(
        "obs_date BETWEEN first_date AND last_date"
    )


def prediction_stats_by_target(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the mean, min and max prediction per target across all users, imputing missing ones as 0.5."""
    valid_preds = materialize(usable_predictions(predictions))
    observed_stats = valid_preds.groupBy(*TARGET_KEY).agg(
        count("*").alias("n"),
        F.sum("pred").alias("total"),
        F.min("pred").alias("low"),
        F.max("pred").alias("high"),
    )
    cases = join_targets_to_ranges(
        binary(targets).filter(all_not_null("ticker")),
        materialize(prediction_date_ranges(valid_preds)),
    ).distinct()
    n_filled = col("n_users") - zeroifnull("n")
    imputed_pred = when(n_filled > 0, NEUTRAL_PROBABILITY)
    return cases.join(observed_stats, list(TARGET_KEY), "left").select(
        *TARGET_KEY,
        "target_variable",
        zeroifnull("n").alias("n_present"),
        n_filled.alias("n_filled"),
        ((zeroifnull("total") + NEUTRAL_PROBABILITY * n_filled) / col("n_users")).alias(
            "mean_pred"
        ),
        least("low", imputed_pred).alias("min_pred"),
        greatest("high", imputed_pred).alias("max_pred"),
    )


def published_blend(
    predictions: DataFrame, weights: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the published blend: the weighted sum of predictions per date and ticker.

    Only users with a weight are included. Unlike during fitting, a missing prediction contributes zero.
    """
    mean_preds = (
        predictions.filter(all_not_null("obs_date", "ticker"))
        .groupBy(*group_cols, "user_id", "obs_date", "ticker")
        .agg(avg(when(is_finite("pred"), col("pred"))).alias("pred"))
    )
    return (
        lookup_join(
            mean_preds,
            weights.select(*group_cols, "user_id", "weight"),
            [*group_cols, "user_id"],
            "inner",
        )
        .groupBy(*group_cols, "obs_date", "ticker")
        .agg(
            count("pred").alias("n_models"),
            zeroifnull(F.sum(col("weight") * col("pred"))).alias("pred"),
        )
    )


def _shares_to_weights(shares: DataFrame) -> DataFrame:
    return shares.select(
        col("problem_id").alias("challenge"),
        col("ref_date").alias("round_date"),
        "user_id",
        col("prize_percentage").cast("double").alias("weight"),
    )


def _weighted_predictions(live_predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner-join user weights to the valid predictions whose `obs_date` equals their `round_date`."""
    valid_preds = usable_predictions(
        live_predictions.filter(col("obs_date") == col("round_date")), ROUND_KEY
    )
    return materialize(
        lookup_join(valid_preds, weights, [*ROUND_KEY, "user_id"], "inner")
    )


def _blend_offset() -> Column:
    """Return a prediction's weighted contribution to the blend's offset from 0.5."""
    return col("weight") * (col("pred") - NEUTRAL_PROBABILITY)


def _round_cases(
    targets: DataFrame, weighted_preds: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Assign each target to the round on its date, and add its `blend` and any extra aggregates."""
    target_aggs = weighted_preds.groupBy(*TARGET_KEY).agg(
        F.sum(_blend_offset()).alias("shift"), *extra_aggs
    )
    cases = deduplicate_targets(binary(targets)).join(
        target_aggs, list(TARGET_KEY), "left"
    )
    return cases.withColumns(
        {
            "round_date": col("obs_date"),
            "blend": NEUTRAL_PROBABILITY + zeroifnull("shift"),
        }
    )


def _loss(blend: Column) -> Column:
    return log_loss(col("target_variable"), blend)


def leave_one_out_losses(
    live_predictions: DataFrame, targets: DataFrame, shares: DataFrame
) -> DataFrame:
    """For each share, compute the log-loss of the round's blend with and without that user's contribution.

    Excluding a user affects only the cases they predicted, so a single pass covers all users.
    """
    weights = _shares_to_weights(shares)
    copies = col("copies")
    blend = col("blend")
    weighted_preds = _weighted_predictions(live_predictions, weights)
    cases = materialize(_round_cases(targets, weighted_preds))
    round_stats = cases.groupBy(*ROUND_KEY).agg(
        F.sum(copies).alias("n_cases"),
        weighted_mean(_loss(blend), copies).alias("blend_loss"),
    )
    user_stats = (
        lookup_join(weighted_preds, cases, [*TARGET_KEY, "round_date"], "inner")
        .groupBy(*ROUND_KEY, "user_id")
        .agg(
            F.sum(copies).alias("n"),
            F.sum(copies * (_loss(blend - _blend_offset()) - _loss(blend))).alias(
                "extra_loss"
            ),
        )
    )
    return lookup_join(
        weights.join(user_stats, [*ROUND_KEY, "user_id"], "left"),
        round_stats,
        ROUND_KEY,
        "inner",
    ).select(
        col("challenge").alias("problem_id"),
        col("round_date").alias("ref_date"),
        "user_id",
        zeroifnull("n").alias("n_predicted"),
        "blend_loss",
        (col("blend_loss") + zeroifnull("extra_loss") / col("n_cases")).alias(
            "loss_without"
        ),
    )


def optimality_gaps(
    live_predictions: DataFrame, targets: DataFrame, shares: DataFrame
) -> DataFrame:
    """Compute each round's log-loss under the recorded shares, and its `best_ratio`.

    A user's ratio is the mean of their likelihood divided by the blend's. Log-loss is convex in the weights,
    so no other weights can reduce it by more than the maximum ratio minus 1.
    """
    weights = _shares_to_weights(shares)
    copies = col("copies")
    target = col("target_variable")
    weighted_preds = _weighted_predictions(live_predictions, weights)
    user_counts = weights.groupBy(*ROUND_KEY).agg(count("*").alias("n_users"))
    blend_likelihood = clip_probability(likelihood(target, col("blend")))
    cases = materialize(
        lookup_join(
            _round_cases(targets, weighted_preds, count("*").alias("n_present")),
            user_counts,
            ROUND_KEY,
            "inner",
        ).withColumns(
            {
                "loss": negative_log_likelihood(blend_likelihood),
                "pull": copies / blend_likelihood,
                "fill": fill_value(),
            }
        )
    )
    round_stats = cases.groupBy(*ROUND_KEY, "n_users").agg(
        F.sum(copies).alias("n_cases"),
        weighted_mean(col("loss"), copies).alias("blend_loss"),
        F.sum(col("fill") * col("pull")).alias("common"),
    )
    max_user_terms = (
        lookup_join(weighted_preds, cases, [*TARGET_KEY, "round_date"], "inner")
        .groupBy(*ROUND_KEY, "user_id")
        .agg(
            F.sum((likelihood(target, col("pred")) - col("fill")) * col("pull")).alias(
                "own"
            )
        )
        .groupBy(*ROUND_KEY)
        .agg(F.max("own").alias("best_own"), count("*").alias("n_predicting"))
    )
    missing_user_term = when(zeroifnull("n_predicting") < col("n_users"), 0.0)
    return round_stats.join(max_user_terms, list(ROUND_KEY), "left").select(
        col("challenge").alias("problem_id"),
        col("round_date").alias("ref_date"),
        "n_users",
        "blend_loss",
        (
            (col("common") + greatest("best_own", missing_user_term)) / col("n_cases")
        ).alias("best_ratio"),
    )


def fill_value() -> Column:
    """Return the baseline likelihood for a case predicted by `n_present` of `n_users` users.

    The baseline is 0.5, the value imputed for missing predictions. If none are missing, any baseline works,
    and 0 keeps sums exact when every user assigned the true class a near-zero probability.
    """
    return when(col("n_present") == col("n_users"), 0.0).otherwise(NEUTRAL_PROBABILITY)


def backtest(
    live_predictions: DataFrame, targets: DataFrame, shares: DataFrame
) -> DataFrame:
    """Compute each round's log-loss under the most recent prior shares and under equal weights."""
    weights = _shares_to_weights(shares).withColumnRenamed("round_date", "weights_date")
    valid_preds = materialize(
        usable_predictions(
            live_predictions.filter(all_not_null("round_date")), ROUND_KEY
        )
    )

    # As-of join: union rounds and share dates into one date-level timeline per challenge.
    share_dates = weights.select(
        "challenge", "weights_date", col("weights_date").alias("round_date")
    ).distinct()
    date_window = Window.partitionBy("challenge").orderBy(unix_date("round_date"))
    prior_dates_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    rounds = materialize(
        union_all([prediction_date_ranges(valid_preds, ROUND_KEY), share_dates])
        .select(
            *ROUND_KEY,
            "n_users",
            F.max("weights_date").over(prior_dates_window).alias("weights_date"),
        )
        .filter(all_not_null("n_users", "weights_date"))
    )

    round_date_preds = lookup_join(
        valid_preds.filter(col("obs_date") == col("round_date")),
        rounds,
        ROUND_KEY,
        "inner",
    )
    weighted_preds = lookup_join(
        round_date_preds, weights, ["challenge", "weights_date", "user_id"]
    )
    cases = _round_cases(
        targets,
        weighted_preds,
        F.sum(col("pred") - NEUTRAL_PROBABILITY).alias("unweighted_shift"),
    )
    equal_blend = NEUTRAL_PROBABILITY + zeroifnull("unweighted_shift") / col("n_users")
    return (
        lookup_join(cases, rounds, ROUND_KEY, "inner")
        .groupBy(*ROUND_KEY, "weights_date")
        .agg(
            F.sum("copies").alias("n_cases"),
            weighted_mean(_loss(col("blend")), col("copies")).alias("carried_loss"),
            weighted_mean(_loss(equal_blend), col("copies")).alias("equal_loss"),
        )
    )
