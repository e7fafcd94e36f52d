"""Score predictions against realised targets using built-in or custom metrics."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    least,
    lit,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from blendbook.functions import losses
from blendbook.functions.logic import is_finite, all_not_null
from blendbook.functions.losses import weighted_mean
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.ordered import with_running_totals, with_rank
from blendbook.operators.participants import ENTRY_KEY
from blendbook.session import materialize

TARGET_KEY = ("challenge", "obs_date", "ticker")
CALIBRATION_BANDS = 10
# Maximum number of distinct targets per key that a prediction is joined to directly.
FEW_TARGETS_THRESHOLD = 8


def binary(targets: DataFrame) -> DataFrame:
    return targets.filter(col("target_variable").isin(0, 1))


def deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Return one row per distinct target, with its occurrence count in `copies`."""
    return targets.groupBy(*TARGET_KEY, "target_variable").agg(
        count("*").alias("copies")
    )


def pair_up(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Join predictions to targets on challenge, date and ticker. Each row represents `copies` pairs.

    Deduplicating the targets first avoids a join explosion on keys that are frequent on both sides.
    """
    distinct_targets = deduplicate_targets(
        targets.filter(all_not_null("target_variable"))
    )
    return predictions.filter(all_not_null("pred")).join(
        distinct_targets, list(TARGET_KEY)
    )


def build_finite_pairs(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    return pair_up(predictions.filter(is_finite("pred")), targets)


def binary_pairs(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Join finite predictions to targets that are 0 or 1."""
    return build_finite_pairs(predictions, binary(targets))


def _build_harmonic_pairs(
    predictions: DataFrame, distinct_targets: DataFrame
) -> DataFrame:
    """Collapse the targets below and above each prediction into one pair per side and target sign.

    Replacing a side's targets with their harmonic mean preserves its total percentage error. The sums are
    computed in one ordered pass over each key's distinct targets and predictions.
    """
    target = col("target_variable")
    copies = col("copies")
    group_key = [*TARGET_KEY, "sign"]
    target_values = distinct_targets.select(
        *TARGET_KEY,
        signum(target).cast("int").alias("sign"),
        target.cast("double").alias("pred"),
        copies,
        zeroifnull(try_divide(copies, target)).alias("inverses"),
    )
    totals = target_values.groupBy(*group_key).agg(
        F.sum(copies).alias("n_all"), F.sum("inverses").alias("inverses_all")
    )
    pred_values = lookup_join(
        predictions.select(*TARGET_KEY, "pred").distinct(), totals, TARGET_KEY, "inner"
    )
    sum_columns = {"n_below": copies, "inverses_below": col("inverses")}
    running_totals = with_running_totals(
        union_all([target_values, pred_values]),
        group_key,
        ["pred", "n_all"],
        sum_columns,
    ).filter(all_not_null("n_all"))
    stacked_sides = expr(
        "stack(2, n_below, inverses_below, n_all - n_below, inverses_all - inverses_below)"
    )
    harmonic_mean = zeroifnull(try_divide(copies, col("inverses"))).alias(
        "target_variable"
    )
    side_totals = running_totals.select(
        *TARGET_KEY, "pred", stacked_sides.alias("copies", "inverses")
    ).filter(copies > 0)
    return lookup_join(
        predictions,
        side_totals.select(*TARGET_KEY, "pred", harmonic_mean, copies),
        [*TARGET_KEY, "pred"],
        "inner",
    )


def percentage_pairs(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Build pairs with the same counts and total percentage error as `pair_up`, but with bounded join fan-out."""
    distinct_targets = materialize(
        deduplicate_targets(
            targets.filter(all_not_null(*TARGET_KEY, "target_variable"))
        )
    )
    skewed_keys = (
        distinct_targets.groupBy(*TARGET_KEY)
        .count()
        .filter(col("count") > FEW_TARGETS_THRESHOLD)
        .drop("count")
    )
    non_null_preds = predictions.filter(all_not_null("pred"))
    if skewed_keys.isEmpty():
        return non_null_preds.join(distinct_targets, list(TARGET_KEY))
    direct_pairs = non_null_preds.join(
        lookup_join(distinct_targets, skewed_keys, TARGET_KEY, "anti"), list(TARGET_KEY)
    )
    return direct_pairs.unionByName(
        _build_harmonic_pairs(
            *(
                lookup_join(df, skewed_keys, TARGET_KEY, "semi")
                for df in (non_null_preds, distinct_targets)
            )
        )
    )


def pair_count(condition: Column) -> Column:
    """Return an aggregate expression that counts the pairs matching `condition`."""
    return zeroifnull(F.sum(when(condition, col("copies"))))


@dataclass(frozen=True)
class Metric:
    """A scoring metric over prediction-target pairs.

    `evaluate(pairs, by)` takes rows with pred, target_variable and copies. It returns one row per group of
    the `by` columns, with at least `n_matched` and `score`. `pairs(predictions, targets)` builds its input.
    """

    name: str
    evaluate: Callable[[DataFrame, Sequence[str]], DataFrame]
    pairs: Callable[[DataFrame, DataFrame], DataFrame] = pair_up


def mean_loss(loss_fn: Callable[[Column, Column], Column]) -> Column:
    """Return an aggregate expression that averages `loss_fn(target, pred)` over pairs, ignoring null losses."""
    return weighted_mean(loss_fn(col("target_variable"), col("pred")), col("copies"))


def mean_metric(name: str, loss_fn: Callable[[Column, Column], Column]) -> Metric:
    """Create a metric that averages `loss_fn(target, pred)`, excluding pairs with a null loss."""

    def evaluate(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
        has_loss = loss_fn(col("target_variable"), col("pred")).isNotNull()
        return pairs.groupBy(*by).agg(
            pair_count(has_loss).alias("n_matched"), mean_loss(loss_fn).alias("score")
        )

    return Metric(name, evaluate)


def _compute_roc_auc(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per group in one ordered pass over the distinct predictions."""
    target = col("target_variable")
    class_counts = (
        binary(pairs)
        .groupBy(*by, "pred")
        .agg(
            pair_count(target == 1).alias("positives"),
            pair_count(target == 0).alias("negatives"),
        )
    )
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return (
        with_running_totals(
            class_counts, by, ["pred"], {"negatives_so_far": col("negatives")}
        )
        .groupBy(*by)
        .agg(
            (n_positive + n_negative).alias("n_matched"),
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(
                F.sum(col("positives") * negatives_below),
                n_positive.cast("double") * n_negative,
            ).alias("score"),
        )
    )


LOG_LOSS = mean_metric("log_loss", losses.log_loss)
MAPE = replace(mean_metric("MAPE", losses.percentage_error), pairs=percentage_pairs)
AUC = Metric("auc", _compute_roc_auc)
METRICS = {metric.name: metric for metric in (LOG_LOSS, MAPE, AUC)}


def metric_name(metrics: Mapping[str, Metric], default: Metric) -> Column:
    """Return the name of the metric that `evaluate` applies to each row's challenge."""
    name = lit(default.name)
    for challenge, metric in metrics.items():
        name = when(col("challenge") == challenge, metric.name).otherwise(name)
    return name


def evaluate(
    predictions: DataFrame,
    targets: DataFrame,
    metrics: Mapping[str, Metric],
    default: Metric | None = None,
) -> DataFrame:
    """Score each user with their challenge's metric. Challenges not in `metrics` use `default`, if provided."""
    challenge = col("challenge")
    metrics = {name: metric for name, metric in metrics.items() if metric != default}
    metric_filters = [
        (metric, challenge.isin([name for name in metrics if metrics[name] == metric]))
        for metric in dict.fromkeys(metrics.values())
    ]
    if default:
        metric_filters.append((default, ~challenge.isin(list(metrics))))
    return union_all(
        metric.evaluate(
            metric.pairs(predictions.filter(condition), targets.filter(condition)),
            ENTRY_KEY,
        )
        for metric, condition in metric_filters
    )


def score_all_users(
    predictions: DataFrame, targets: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute `n_matched` and `aggregates` over each user's finite pairs, including users with no matches.

    The left join retains unmatched predictions, which avoids a second scan for the list of users.
    """
    distinct_targets = deduplicate_targets(
        targets.filter(all_not_null("target_variable"))
    )
    cleaned_preds = predictions.withColumn("pred", when(is_finite("pred"), col("pred")))
    return (
        cleaned_preds.join(distinct_targets, list(TARGET_KEY), "left")
        .groupBy(*ENTRY_KEY)
        .agg(pair_count(all_not_null("pred")).alias("n_matched"), *aggregates)
    )


def rank_users_by_round(live_pairs: DataFrame) -> DataFrame:
    """Compute each user's log-loss and rank per round. Losses equal to nine decimal places are tied."""
    round_key = ["challenge", "round_date"]
    scores = LOG_LOSS.evaluate(
        live_pairs.filter(all_not_null("round_date")), [*round_key, "user_id"]
    )
    return with_rank(scores, round_key, F.round("score", 9)).withColumnRenamed(
        "score", "log_loss"
    )


def compare_holdout_to_live(pairs: DataFrame) -> DataFrame:
    """Compare holdout and live log-loss for users with both. Flag `overfitted` if only holdout beats chance."""
    loss = losses.log_loss(col("target_variable"), col("pred"))
    aggregates = []
    for name, stage in (("holdout", "evaluation"), ("live", "inference")):
        in_stage = col("stage") == stage
        aggregates.append(pair_count(in_stage).alias(f"n_{name}"))
        aggregates.append(
            weighted_mean(when(in_stage, loss), col("copies")).alias(f"{name}_loss")
        )
    baseline_loss = round(math.log(2), 6)
    return (
        pairs.groupBy(*ENTRY_KEY)
        .agg(*aggregates)
        .filter(all_not_null("holdout_loss", "live_loss"))
        .withColumn(
            "overfitted",
            (F.round("holdout_loss", 6) < baseline_loss)
            & (F.round("live_loss", 6) > baseline_loss),
        )
    )


def compute_calibration(pairs: DataFrame) -> DataFrame:
    """Compare each user's mean prediction with the observed positive rate in ten equal-width probability bins."""
    pred = col("pred")
    target = col("target_variable")
    copies = col("copies")
    band = least(floor(pred * CALIBRATION_BANDS), lit(CALIBRATION_BANDS - 1)).cast(
        "int"
    )
    return (
        pairs.filter(pred.between(0, 1))
        .groupBy(*ENTRY_KEY, band.alias("band"))
        .agg(
            F.sum(copies).alias("n_matched"),
            weighted_mean(pred, copies).alias("mean_pred"),
            weighted_mean(target, copies).alias("positive_rate"),
            weighted_mean((pred - target) * (pred - target), copies).alias("brier"),
        )
    )
