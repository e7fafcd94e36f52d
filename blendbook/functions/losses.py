"""Per-prediction loss functions. A metric is the mean of these losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log, when

# Lower bounds for the log-loss probability and the percentage error denominator.
MIN_PROBABILITY = 1e-15
MIN_DIVISOR = 2.0**-52
# Imputed when a user's prediction is missing.
NEUTRAL_PROBABILITY = 0.5


def likelihood(target: Column, pred: Column) -> Column:
    """Return the predicted probability of the true class."""
    return when(target == 1, pred).otherwise(1 - pred)


def clip_probability(probability: Column) -> Column:
    return least(greatest(probability, lit(MIN_PROBABILITY)), lit(1.0))


def negative_log_likelihood(probability: Column) -> Column:
    """Return the negative log of the clipped probability."""
    return 0.0 - log(clip_probability(probability))


def log_loss(target: Column, pred: Column) -> Column:
    """Return the binary log loss, or null if the prediction is null or the target is not 0 or 1."""
    return when(
        target.isin(0, 1) & pred.isNotNull(),
        negative_log_likelihood(likelihood(target, pred)),
    )


def percentage_error(target: Column, pred: Column) -> Column:
    """Return the absolute error as a fraction of the target. A zero target gives a huge value, not an undefined one."""
    actual = target.cast("double")
    return F.abs(actual - pred) / greatest(F.abs(actual), lit(MIN_DIVISOR))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the non-null values into a weighted mean."""
    return F.sum(value * weight) / F.sum(when(value.isNotNull(), weight))
