"""The mixture weight optimisation problem and a basic expectation-maximisation (EM) solver.

A user's likelihood for a case is the probability they assigned to its true class. The optimal mixture
maximises the mean log of the weighted sum of likelihoods, subject to the weights being non-negative and
summing to 1. The numbers of users and cases are unbounded, so the problem is stored as sparse tables.

Most predictions come from a few users who cover much of the market. These are shuffled once into per-case arrays,
so each pass only needs a scan. All other predictions are stored as rows and joined to the cases on each pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from blendbook.functions.losses import (
    MIN_PROBABILITY,
    likelihood,
    negative_log_likelihood,
    weighted_mean,
)
from blendbook.operators.blending import (
    fill_value,
    join_targets_to_ranges,
    is_valid_prediction,
    usable_predictions,
)
from blendbook.operators.case_lists import build_case_lists
from blendbook.operators.joins import lookup_join, union_all
from blendbook.operators.participants import ENTRY_KEY
from blendbook.operators.scoring import binary
from blendbook.operators.vector_sums import VectorSumAggregator
from blendbook.session import (
    create_literal_df,
    materialize,
    scratch_scope,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Join key used in every pass: two independent 64-bit hashes of the fit, date and ticker.
CASE_KEY = ("key_high", "key_low")
# Predictions this close to 0 or 1 can give the true class zero probability.
NEAR_CERTAIN = 1e-3
# The weight vector for this many users is 8 MB, small enough to broadcast to every task.
MAX_BROADCAST_USERS = 1_000_000
# Each fit lists its top users by prediction count, among those meeting the minimum. The cap bounds per-case arrays.
MIN_LISTED_PREDICTIONS = 2000
MAX_LISTED_USERS = 512
LISTED_USERS_SCHEMA = "fit bigint, user_id string, place int"


class NoTargetsError(ValueError):
    """Raised when the predicted date range has no realised targets to fit on."""


def _hash_case_key() -> list[Column]:
    return [
        xxhash64(lit(name), "fit", "obs_date", "ticker").alias(name)
        for name in CASE_KEY
    ]


def gain(pred: Column, min_likelihood: float) -> Column:
    """Return a prediction's likelihood, floored at `min_likelihood`, minus the fill value for missing predictions."""
    return greatest(
        likelihood(col("target_variable"), pred), lit(min_likelihood)
    ) - col("fill")


def _collect_listed_users(users_df: DataFrame) -> dict[int, list[str]]:
    rank = (
        row_number()
        .over(Window.partitionBy("fit").orderBy(desc("n"), "user_id"))
        .alias("rank")
    )
    ranked_df = users_df.filter(col("n") >= MIN_LISTED_PREDICTIONS).select(
        "fit", rank, "user_id"
    )
    listed_users = {}
    for fit, _, user_id in sorted(
        ranked_df.filter(col("rank") <= MAX_LISTED_USERS).collect()
    ):
        listed_users.setdefault(fit, []).append(user_id)
    return listed_users


def _build_user_index(
    spark: SparkSession, listed_users: dict[int, list[str]]
) -> DataFrame:
    index_rows = (
        (fit, user_id, index)
        for fit, user_ids in listed_users.items()
        for index, user_id in enumerate(user_ids)
    )
    return broadcast(create_literal_df(spark, index_rows, LISTED_USERS_SCHEMA))


@dataclass
class MixtureProblem:
    """A batch of independent mixtures, keyed by `fit` and solved together in the same passes.

    users: fit, user_id and the grouping columns that identify the fit.
    cases: fit, the case key, target_variable, copies (the case's frequency weight) and fill.
    cells: fit, the case key, user_id and pred.
    listed: per fit, the users whose predictions are stored in arrays instead of cells. If non-empty, each case
        also has `places` (the list indices of the users who predicted it) and the corresponding `preds`.
    """

    users: DataFrame
    cases: DataFrame
    cells: DataFrame
    listed: dict[int, list[str]] = field(default_factory=dict)

    @classmethod
    def of_predictions(
        cls,
        predictions_df: DataFrame,
        targets_df: DataFrame,
        group_cols: Sequence[str] = ("challenge",),
        among: DataFrame | None = None,
    ) -> Self:
        """Build one mixture per `group_cols` group, using the challenge's targets in the group's predicted date range.

        If `among` is given, only its (challenge, user_id) pairs are included.
        """

        def filter_eligible(df: DataFrame) -> DataFrame:
            return df if among is None else lookup_join(df, among, ENTRY_KEY, "semi")

        valid_df = predictions_df.filter(is_valid_prediction()).withColumn(
            "fit", xxhash64(*group_cols)
        )
        coverage_aggs = (
            F.min("obs_date").alias("first"),
            F.max("obs_date").alias("last"),
            count("*").alias("n"),
        )
        users_df = materialize(
            filter_eligible(
                valid_df.groupBy("fit", *group_cols, "user_id").agg(*coverage_aggs)
            )
        )
        listed_users = _collect_listed_users(users_df)
        user_index_df = _build_user_index(users_df.sparkSession, listed_users)
        unlisted_df = filter_eligible(
            valid_df.join(user_index_df, ["fit", "user_id"], "anti")
        )
        cells_df = materialize(
            usable_predictions(unlisted_df, ["fit"]).select(
                "fit", *_hash_case_key(), "user_id", "pred"
            )
        )
        date_ranges_df = users_df.groupBy("fit", "challenge").agg(
            count("*").alias("n_users"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
        outcomes_df = join_targets_to_ranges(
            binary(targets_df), materialize(date_ranges_df)
        )
        near_certain_df = cells_df.filter(
            ~col("pred").between(NEAR_CERTAIN, 1 - NEAR_CERTAIN)
        ).select("fit", *CASE_KEY, "pred")
        case_stats_df = (
            union_all(
                [
                    outcomes_df.select(
                        "fit",
                        *_hash_case_key(),
                        "obs_date",
                        "target_variable",
                        "n_users",
                    ),
                    near_certain_df,
                ]
            )
            .groupBy(*CASE_KEY, "fit")
            .agg(
                array(
                    *(count_if(col("target_variable") == label) for label in (0, 1))
                ).alias("counts"),
                F.max("obs_date").alias("obs_date"),
                F.max("n_users").alias("n_users"),
                count("pred").alias("n_present"),
            )
        )
        output_cols = ["fit", *CASE_KEY, "obs_date", fill_value().alias("fill")]
        if listed_users:
            listed_df = valid_df.join(user_index_df, ["fit", "user_id"]).select(
                *_hash_case_key(), "place", "pred"
            )
            case_stats_df = case_stats_df.join(
                build_case_lists(listed_df, CASE_KEY, NEAR_CERTAIN),
                list(CASE_KEY),
                "left",
            )
            case_stats_df = case_stats_df.withColumn(
                "n_present", col("n_present") + zeroifnull("n_certain")
            )
            output_cols += ["places", "preds"]
        cases_df = case_stats_df.select(
            *output_cols, posexplode("counts").alias("target_variable", "copies")
        ).filter("copies > 0")
        return cls(
            users_df.select("fit", *group_cols, "user_id"),
            materialize(cases_df),
            cells_df,
            listed_users,
        )

    @classmethod
    def of_columns(cls, predictions_df: DataFrame, model_cols: Sequence[str]) -> Self:
        """Build a single mixture of the prediction columns `model_cols`. Rows must have target_variable and copies."""
        key_exprs = dict.fromkeys(CASE_KEY, monotonically_increasing_id())
        cases_df = materialize(
            predictions_df.withColumns(
                {"fit": lit(0).cast("bigint"), "fill": lit(0.0), **key_exprs}
            )
        )
        users_df = create_literal_df(
            predictions_df.sparkSession,
            [(0, model) for model in model_cols],
            "fit bigint, user_id string",
        )
        return cls(
            users_df,
            cases_df,
            cases_df.unpivot(["fit", *CASE_KEY], list(model_cols), "user_id", "pred"),
        )

    def with_case_dated(self, date_col: str) -> Self:
        """Keep only the fits that have a case on the date in `date_col`, one of their grouping columns."""
        fit_dates_df = self.users.select("fit", col(date_col).alias("obs_date"))
        matched_fits_df = fit_dates_df.distinct().intersect(
            self.cases.select("fit", "obs_date").distinct()
        )
        is_matched_fit = col("fit").isin([row.fit for row in matched_fits_df.collect()])
        return type(self)(
            self.users.filter(is_matched_fit),
            self.cases.filter(is_matched_fit),
            self.cells.filter(is_matched_fit),
            self.listed,
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace each row's `place` index with the user_id of the corresponding listed user."""
        return df.join(
            _build_user_index(df.sparkSession, self.listed), ["fit", "place"]
        ).drop("place")

    def unlisted(self) -> Self:
        """Return an equivalent problem with the per-case prediction arrays exploded into cells."""
        if not self.listed:
            return self
        exploded_preds = inline(arrays_zip("places", "preds")).alias("place", "pred")
        cells_df = self.named(
            self.cases.dropDuplicates(list(CASE_KEY)).select(
                "fit", *CASE_KEY, exploded_preds
            )
        )
        return type(self)(
            self.users,
            self.cases.drop("places", "preds"),
            self.cells.unionByName(materialize(cells_df)),
        )

    @cached_property
    def case_counts(self) -> dict[int, int]:
        """The case count of each non-empty fit. Safe to collect: there is at most one fit per challenge and round."""
        return dict(self.cases.groupBy("fit").agg(F.sum("copies")).collect())

    def pulled_gains(self, cases: DataFrame, min_likelihood: float = 0.0) -> DataFrame:
        """Weight each cell's gain by its case's `pull`. Return fit, user_id and the weighted gain as `own`."""
        case_weights_df = cases.select(*CASE_KEY, "target_variable", "fill", "pull")
        weighted_gain = gain(col("pred"), min_likelihood) * col("pull")
        return lookup_join(self.cells, case_weights_df, CASE_KEY, "inner").select(
            "fit", "user_id", weighted_gain.alias("own")
        )

    def blended_cases(self, weights: DataFrame) -> DataFrame:
        """Return the cases with `blend`, the weighted sum of likelihoods, given a table of user_id and weight."""
        weight, pred = col("weight"), col("pred")
        class_sums_df = (
            lookup_join(self.cells, weights, ["user_id"], "inner")
            .groupBy(*CASE_KEY)
            .agg(
                F.sum(weight * pred).alias("for_1"),
                F.sum(weight * (1 - pred)).alias("for_0"),
            )
        )
        observed_term = zeroifnull(
            when(col("target_variable") == 1, col("for_1")).otherwise(col("for_0"))
        )
        imputed_term = col("fill") * (1 - zeroifnull(col("for_1") + col("for_0")))
        return self.cases.join(class_sums_df, list(CASE_KEY), "left").withColumn(
            "blend", observed_term + imputed_term
        )


def _compute_em_sums(
    weights: np.ndarray, cases: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield batch totals: loss, count of cases with a positive blend, fill likelihood ratio and per-user weighted gain."""
    copies = cases["copies"].to_numpy()
    fill = cases["fill"].to_numpy()
    cells = cases["cells"].flatten()
    case_indices, (user_indices, gains) = pc.list_parent_indices(
        cases["cells"]
    ).to_numpy(), map(np.asarray, cells.flatten())
    blends = fill + np.bincount(case_indices, weights[user_indices] * gains, len(cases))
    case_weights = np.divide(copies, blends, out=np.zeros(len(cases)), where=blends > 0)
    totals = (
        -copies @ np.log(blends.clip(MIN_PROBABILITY, 1)),
        copies @ (blends > 0),
        case_weights @ fill,
    )
    yield 0, np.append(
        totals,
        np.bincount(user_indices, gains * case_weights[case_indices], len(weights)),
    )


def _run_em_with_broadcast(problem: MixtureProblem, n_iterations: int) -> DataFrame:
    """Run EM with broadcast weights. Cells are grouped by case once, so each iteration takes a single scan."""
    spark = problem.users.sparkSession
    users_table = problem.users.select("user_id").toArrow()
    user_index_df = spark.createDataFrame(
        users_table.append_column("number", pa.array(np.arange(len(users_table))))
    )
    case_cells_df = (
        lookup_join(problem.cells, user_index_df, ["user_id"], "inner")
        .groupBy(*CASE_KEY)
        .agg(collect_list(struct("number", "pred")).alias("cells"))
    )
    cell_gains = transform(
        "cells", lambda cell: cell.withField("pred", gain(cell["pred"], 0.0))
    ).alias("cells")
    cases_df = materialize(
        problem.cases.join(case_cells_df, list(CASE_KEY), "left").select(
            "copies", "fill", cell_gains
        )
    )

    aggregator = VectorSumAggregator(cases_df)
    weights = np.full(len(users_table), 1 / len(users_table))
    for iteration in range(n_iterations + 1):
        (loss, n_cases, fill_ratio_sum), weighted_gains = np.split(
            aggregator.of(partial(_compute_em_sums, weights))[0], [3]
        )
        if iteration == n_iterations or not n_cases:
            break
        # Each case's weighted likelihood ratios sum to 1, so dividing by the case count normalises the weights.
        weights = weights * (weighted_gains + fill_ratio_sum).clip(0) / n_cases
    weights_df = spark.createDataFrame(
        users_table.append_column("weight", pa.array(weights))
    )
    return weights_df.withColumn(
        "fit_loss", lit(float(loss) / sum(problem.case_counts.values()))
    )


def _run_em_with_joins(
    problem: MixtureProblem, weights: DataFrame, n_iterations: int
) -> DataFrame:
    """Run EM with joins, for weight vectors that are too large to broadcast."""
    for _ in range(n_iterations):
        with scratch_scope(weights.sparkSession) as checkpoint:
            positive_blend_df = problem.blended_cases(weights).filter(col("blend") > 0)
            case_weights_df = materialize(
                positive_blend_df.withColumn("pull", col("copies") / col("blend"))
            )
            n_cases, fill_ratio_sum = case_weights_df.agg(
                F.sum("copies"), F.sum(col("fill") * col("pull"))
            ).first()
            if not n_cases:
                break
            update_factor = (
                greatest(zeroifnull(F.sum("own")) + fill_ratio_sum, lit(0.0)) / n_cases
            )
            grouped_by_user = union_all(
                [problem.pulled_gains(case_weights_df), weights]
            ).groupBy("user_id")
            weights = checkpoint(
                grouped_by_user.agg((F.max("weight") * update_factor).alias("weight"))
            )

    loss = (
        problem.blended_cases(weights)
        .agg(weighted_mean(negative_log_likelihood(col("blend")), col("copies")))
        .first()[0]
    )
    return weights.withColumn("fit_loss", lit(loss))


def run_expectation_maximisation(
    problem: MixtureProblem, n_iterations: int
) -> DataFrame:
    """Fit a single mixture with `n_iterations` EM updates from uniform weights. Return user_id, weight and fit_loss.

    Each iteration multiplies a user's weight by the sum of their likelihood-to-blend ratios, then normalises.
    The loss never increases.
    """
    if len(problem.case_counts) > 1:
        raise ValueError("Expected a single mixture.")
    n_users = problem.users.count()
    weights_df = problem.users.select(
        "user_id", lit(1 / max(n_users, 1)).alias("weight")
    )
    if not problem.case_counts:
        return weights_df.withColumn("fit_loss", lit(None).cast("double")).limit(0)
    if n_users <= MAX_BROADCAST_USERS:
        return _run_em_with_broadcast(problem.unlisted(), n_iterations)
    return _run_em_with_joins(problem.unlisted(), weights_df, n_iterations)
