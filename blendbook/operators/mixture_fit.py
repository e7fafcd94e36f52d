"""Exact mixture weight fitting using column generation.

The optimal mixture is sparse: only a few of the thousands of users get any weight. The fit alternates between

1. one pass over all predictions, which ranks users by how quickly increasing their weight reduces the loss;
2. a few Newton passes over the predictions of a small working set, extended with the top-ranked users.

The loss is convex, so the slope of the top-ranked user also bounds the optimality gap. The fit stops when
that bound is below the tolerance, which proves that users outside the working set can be ignored.
Only the working sets' weights, gradients and Hessians are collected to the driver.

Log-loss clips the blended likelihood at 1e-15, which creates flat regions. To preserve convexity, the fit
clips each individual likelihood instead. This changes a blended likelihood by at most 1e-15.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    zeroifnull,
)

from blendbook.functions.losses import MIN_PROBABILITY
from blendbook.operators.joins import union_all
from blendbook.operators.mixture import CASE_KEY, MixtureProblem, gain
from blendbook.operators.vector_sums import VectorSumAggregator
from blendbook.session import (
    create_literal_df,
    materialize,
    scratch_scope,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

TOLERANCE = 5e-6
CANDIDATES_PER_RANKING = 128
MAX_COLUMNS = 512
# A fit fails only after this many consecutive ranking passes without a reduction in loss.
MAX_STALLED_RANKINGS = 5
# Together with `MAX_COLUMNS`, this limits the size of the matrices collected to the driver.
FITS_PER_BATCH = 32
MAX_NEWTON_PASSES = 30
# Line search step sizes. Their losses are evaluated in the same pass as the full step's derivatives.
STEP_LENGTHS = np.array(
    [
        1,
        0.999,
        0.99,
        0.9,
        0.7,
        0.5,
        0.25,
        0.1,
        0.03,
        1e-2,
        1e-3,
        1e-4,
        1e-6,
        1e-8,
        1e-10,
        0,
    ]
)
# Above this mean likelihood ratio, some blended likelihood is too close to zero for a quadratic approximation.
STEEP_RATIO = 2.0
CASES_PER_BATCH = 2000
# Broadcast up to this many cells to avoid shuffling the cases and their listed predictions.
MAX_BROADCAST_CELLS = 300_000
GRADIENT_FACTOR_COLUMNS = ["fit", *CASE_KEY, "target_variable", "fill"]


def solve_simplex_step(
    weights: np.ndarray, ratios: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the step d that minimises d'(hessian)d / 2 - ratios'd, keeping `weights + d` on the simplex.

    Uses an active-set method: solve for the free weights, fix the first one to reach zero, and release a
    fixed weight if increasing it would reduce the objective.
    """
    hessian = hessian + np.diag(1e-12 * (1 + hessian.diagonal()))
    point, free = weights.copy(), weights > 0
    for _ in range(10 * len(point)):
        index = np.flatnonzero(free)
        kkt_matrix = np.pad(hessian[np.ix_(index, index)], (0, 1), constant_values=1)
        kkt_matrix[-1, -1] = 0
        descent = ratios - hessian @ (point - weights)
        direction = np.linalg.solve(
            kkt_matrix, np.append(descent[index] - descent[index].mean(), 0)
        )[:-1]
        step_limits = np.divide(
            point[index],
            -direction,
            out=np.full(len(index), np.inf),
            where=direction < 0,
        )
        point[index] += min(step_limits.min(), 1) * direction
        if step_limits.min() < 1:
            point[index[step_limits.argmin()]], free[index[step_limits.argmin()]] = (
                0,
                False,
            )
            continue
        descent = ratios - hessian @ (point - weights)
        kkt_violations = np.where(free, 0, descent - descent[index].max())
        if kkt_violations.max() <= 1e-13:
            break
        free[kkt_violations.argmax()] = True
    point[point < 1e-9 * weights] = 0
    return point / point.sum() - weights


@dataclass
class WorkingSet:
    """The columns and weights of one fit. A column is a single user or a fixed-proportion mix of users."""

    n_cases: int
    columns: list[dict[str, float]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    loss: float = np.inf
    # The mean likelihood ratios of the blend itself and of a user without predictions.
    own_ratio: float = -np.inf
    silent_ratio: float = 0.0

    def slope(self, weighted_gain: float) -> float:
        """Return the rate of loss reduction as weight shifts to a user with this total weighted gain."""
        return self.silent_ratio + weighted_gain / self.n_cases - self.own_ratio

    def user_weights(self) -> dict[str, float]:
        return _combine_column_weights(self.columns, self.weights)

    def shares_of(self, users: list[str]) -> np.ndarray:
        """Return a matrix with one row per user, holding their share of each column."""
        shares = [[column.get(user, 0.0) for column in self.columns] for user in users]
        return np.reshape(shares, (len(users), len(self.columns)))

    def admit(self, users: list[str], max_columns: int) -> None:
        """Drop zero-weight columns and add `users`, merging the lowest-weight columns to fit `max_columns`."""
        order = [
            index for index in np.argsort(-self.weights) if self.weights[index] > 0
        ]
        columns, weights = [self.columns[index] for index in order], self.weights[order]
        new_columns = [{user: 1.0} for user in users if {user: 1.0} not in columns]
        n_retained = max_columns - len(new_columns) - 1
        if len(columns) > n_retained + 1:
            merged_weight = weights[n_retained:].sum()
            columns = [
                *columns[:n_retained],
                _combine_column_weights(
                    columns[n_retained:], weights[n_retained:] / merged_weight
                ),
            ]
            weights = np.append(weights[:n_retained], merged_weight)
        self.columns = columns + new_columns
        self.weights = np.append(
            weights, np.full(len(new_columns), 0.0 if columns else 1 / len(new_columns))
        )
        self.step = np.zeros(len(self.columns))

    def advance(self, sums: np.ndarray, tolerance: float) -> bool:
        """Apply the step size chosen by line search and compute the next step. Return True on convergence."""
        n_columns = len(self.columns)
        offsets = np.cumsum([len(STEP_LENGTHS), 1, n_columns])
        losses, (fill_ratio,), ratios, hessian = np.split(sums / self.n_cases, offsets)
        loss_reductions = losses[-1] - losses
        if loss_reductions[0] < 0.9 * loss_reductions.max() - 1e-13:
            self.weights = (
                self.weights + STEP_LENGTHS[loss_reductions.argmax()] * self.step
            )
            self.step = np.zeros(n_columns)
            return False
        self.weights = (self.weights + self.step).clip(0)
        self.loss, self.silent_ratio, self.own_ratio = (
            losses[0],
            fill_ratio,
            ratios @ self.weights,
        )
        if ratios.max() - self.own_ratio <= tolerance:
            return True
        is_steep = ratios > STEEP_RATIO
        if is_steep.any():
            self.step = is_steep / is_steep.sum() - self.weights
        else:
            self.step = solve_simplex_step(
                self.weights, ratios, hessian.reshape(n_columns, n_columns)
            )
        return False


def _combine_column_weights(
    columns: list[dict[str, float]], weights: np.ndarray
) -> dict[str, float]:
    user_weights = {}
    for column, weight in zip(columns, weights.tolist()):
        for user, share in column.items():
            user_weights[user] = user_weights.get(user, 0.0) + weight * share
    return user_weights


def _compute_step_sums(
    likelihoods: np.ndarray,
    sample_weights: np.ndarray,
    fill: np.ndarray,
    weights: np.ndarray,
    step: np.ndarray,
) -> np.ndarray:
    """Concatenate the line search losses with the fill ratio, column ratios and Hessian at the full step."""
    blends = (likelihoods @ (weights[:, None] + np.outer(step, STEP_LENGTHS))).clip(
        MIN_PROBABILITY, 1
    )
    factors = sample_weights / blends[:, 0]
    scaled = likelihoods * (np.sqrt(sample_weights) / blends[:, 0])[:, None]
    return np.concatenate(
        [
            -sample_weights @ np.log(blends),
            factors @ fill,
            factors @ likelihoods,
            scaled.T @ scaled,
        ],
        None,
    )


def _split_batch_by_fit(
    fits: Iterable[int], batch: pa.RecordBatch
) -> Iterator[tuple[int, pa.RecordBatch]]:
    batch_fits = pc.unique(batch["fit"]).to_pylist()
    for fit in {*fits} & {*batch_fits}:
        cases = (
            batch.filter(pc.equal(batch["fit"], fit)) if len(batch_fits) > 1 else batch
        )
        for start in range(0, len(cases), CASES_PER_BATCH):
            yield fit, cases.slice(start, CASES_PER_BATCH)


def _extract_listed_gains(cases: pa.RecordBatch, n_listed: int) -> np.ndarray:
    """Return the `gain` matrix, with one row per case and one column per listed user."""
    gains = np.zeros((len(cases), n_listed))
    if n_listed:
        case_indices = _get_parent_indices(cases["preds"])
        preds = cases["preds"].flatten().to_numpy()
        likelihoods = np.where(
            cases["target_variable"].to_numpy()[case_indices] == 1, preds, 1 - preds
        ).clip(MIN_PROBABILITY)
        gains[case_indices, cases["places"].flatten().to_numpy()] = (
            likelihoods - cases["fill"].to_numpy()[case_indices]
        )
    return gains


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _compute_likelihoods(
    cases: pa.RecordBatch, listed_gains: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Compute the likelihood of each working set column for each case."""
    likelihoods = listed_gains @ shares + cases["fill"].to_numpy()[:, None]
    cells = cases["cells"].flatten()
    np.add.at(
        likelihoods,
        (_get_parent_indices(cases["cells"]), cells.field("column").to_numpy()),
        cells.field("gain").to_numpy(),
    )
    return likelihoods


def _compute_newton_sums(
    trials: Mapping[int, tuple[np.ndarray, np.ndarray, np.ndarray]],
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the partial sums for each fit's Newton step from one batch of cases."""
    for fit, cases in _split_batch_by_fit(trials, batch):
        shares, weights, step = trials[fit]
        likelihoods = _compute_likelihoods(
            cases, _extract_listed_gains(cases, len(shares)), shares
        )
        yield fit, _compute_step_sums(
            likelihoods,
            cases["copies"].to_numpy(),
            cases["fill"].to_numpy(),
            weights,
            step,
        )


def _add_gradient_factors(
    blends: Mapping[int, tuple[np.ndarray, np.ndarray]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fit, cases in _split_batch_by_fit(blends, batch):
            shares, weights = blends[fit]
            gains = _extract_listed_gains(cases, len(shares))
            factors = cases["copies"].to_numpy().astype(float)
            if len(weights):
                factors /= (_compute_likelihoods(cases, gains, shares) @ weights).clip(
                    MIN_PROBABILITY, 1
                )
            gain_sums = pa.array(
                [factors @ gains, *[None] * (len(cases) - 1)], pa.list_(pa.float64())
            )
            yield cases.select(GRADIENT_FACTOR_COLUMNS).append_column(
                "pull", pa.array(factors)
            ).append_column("listed_own", gain_sums)


def _compute_gradient_factors(
    problem: MixtureProblem, cases: DataFrame, working_sets: Mapping[int, WorkingSet]
) -> DataFrame:
    """Compute each case's gradient factor (`pull`): `copies` divided by the blended likelihood.

    With an empty working set, the factor is just `copies`. The same scan sums the listed users' gains, weighted by
    these factors, and stores them as `listed_own` in the first row of each batch slice.
    """
    blends = {
        fit: (state.shares_of(problem.listed.get(fit, [])), state.weights)
        for fit, state in working_sets.items()
    }
    schema = f"{cases.select(GRADIENT_FACTOR_COLUMNS).schema.toDDL()}, pull double, listed_own array<double>"
    factors = cases.mapInArrow(partial(_add_gradient_factors, blends), schema)
    return materialize(factors) if problem.listed else factors


def _select_top_users(
    problem: MixtureProblem, factors: DataFrame, fits: list[int], top_k: int
) -> dict[int, dict[str, float]]:
    """Return the `top_k` users per fit by total weighted gain. Each task keeps only its local top users."""
    rank = row_number().over(
        Window.partitionBy("fit").orderBy(col("own").desc(), "user_id")
    )
    all_users = problem.users.select("fit", "user_id", lit(0.0).alias("own"))
    listed_gains = problem.named(
        factors.select("fit", posexplode("listed_own").alias("place", "own"))
    )
    top_users = (
        union_all(
            [problem.pulled_gains(factors, MIN_PROBABILITY), listed_gains, all_users]
        )
        .filter(col("fit").isin(fits))
        .groupBy("fit", "user_id")
        .agg(F.sum("own").alias("own"))
        .withColumn("rank", rank)
        .filter(col("rank") <= top_k)
    )
    gains_by_fit = {fit: {} for fit in fits}
    for row in top_users.collect():
        gains_by_fit[row.fit][row.user_id] = row.own
    return gains_by_fit


def _build_working_set_cases(
    problem: MixtureProblem, working_sets: Mapping[int, WorkingSet]
) -> DataFrame:
    """Attach an array of working set cells to each case. The working set's size bounds the array length."""
    members = create_literal_df(
        problem.cells.sparkSession,
        (
            (fit, user, index, share)
            for fit, state in working_sets.items()
            for index, column in enumerate(state.columns)
            for user, share in column.items()
        ),
        "fit bigint, user_id string, column int, share double",
    )
    cells_by_case = (
        problem.cells.join(members, ["fit", "user_id"])
        .groupBy(*CASE_KEY)
        .agg(collect_list(struct("column", "share", "pred")).alias("cells"))
    )
    if problem.listed:
        cells_by_case = materialize(cells_by_case)
        if (
            cells_by_case.agg(F.sum(size("cells"))).first()[0] or 0
        ) <= MAX_BROADCAST_CELLS:
            cells_by_case = broadcast(cells_by_case)

    def with_gain(cell: Column) -> Column:
        scaled_gain = cell["share"] * gain(cell["pred"], MIN_PROBABILITY)
        return struct(cell["column"].alias("column"), scaled_gain.alias("gain"))

    return materialize(
        problem.cases.filter(col("fit").isin(*working_sets))
        .join(cells_by_case, list(CASE_KEY), "left")
        .withColumn("cells", transform("cells", with_gain))
        .select(
            *GRADIENT_FACTOR_COLUMNS,
            "copies",
            "cells",
            *(("places", "preds") if problem.listed else ()),
        )
    )


def _optimise_working_sets(
    problem: MixtureProblem,
    cases: DataFrame,
    working_sets: Mapping[int, WorkingSet],
    tolerance: float,
) -> set[int]:
    """Run Newton passes and return the fits that converged within their working set."""
    aggregator, unconverged = VectorSumAggregator(cases.drop(*CASE_KEY)), dict(
        working_sets
    )
    shares = {
        fit: state.shares_of(problem.listed.get(fit, []))
        for fit, state in working_sets.items()
    }
    for _ in range(MAX_NEWTON_PASSES):
        trials = {
            fit: (shares[fit], state.weights, state.step)
            for fit, state in unconverged.items()
        }
        sums = aggregator.of(partial(_compute_newton_sums, trials))
        unconverged = {
            fit: state
            for fit, state in unconverged.items()
            if not state.advance(sums[fit], tolerance)
        }
        if not unconverged:
            break
    return working_sets.keys() - unconverged.keys()


def _solve(
    problem: MixtureProblem,
    working_sets: dict[int, WorkingSet],
    tolerance: float,
    entrants: int,
    max_columns: int,
) -> None:
    """Run column generation until no user in any fit has a slope above the tolerance."""
    # The initial ranking uses a constant blend of 0.5 as its baseline.
    factors = _compute_gradient_factors(problem, problem.cases, working_sets)
    ranking = _select_top_users(problem, factors, list(working_sets), entrants)
    converged = set()
    losses = defaultdict(list)
    while True:
        for fit, user_gains in ranking.items():
            slopes = {
                user: working_sets[fit].slope(weighted_gain)
                for user, weighted_gain in user_gains.items()
            }
            if fit in converged and max(slopes.values()) <= tolerance:
                del working_sets[fit]
                continue
            if (
                len(losses[fit]) >= MAX_STALLED_RANKINGS
                and working_sets[fit].loss >= losses[fit][-MAX_STALLED_RANKINGS]
            ):
                raise ArithmeticError(
                    f"The mixture fit stopped improving short of a tolerance of {tolerance}."
                )
            losses[fit].append(working_sets[fit].loss)
            working_sets[fit].admit(
                [user for user, slope in slopes.items() if slope > 0], max_columns
            )
        if not working_sets:
            return
        with scratch_scope(problem.cases.sparkSession):
            cases = _build_working_set_cases(problem, working_sets)
            converged = _optimise_working_sets(
                problem, cases, working_sets, tolerance / 2
            )
            ranking = _select_top_users(
                problem,
                _compute_gradient_factors(problem, cases, working_sets),
                list(working_sets),
                entrants,
            )


def fit_mixture(
    problem: MixtureProblem,
    tolerance: float = TOLERANCE,
    entrants: int = CANDIDATES_PER_RANKING,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Fit the mixtures and return the users of every fit that has cases, with `weight`, `n_cases` and `fit_loss`.

    The loss is within `tolerance` of the global minimum. `entrants` (candidates per ranking pass) and
    `max_columns` only trade off the number of passes against the cost of each.
    """
    if not 0 < entrants < max_columns:
        raise ValueError(
            "The working set must have room for the entrants and one more column."
        )
    working_sets = {
        fit: WorkingSet(n_cases) for fit, n_cases in problem.case_counts.items()
    }
    for fit_batch in batched(working_sets.items(), FITS_PER_BATCH):
        _solve(problem, dict(fit_batch), tolerance, entrants, max_columns)
    return _build_fit_result(problem, working_sets)


def _build_fit_result(
    problem: MixtureProblem, working_sets: Mapping[int, WorkingSet]
) -> DataFrame:
    spark = problem.users.sparkSession
    weights = create_literal_df(
        spark,
        (
            (fit, user, weight)
            for fit, state in working_sets.items()
            for user, weight in state.user_weights().items()
        ),
        "fit bigint, user_id string, weight double",
    )
    summaries = create_literal_df(
        spark,
        ((fit, state.n_cases, state.loss) for fit, state in working_sets.items()),
        "fit bigint, n_cases bigint, fit_loss double",
    )
    return (
        problem.users.join(summaries, "fit")
        .join(weights, ["fit", "user_id"], "left")
        .select(
            *problem.users.columns,
            zeroifnull("weight").alias("weight"),
            "n_cases",
            "fit_loss",
        )
        .drop("fit")
    )
