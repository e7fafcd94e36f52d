"""Executor-side training and scoring of users' saved models.

A model is an intercept plus weighted `terms`. Each term is either a column's value or an indicator that the value
exceeds a split threshold, and its `column` is an index into the rows' `values` array. A model's `allowance` is
its CPU time budget per input row.

A task either processes a tile (a block of one script's rows and a batch of the models that use them), or scans
stored rows and looks up their models in a broadcast list. A broadcast model's `number` is its index in that list,
and its `seconds_left` limits the CPU time each task may spend on it.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast

from blendbook.models.gradient import TOLERANCE, NewtonSearch, loss_and_derivatives
from blendbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

TERM_BATCH_SIZE = 256
ROW_BATCH_SIZE = 4000
LOCAL_STEPS = 30
# Larger values would overflow when squared and summed, and are effectively infinite for log-loss anyway.
MAX_VALUE = 1e100

MODEL_KEY_FIELDS = {"challenge": pa.string(), "user_id": pa.string()}
SCORES_SCHEMA = pa.schema(
    {
        **MODEL_KEY_FIELDS,
        "centred": pa.bool_(),
        "obs_date": pa.date32(),
        "ticker": pa.string(),
        "z": pa.float64(),
    }
)
DAILY_SUMS_SCHEMA = pa.schema(
    {
        **MODEL_KEY_FIELDS,
        "obs_date": pa.date32(),
        "n": pa.int64(),
        "unkeyed": pa.int64(),
        "z": pa.float64(),
        "spent": pa.float64(),
    }
)
SUMS_SCHEMA = pa.schema(
    {"number": pa.int64(), "sums": pa.binary(), "spent": pa.float64()}
)
VECTOR_TYPE = pa.list_(pa.float64())
FITTED_SCHEMA = pa.schema({**MODEL_KEY_FIELDS, "fitted": VECTOR_TYPE})
SEARCH_STATE_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "best": VECTOR_TYPE,
        "step": VECTOR_TYPE,
        "least": pa.float64(),
        "converged": pa.bool_(),
        "seconds_left": pa.float64(),
    }
)

Batches = Iterable[pa.RecordBatch]


class _CpuTimer:
    """Enforce a budget on the current thread's CPU time, which excludes other tasks on the same machine."""

    def __init__(self, seconds: float):
        self._started = time.thread_time()
        self._allowed = seconds

    def check(self) -> float:
        if (elapsed := time.thread_time() - self._started) > self._allowed:
            raise TimeoutError
        return elapsed


def _to_column_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["values"].combine_chunks().flatten().to_numpy()
    return np.ascontiguousarray(values.reshape(len(rows), len(values) // len(rows)).T)


def _term_values(columns: np.ndarray, terms: list[dict]) -> np.ndarray:
    """Evaluate the terms into a matrix with one row per term. Terms with no split (NaN here) keep their raw values."""
    values = columns[[term["column"] for term in terms]]
    splits = np.array([term["split"] for term in terms], float)[:, None]
    is_linear = np.isnan(splits[:, 0])
    if not is_linear.all():
        linear_values = values[is_linear]
        np.greater(values, splits, out=values)
        values[is_linear] = linear_values
    return values


def _map_models(
    rows: pa.Table, models: pa.Table, func: Callable
) -> Iterator[tuple[dict, object]]:
    """Yield each model with the result of `func` on the tile's rows, or with None on timeout."""
    if len(rows):
        columns = _to_column_matrix(rows)
        for model in models.to_pylist():
            try:
                yield model, func(
                    model, columns, _CpuTimer(model["allowance"] * len(rows))
                )
            except TimeoutError:
                yield model, None


def _linear_scores(
    model: dict, columns: np.ndarray, stopwatch: _CpuTimer
) -> np.ndarray:
    scores = np.full(columns.shape[1], model["intercept"])
    for start in range(0, len(model["terms"]), TERM_BATCH_SIZE):
        terms = model["terms"][start : start + TERM_BATCH_SIZE]
        scores += np.array([term["weight"] for term in terms]) @ _term_values(
            columns, terms
        )
        stopwatch.check()
    return scores


def score_tile(rows: pa.Table, models: pa.Table) -> pa.Table:
    """Compute the score `z` for every model and row. A model that times out gets a single row with a null score."""
    row_keys = rows.select(["obs_date", "ticker"])
    tables = [SCORES_SCHEMA.empty_table()]
    for model, scores in _map_models(rows, models, _linear_scores):
        model_fields = {name: model[name] for name in MODEL_KEY_FIELDS} | {
            "centred": model["kind"] == "centred"
        }
        if scores is None:
            tables.append(pa.Table.from_pylist([model_fields], SCORES_SCHEMA))
        else:
            model_columns = (
                pa.repeat(value, len(rows)) for value in model_fields.values()
            )
            tables.append(
                pa.table(
                    [*model_columns, *row_keys.columns, scores], schema=SCORES_SCHEMA
                )
            )
    return pa.concat_tables(tables).combine_chunks()


def _iter_blocks(
    models: list[dict], batches: Batches
) -> Iterator[tuple[pa.Table, np.ndarray, list[dict]]]:
    """Yield each block of rows with its column matrix and the models matching its script and challenge, if any."""
    models_by_key = defaultdict(list)
    for model in models:
        for challenge in None, model["challenge"]:
            models_by_key[model["script_id"], challenge].append(model)
    for batch in map(pa.table, batches):
        group_keys = [
            name for name in ("script_id", "challenge") if name in batch.column_names
        ]
        indexed = batch.select(group_keys).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        groups = indexed.group_by(group_keys, use_threads=False).aggregate(
            [("row", "list")]
        )
        for group, row_indices in zip(
            groups.select(group_keys).to_pylist(), groups["row_list"]
        ):
            if block_models := models_by_key.get(
                (group["script_id"], group.get("challenge"))
            ):
                for start in range(0, len(row_indices), ROW_BATCH_SIZE):
                    rows = batch.take(
                        row_indices.values[start : start + ROW_BATCH_SIZE]
                    )
                    yield rows, _to_column_matrix(rows), block_models


def _factorise_dates(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct dates, including null, and each row's index into them."""
    encoded = (
        rows["obs_date"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    return encoded.dictionary, encoded.indices.to_numpy()


def sum_daily_scores(models: Broadcast, batches: Batches) -> Batches:
    """Yield partial row counts and sums of `z` per model and date. `spent` is infinite once a model times out."""
    cpu_seconds = defaultdict(float)
    for rows, columns, block_models in _iter_blocks(models.value, batches):
        dates, date_indices = _factorise_dates(rows)
        has_null_key = pc.or_(
            rows["obs_date"].is_null(), rows["ticker"].is_null()
        ).to_numpy()
        counts = [
            pa.array(np.bincount(indices, minlength=len(dates)))
            for indices in (date_indices, date_indices[has_null_key])
        ]
        output_batches = []
        for model in block_models:
            stopwatch = _CpuTimer(model["seconds_left"] - cpu_seconds[model["number"]])
            try:
                stopwatch.check()
                z, elapsed = (
                    np.bincount(
                        date_indices, _linear_scores(model, columns, stopwatch)
                    ),
                    stopwatch.check(),
                )
            except TimeoutError:
                z, elapsed = np.zeros(len(dates)), np.inf
            cpu_seconds[model["number"]] += elapsed
            model_keys = (
                pa.repeat(pa.scalar(model[name], dtype), len(dates))
                for name, dtype in MODEL_KEY_FIELDS.items()
            )
            output_batches.append(
                pa.record_batch(
                    [
                        *model_keys,
                        dates,
                        *counts,
                        z,
                        np.full(len(dates), elapsed / len(dates)),
                    ],
                    DAILY_SUMS_SCHEMA,
                )
            )
        yield from pa.Table.from_batches(output_batches).combine_chunks().to_batches()


def predictions(
    models: Broadcast, passthrough_cols: list[str], batches: Batches
) -> Batches:
    """Yield `pred` and `passthrough_cols` for every model and row. Centred models need `means` keyed by Unix date."""
    for rows, columns, block_models in _iter_blocks(models.value, batches):
        dates, date_indices = _factorise_dates(rows)
        unix_dates, passthrough_arrays = dates.cast(pa.int32()).to_pylist(), [
            rows[name].combine_chunks() for name in passthrough_cols
        ]
        for model in block_models:
            z = _linear_scores(model, columns, _CpuTimer(np.inf))
            if model["kind"] == "centred":
                z -= np.array([model["means"][date] for date in unix_dates])[
                    date_indices
                ]
            with np.errstate(over="ignore"):
                pred = 1 / (1 + np.exp(-z))
            model_keys = (
                pa.repeat(pa.scalar(model[name], dtype), len(rows))
                for name, dtype in MODEL_KEY_FIELDS.items()
            )
            yield pa.record_batch(
                [*model_keys, *passthrough_arrays, pa.array(pred)],
                [*MODEL_KEY_FIELDS, *passthrough_cols, "pred"],
            )


def _build_newton_search(
    best_params: ArrayLike, step: ArrayLike = 0.0, best_objective: float = np.inf
) -> NewtonSearch:
    """Build a `NewtonSearch` with an L2 penalty on every parameter except the intercept."""
    return NewtonSearch(
        np.array(best_params),
        1.0 * (np.arange(len(best_params)) > 0),
        np.array(step),
        best_objective,
    )


class _Objective:
    """A model's loss function over a block of training examples."""

    def __init__(
        self, rows: pa.Table, model: dict, columns: np.ndarray, stopwatch: _CpuTimer
    ):
        stopwatch.check()
        # Duplicate the first term as a placeholder for the intercept to avoid copying the matrix.
        terms = model["terms"]
        inputs = (
            _term_values(columns, terms[:1] + terms)
            if terms
            else np.empty((1, len(rows)))
        )
        inputs[0] = 1
        self._inputs = inputs.clip(-MAX_VALUE, MAX_VALUE, out=inputs).T
        self._stopwatch = stopwatch
        self._labels = rows["target_variable"].to_numpy()
        self._copies = rows["copies"].to_numpy()

    def sums_at(self, parameters: np.ndarray) -> np.ndarray:
        self._stopwatch.check()
        return loss_and_derivatives(
            self._inputs @ parameters, self._inputs, self._labels, self._copies
        )

    def searched(self, iterations: Iterable[int]) -> NewtonSearch:
        search = _build_newton_search(np.zeros(self._inputs.shape[1]))
        for _ in iterations:
            if search.advance(self.sums_at(search.trial), TOLERANCE):
                break
        return search


def fit_tile(rows: pa.Table, models: pa.Table) -> pa.Table:
    """Fit each model to convergence on a block containing all its training examples. `fitted` is null on timeout."""
    results = _map_models(
        rows, models, lambda *args: _Objective(rows, *args).searched(count()).trial
    )
    return pa.Table.from_pylist(
        [model | {"fitted": fitted} for model, fitted in results], FITTED_SCHEMA
    )


def _pack_symmetric(sums: np.ndarray, n_params: int) -> np.ndarray:
    """Keep only the lower triangle of the symmetric matrix at the end of `sums` to reduce data transfer."""
    return np.append(
        sums[: 2 + n_params], sums[2 + n_params :][np.tri(n_params, dtype=bool).ravel()]
    )


def _unpack_symmetric(sums: np.ndarray, n_params: int) -> np.ndarray:
    matrix = np.empty((n_params, n_params))
    lower_mask = np.tri(n_params, dtype=bool)
    matrix[lower_mask] = matrix.T[lower_mask] = sums[2 + n_params :]
    return np.append(sums[: 2 + n_params], matrix)


def training_sums(models: Broadcast, batches: Batches) -> Batches:
    """Yield this partition's partial sums of each model's loss and derivatives at its trial parameters.

    For an uninitialised model, yield a local fit on its first block instead, weighted by row count. Averaging
    these fits gives a warm start that needs few further iterations.
    """
    sums = defaultdict(float)
    cpu_seconds = defaultdict(float)
    for rows, columns, block_models in _iter_blocks(models.value, batches):
        for model in (
            model
            for model in block_models
            if model["best"] or model["number"] not in cpu_seconds
        ):
            model_index, elapsed = model["number"], np.inf
            stopwatch = _CpuTimer(model["seconds_left"] - cpu_seconds[model_index])
            with suppress(TimeoutError):
                objective = _Objective(rows, model, columns, stopwatch)
                if model["best"]:
                    sums[model_index] += objective.sums_at(
                        np.add(model["best"], model["step"])
                    )
                else:
                    sums[model_index] += len(rows) * np.append(
                        1, objective.searched(range(LOCAL_STEPS)).best
                    )
                elapsed = stopwatch.check()
            cpu_seconds[model_index] += elapsed
    for model_index, elapsed in cpu_seconds.items():
        total = sums.pop(model_index, None)
        best_params = models.value[model_index]["best"]
        packed = (
            b""
            if total is None
            else (
                _pack_symmetric(total, len(best_params)) if best_params else total
            ).tobytes()
        )
        yield pa.record_batch([[model_index], [packed], [elapsed]], SUMS_SCHEMA)


def _advance_search(model: dict, sums: np.ndarray) -> tuple[NewtonSearch, bool]:
    zeros = np.zeros(len(model["terms"]) + 1)
    if not model["best"]:
        return _build_newton_search(sums[1:] / sums[0], zeros), False
    # Outliers in other blocks can make the warm start worse than chance. Recovery is slow, so restart from zero.
    if (
        model["least"] == np.inf
        and any(model["best"])
        and not sums[1] <= sums[0] * np.log(2)
    ):
        return _build_newton_search(zeros, zeros), False
    search = _build_newton_search(model["best"], model["step"], model["least"])
    return search, search.advance(_unpack_symmetric(sums, len(zeros)), TOLERANCE)


def advance(models: Broadcast, batches: Batches) -> Batches:
    """Merge the `training_sums` from all partitions and advance each model's Newton search by one iteration."""
    sums = defaultdict(float)
    cpu_seconds = defaultdict(float)
    for batch in batches:
        for model_index, packed, elapsed in zip(
            batch["number"].to_pylist(), batch["sums"], batch["spent"].to_pylist()
        ):
            cpu_seconds[model_index] += elapsed
            if elapsed < np.inf:
                sums[model_index] += np.frombuffer(packed.as_py())
    for model_index, elapsed in cpu_seconds.items():
        model = models.value[model_index]
        state = {"number": model_index, "seconds_left": model["seconds_left"] - elapsed}
        if state["seconds_left"] >= 0:
            search, converged = _advance_search(model, sums.pop(model_index))
            state.update(
                best=search.best,
                step=search.step,
                least=search.least,
                converged=converged,
            )
        yield pa.RecordBatch.from_pylist([state], SEARCH_STATE_SCHEMA)
