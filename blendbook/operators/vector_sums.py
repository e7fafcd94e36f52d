"""Distributed sums of fixed-size vectors, the aggregation step that every iterative model fit repeats."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blendbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps a record batch to its contribution to each sum, as (sum id, vector) pairs.
Contribution = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]

PARTIAL_SUMS_SCHEMA = "id bigint, vector binary"
FAN_IN = 8


def _sum_contributions(
    contribute: Contribution, batches: Iterable[pa.RecordBatch]
) -> dict[int, np.ndarray]:
    sums = {}
    for batch in batches:
        for key, vector in contribute(batch):
            sums[key] = sums.get(key, 0.0) + vector.astype(np.float64, copy=False)
    return sums


def _compute_partial_sums(
    contribute: Contribution, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, vector in _sum_contributions(contribute, batches).items():
        yield pa.record_batch(
            {"id": pa.array([key], pa.int64()), "vector": [vector.tobytes()]}
        )


def _deserialise_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for key, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist()):
        yield key, np.frombuffer(vector)


class VectorSumAggregator:
    """Runs repeated passes over a materialized DataFrame, summing NumPy vectors within each partition.

    Partial sums are merged by tree aggregation, so only a few vectors are collected to the driver.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._n_tasks = rows.rdd.getNumPartitions()

    def of(self, contribute: Contribution) -> dict[int, np.ndarray]:
        sums = self._rows.mapInArrow(
            partial(_compute_partial_sums, contribute), PARTIAL_SUMS_SCHEMA
        )
        n_partitions = self._n_tasks
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            sums = sums.repartition(n_partitions).mapInArrow(
                partial(_compute_partial_sums, _deserialise_vectors),
                PARTIAL_SUMS_SCHEMA,
            )
        return _sum_contributions(_deserialise_vectors, sums.toArrow().to_batches())
