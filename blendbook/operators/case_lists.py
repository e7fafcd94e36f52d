"""Aggregate predictions into compact arrays per case, for when shuffling one row per prediction is too expensive."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten, struct

from blendbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROW_BATCH_SIZE = 1_000_000
PARTIAL_AGGREGATE_COLUMNS = ("places", "sums", "counts")


def _sum_by_position(
    n_lists: int,
    parent_indices: np.ndarray,
    positions: np.ndarray,
    *value_arrays: np.ndarray,
) -> list[np.ndarray]:
    """Group by (parent list, position) and return list offsets, distinct positions and each array's sums."""
    width = int(positions.max(initial=0)) + 1
    unique_keys, inverse = np.unique(
        parent_indices.astype(np.int64) * width + positions, return_inverse=True
    )
    offsets = np.searchsorted(unique_keys, np.arange(n_lists + 1) * width).astype(
        np.int32
    )
    return [
        offsets,
        (unique_keys % width).astype(np.int32),
        *(np.bincount(inverse, values) for values in value_arrays),
    ]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROW_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _partial_aggregates(
    key: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        cases = table.group_by(key, use_threads=False).aggregate(
            [("place", "list"), ("pred", "list")]
        )
        parent_indices = pc.list_parent_indices(
            cases["place_list"].combine_chunks()
        ).to_numpy()
        positions, preds = (
            pc.list_flatten(cases[name]).to_numpy()
            for name in ("place_list", "pred_list")
        )
        offsets, positions, sums, counts = _sum_by_position(
            len(cases), parent_indices, positions, preds, np.ones(len(preds))
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (positions, sums, counts.astype(np.int32))
        )
        yield from pa.table(
            [*cases.select(key).columns, *list_arrays],
            [*key, *PARTIAL_AGGREGATE_COLUMNS],
        ).to_batches()


def _merge_to_means(
    key: list[str], margin: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cases in filter(len, batches):
        parent_indices = pc.list_parent_indices(cases["places"]).to_numpy()
        offsets, positions, sums, counts = _sum_by_position(
            len(cases),
            parent_indices,
            *(cases[name].flatten().to_numpy() for name in PARTIAL_AGGREGATE_COLUMNS),
        )
        preds = sums / counts
        n_certain = np.add.reduceat(
            (preds < margin) | (preds > 1 - margin), offsets[:-1], dtype=np.int64
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values) for values in (positions, preds)
        )
        yield pa.record_batch(
            [*cases.select(key).columns, *list_arrays, n_certain],
            [*key, "places", "preds", "n_certain"],
        )


def build_case_lists(
    predictions: DataFrame, key: Sequence[str], margin: float
) -> DataFrame:
    """For each key, collect the distinct positions (`places`) and the mean prediction at each (`preds`).

    `n_certain` counts the means within `margin` of 0 or 1. Each task pre-aggregates its rows before the shuffle.
    """
    key, key_schema = list(key), predictions.select(*key).schema.toDDL()
    partial_schema = (
        f"{key_schema}, places array<int>, sums array<double>, counts array<int>"
    )
    output_schema = (
        f"{key_schema}, places array<int>, preds array<double>, n_certain bigint"
    )
    return (
        predictions.select(*key, "place", "pred")
        .mapInArrow(partial(_partial_aggregates, key), partial_schema)
        .repartition(*key)
        .groupBy(*key)
        .agg(collect_list(struct(*PARTIAL_AGGREGATE_COLUMNS)).alias("parts"))
        .select(
            *key,
            *(
                flatten(f"parts.{name}").alias(name)
                for name in PARTIAL_AGGREGATE_COLUMNS
            ),
        )
        .mapInArrow(partial(_merge_to_means, key, margin), output_schema)
    )
