"""Partition documents into blocks and compute corpus-wide aggregates for each block's keys.

Some operators need a global aggregate, such as an n-gram or fingerprint count, for nearly every position of every
text. As rows of a join, those keys would be many times the size of the corpus. Instead, each block pre-aggregates
its keys and shuffles them as compressed arrays. The results are returned in the same order, without the keys.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from blendbook.llm.arrays import Groups, lengths_to_offsets
from blendbook.session import get_shuffle_partitions

MAX_FAN_OUT = 1024
PARCEL = "block long, sender long, payload binary"

# Sorted distinct 64-bit keys, followed by value columns with one unsigned integer per key.
PartialAggregate = Sequence[np.ndarray]


class Blocks(NamedTuple):
    """A corpus partitioned into `count` blocks of about `size` bytes. Spark reuses the single shuffle for `rows`."""

    rows: DataFrame
    count: int
    size: int


def partition_into_blocks(docs: DataFrame, block_bytes: int) -> Blocks:
    """Hash-partition documents into blocks by `doc_id`, so duplicates and long texts are spread evenly."""
    total_bytes = docs.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    rows = docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks))
    ).repartition("block")
    return Blocks(rows, n_blocks, math.ceil(total_bytes / n_blocks))


def cogroup_blocks(
    rows: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Cogroup `rows` and `replies` by block, and apply `func` to each block's pair of tables."""
    cogrouped = rows.groupBy("block").cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block_rows, block_replies: func(block_rows, block_replies), schema
    )


def _compress_columns(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress unsigned integer columns one byte plane at a time, so each plane is entropy-coded separately."""
    shapes = [
        (len(column), (int(column.max(initial=0)).bit_length() + 7) // 8)
        for column in columns
    ]
    stream = compressor.compressobj()
    parts = [stream.compress(np.array([(len(columns), 0), *shapes], "<u4").tobytes())]
    for column, (_, width) in zip(columns, shapes):
        raw = column.astype("<u8", copy=False).tobytes()
        for plane in range(width):
            parts += stream.compress(raw[plane::8]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def _decompress_columns(messages: pa.Table) -> list[list[np.ndarray]]:
    """Decompress message payloads into arrays indexed by column, then by message."""
    decompressor = zstandard.ZstdDecompressor()
    decoded = []
    for payload in messages["payload"]:
        raw = decompressor.decompressobj().decompress(payload.as_buffer())
        n_columns = int.from_bytes(raw[:4], "little")
        columns, offset = [], 8 * (n_columns + 1)
        for length, width in (
            np.frombuffer(raw, "<u4", 2 * n_columns, 8).reshape(n_columns, 2).tolist()
        ):
            value_bytes = np.zeros((length, 8), np.uint8)
            value_bytes[:, :width] = (
                np.frombuffer(raw, np.uint8, length * width, offset)
                .reshape(width, length)
                .T
            )
            columns.append(value_bytes.view("<u8").ravel())
            offset += length * width
        decoded.append(columns)
    return [list(parts) for parts in zip(*decoded)]


def _build_messages(
    receivers: Sequence[int], sender: int, payloads: Sequence[bytes]
) -> pa.Table:
    return pa.table(
        {
            "block": pa.array(receivers, pa.int64()),
            "sender": np.full(len(payloads), sender, np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _route_aggregates(
    tallies: Sequence[PartialAggregate],
    sender: int,
    fan_out: int,
    homes: int,
    stride: int,
) -> pa.Table:
    """Route each key one hop toward its final group: to the group whose id has the destination's digit at `stride`."""
    digits = np.arange(fan_out + 1, dtype=np.uint64)
    bounds = [
        np.searchsorted(((keys >> 32) * homes >> 32) // stride % fan_out, digits)
        for keys, *_ in tallies
    ]
    used_digits = np.flatnonzero(np.diff(sum(bounds)))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for digit in used_digits:
        columns = []
        for (keys, *values), offsets in zip(tallies, bounds):
            part = slice(offsets[digit], offsets[digit + 1])
            deltas = keys[part].copy()
            deltas[1:] -= keys[part][:-1]
            columns += [deltas, *(column[part] for column in values)]
        payloads.append(_compress_columns(columns, compressor))
    return _build_messages(
        sender + (used_digits - sender // stride % fan_out) * stride, sender, payloads
    )


def _merge_aggregates(
    messages: pa.Table, reducers: Sequence[Callable]
) -> tuple[list[PartialAggregate], list[list[np.ndarray]]]:
    """Merge the messages' partial aggregates. Also return the indices of each message's keys in each merged result."""
    columns = _decompress_columns(messages)
    aggregates = []
    indices = []
    while columns:
        deltas = columns.pop(0)
        groups = Groups(np.concatenate([np.cumsum(part) for part in deltas]))
        aggregates.append(
            [
                groups.keys,
                *(
                    groups.reduce(func, np.concatenate(columns.pop(0)))
                    for func in reducers
                ),
            ]
        )
        indices.append(
            [
                groups.index[start:end]
                for start, end in pairwise(lengths_to_offsets(list(map(len, deltas))))
            ]
        )
    return aggregates, indices


def _build_replies(
    messages: pa.Table,
    results: Sequence[np.ndarray],
    indices: Sequence[Sequence[np.ndarray]],
) -> pa.Table:
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _compress_columns(
            [result[idx] for result, idx in zip(results, requested)], compressor
        )
        for requested in zip(*indices)
    ]
    return _build_messages(
        messages["sender"].to_numpy(), messages["block"][0].as_py(), payloads
    )


def decode_replies(replies: pa.Table) -> list[np.ndarray]:
    """Decode a block's replies into one result array per aggregate, in key order. Empty if the block had no keys."""
    return [
        np.concatenate(parts).view(np.int64)
        for parts in _decompress_columns(replies.sort_by("sender"))
    ]


def aggregate_across_blocks(
    blocks: Blocks,
    pre_aggregate: Callable[[pa.Table], Sequence[PartialAggregate]],
    reducers: Sequence[Callable],
    finalize: Callable[..., np.ndarray],
) -> DataFrame:
    """Merge the blocks' partial aggregates by key, and reply to each block with a result for each of its keys.

    `reducers` has a function like `np.add.reduceat` for each value column. `finalize` receives keys with their
    corpus-wide values and returns a non-negative integer per key. Pass the returned DataFrame to `cogroup_blocks`,
    and decode it there with `decode_replies`.

    As in a tree aggregation, no group merges more than `MAX_FAN_OUT` messages. This keeps messages large, and hot keys
    are partially aggregated at each level. One level handles a thousand blocks, two a million, three a billion.
    """
    levels = 1
    while MAX_FAN_OUT**levels < blocks.count:
        levels += 1
    fan_out = next(
        width for width in range(1, MAX_FAN_OUT + 1) if width**levels >= blocks.count
    )
    route = partial(_route_aggregates, fan_out=fan_out, homes=fan_out**levels)

    def merge_messages(messages: pa.Table) -> list[PartialAggregate]:
        return _merge_aggregates(messages, reducers)[0]

    def finalize_and_reply(messages: pa.Table) -> pa.Table:
        aggregates, indices = _merge_aggregates(messages, reducers)
        return _build_replies(
            messages, [finalize(*aggregate) for aggregate in aggregates], indices
        )

    def forward_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            messages, decode_replies(replies), _merge_aggregates(messages, reducers)[1]
        )

    def aggregate_level(
        rows: DataFrame, aggregate_func: Callable, stride: int
    ) -> DataFrame:
        messages = rows.groupBy("block").applyInArrow(
            lambda group: route(
                aggregate_func(group), group["block"][0].as_py(), stride=stride
            ),
            PARCEL,
        )
        if stride == 1:
            return messages.groupBy("block").applyInArrow(finalize_and_reply, PARCEL)
        return cogroup_blocks(
            messages,
            aggregate_level(messages, merge_messages, stride // fan_out),
            forward_replies,
            PARCEL,
        )

    return aggregate_level(
        blocks.rows, pre_aggregate, fan_out ** (levels - 1)
    ).repartition("block")
