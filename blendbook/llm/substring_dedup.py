"""Substring deduplication using the maximal repeats of a suffix array sharded by content.

1. Count anchors across all blocks of the corpus (see `anchors`), which filters out most of the text.
2. Deduplicate each block's remaining pieces and route them to shards. Suffixes with the same prefix share a shard.
3. Sort each shard's suffixes and scan their LCP interval tree for maximal repeats (see `suffix_array`).
4. Map the repeats in each block's pieces back to document offsets.

The texts are shuffled once. Every reported repeat is verified byte by byte.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blendbook.llm.anchors import AnchoredBlock, Pieces, agreed, anchor_kinds
from blendbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary_array,
    flatten_strings,
)
from blendbook.llm.blocks import (
    aggregate_across_blocks,
    partition_into_blocks,
    decode_replies,
    cogroup_blocks,
)
from blendbook.llm.corpus import documents, unwrap_with_text, wrap_documents
from blendbook.llm.suffix_array import ByteText, find_maximal_repeats

BLOCK_BYTES = 4 << 20
SHORTEST_REPEAT = 16
SMALLEST_CROWD = 1000
# Shards are hash-partitioned across tasks, so using many small shards reduces skew.
SHARDS_PER_BLOCK = 4

PIECES = (
    "shard long, block long, piece int, content binary, n_suffixes int, preceding short,"
    " n_copies int, first_id long, last_id long"
)
MEMBERS = "block long, piece int, offset int, length long, group_id long, first_id long, last_id long"
GROUPS = "group_id long, first_doc_id long, doc_id long, start long, length long"
REMOVALS = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


class _Occurrences(NamedTuple):
    """Repeat occurrences in a block, each with its row index and the minimum document id of its whole group."""

    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    group_ids: np.ndarray
    first_ids: np.ndarray


def _split_block(block: AnchoredBlock, replies: pa.Table, in_parts: bool) -> Pieces:
    (kinds,) = decode_replies(replies) or [np.zeros(0, np.int64)]
    return block.pieces(kinds, in_parts)


def _distinct_pieces(block: AnchoredBlock, pieces: Pieces, shards: int) -> pa.Table:
    starts, lengths, n_suffixes, preceding, shard_keys, copies = pieces
    first_starts, last_starts = (
        copies.reduce(ufunc.reduceat, starts) for ufunc in (np.minimum, np.maximum)
    )
    return pa.table(
        {
            "shard": (shard_keys % shards).astype(np.int64),
            "block": np.full(len(first_starts), block.rows["block"][0].as_py()),
            "piece": np.arange(len(first_starts), dtype=np.int32),
            "content": block.text.strings(first_starts, lengths).cast(pa.binary()),
            "n_suffixes": n_suffixes,
            "preceding": preceding,
            "n_copies": copies.sizes,
            "first_id": block.doc_ids[block.row_at(first_starts)],
            "last_id": block.doc_ids[block.row_at(last_starts)],
        }
    )


def _find_shard_repeats(pieces: pa.Table, min_length: int) -> pa.Table:
    """Find a shard's maximal repeats and return one row per occurrence in a piece."""
    data, offsets = flatten_strings(pieces["content"])
    # Add pieces that have duplicates within their block twice, so they are detected as repeats.
    entries = np.concatenate(
        [np.arange(len(pieces)), np.flatnonzero(pieces["n_copies"].to_numpy() > 1)]
    )
    n_suffixes = pieces["n_suffixes"].to_numpy()[entries]
    entry_idx = parent_indices(n_suffixes)
    offset = concat_ranges(0, n_suffixes)
    starts = offsets[entries[entry_idx]] + offset
    preceding = np.where(
        offset > 0, data[starts - 1], pieces["preceding"].to_numpy()[entries[entry_idx]]
    )
    lengths = offsets[entries[entry_idx] + 1] - starts
    order, repeats = find_maximal_repeats(
        ByteText(data), starts, lengths, preceding, min_length
    )

    group_idx = parent_indices(repeats.sizes)
    suffix_idx = order[concat_ranges(repeats.firsts, repeats.sizes)]
    first_ids = pieces["first_id"].to_numpy()[entries[entry_idx[suffix_idx]]]
    first_ids = np.minimum.reduceat(first_ids, lengths_to_offsets(repeats.sizes)[:-1])
    is_original = entry_idx[suffix_idx] < len(pieces)
    group_idx = group_idx[is_original]
    suffix_idx = suffix_idx[is_original]
    source_pieces = pieces.select(["block", "piece", "last_id"]).take(
        entry_idx[suffix_idx]
    )
    return pa.table(
        {
            "block": source_pieces["block"],
            "piece": source_pieces["piece"],
            "offset": offset[suffix_idx].astype(np.int32),
            "length": repeats.lengths[group_idx],
            "group_id": group_idx.astype(np.int64) + (pieces["shard"][0].as_py() << 32),
            "first_id": first_ids[group_idx],
            "last_id": source_pieces["last_id"],
        }
    )


def _expand_occurrences(
    block: AnchoredBlock, pieces: Pieces, members: pa.Table
) -> _Occurrences:
    """Expand each repeat in a deduplicated piece to all copies of that piece in the block."""
    piece, offset, length, group_id, first_id = (
        members[name].to_numpy()
        for name in ("piece", "offset", "length", "group_id", "first_id")
    )
    n_copies = pieces.copies.sizes[piece]
    member = parent_indices(n_copies)
    starts = (
        pieces.starts[
            pieces.copies.order[concat_ranges(pieces.copies.starts[piece], n_copies)]
        ]
        + offset[member]
    )
    return _Occurrences(
        starts, length[member], block.row_at(starts), group_id[member], first_id[member]
    )


def _find_repeats(
    rows: DataFrame,
    build_output: Callable[[AnchoredBlock, _Occurrences], pa.Table],
    schema: StructType,
    min_length: int,
    block_bytes: int,
    in_parts: bool = True,
    later_only: bool = True,
) -> DataFrame:
    """Find repeats and apply `build_output` per block. `later_only` keeps those also found under a smaller id."""
    if min_length < SHORTEST_REPEAT:
        raise ValueError(f"Repeats must be at least {SHORTEST_REPEAT} bytes long.")
    blocks = partition_into_blocks(rows, block_bytes)
    n_shards = SHARDS_PER_BLOCK * blocks.count
    arrow_schema = to_arrow_schema(schema)
    key_bits = min(64, (blocks.count * blocks.size).bit_length() + 6)
    to_block = partial(AnchoredBlock, min_length=min_length, key_bits=key_bits)
    # An anchor is a hot key when its pieces alone would be about as large as a block.
    hot_key_threshold = max(SMALLEST_CROWD, blocks.size // (4 * min_length))

    classify = partial(anchor_kinds, crowd=hot_key_threshold, in_parts=in_parts)
    kinds = aggregate_across_blocks(
        blocks,
        lambda docs: [to_block(docs).tally()],
        [np.add.reduceat, agreed],
        classify,
    )

    def emit_pieces(docs: pa.Table, replies: pa.Table) -> pa.Table:
        block = to_block(docs)
        return _distinct_pieces(block, _split_block(block, replies, in_parts), n_shards)

    members = (
        cogroup_blocks(blocks.rows, kinds, emit_pieces, PIECES)
        .groupBy("shard")
        .applyInArrow(lambda pieces: _find_shard_repeats(pieces, min_length), MEMBERS)
    )
    if later_only:
        members = members.where(col("first_id") < col("last_id"))

    def finalise(docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = to_block(docs)
        pieces = _split_block(
            block, messages.filter(messages["payload"].is_valid()), in_parts
        )
        occurrences = _expand_occurrences(
            block, pieces, messages.filter(messages["payload"].is_null())
        )
        return build_output(block, occurrences).cast(arrow_schema)

    return cogroup_blocks(
        blocks.rows,
        kinds.unionByName(members.drop("last_id"), allowMissingColumns=True),
        finalise,
        schema,
    )


def _occurrences_to_table(block: AnchoredBlock, found: _Occurrences) -> pa.Table:
    return pa.table(
        {
            "group_id": found.group_ids,
            "first_doc_id": found.first_ids,
            "doc_id": block.doc_ids[found.rows],
            "start": found.starts - block.offsets[found.rows],
            "length": found.lengths,
        }
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 50,
    in_parts: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least `min_length` UTF-8 bytes, within and across documents.

    Returns `group_id`, the group's `first_doc_id`, `doc_id`, and `start` and `length` in bytes. Matches never cross
    document boundaries, so texts shorter than `min_length` have none. Duplicate rows of a document match each other.

    Text that is too frequent for one shard (at least 1,000 occurrences) is reported per window. Note that n
    near-duplicates of a text produce about n ** 2 maximal repeats with n occurrences each. `in_parts` keeps the output
    size linear by also splitting repeats wherever another may start inside them. The parts overlap, cover exactly
    the same bytes, and are each reported with all their occurrences. Deduplication uses these parts.
    """
    schema = StructType.fromDDL(GROUPS)
    return _find_repeats(
        documents(docs),
        _occurrences_to_table,
        schema,
        min_length,
        block_bytes,
        in_parts,
        later_only=False,
    )


def _duplicate_spans(
    block: AnchoredBlock, found: _Occurrences
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the repeats that also occur under a smaller document id into spans, and return their starts and ends."""
    duplicate_idx = np.flatnonzero(found.first_ids < block.doc_ids[found.rows])
    duplicate_idx = duplicate_idx[np.argsort(found.starts[duplicate_idx])]
    starts = found.starts[duplicate_idx]
    rows = found.rows[duplicate_idx]
    running_max_end = np.maximum.accumulate(starts + found.lengths[duplicate_idx])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > running_max_end[:-1]) | (rows[1:] != rows[:-1])
    return starts[is_span_start], running_max_end[np.roll(is_span_start, -1)]


def _remove_duplicate_spans(
    block: AnchoredBlock, found: _Occurrences, whole_characters: bool
) -> pa.Table:
    starts, ends = _duplicate_spans(block, found)
    rows = block.row_at(starts)
    data = block.text.bytes
    if whole_characters:
        for _ in range(3):
            starts += data[starts] & 0xC0 == 0x80
            ends -= data[ends] & 0xC0 == 0x80

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=block.text.size
    )
    keep = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(block.offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - starts], ["start", "length"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                data[: len(keep)][keep],
                block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input, not the deduplicated text. Repeats within a document or between
    rows that share an id are kept. Nothing is removed from null, empty or short texts. For each row, returns `doc_id`,
    `n_bytes`, the removed `spans` (`start`, `length`), and the `kept` bytes, which may start or end mid-character.
    """
    build_output = partial(_remove_duplicate_spans, whole_characters=False)
    return _find_repeats(
        documents(docs),
        build_output,
        StructType.fromDDL(REMOVALS),
        min_length,
        block_bytes,
    )


def deduplicate_substrings(
    docs: DataFrame, min_length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the characters fully covered by `remove_repeats` spans, preserving the input columns.

    No document is dropped, even if its text becomes empty.
    """

    def build_output(block: AnchoredBlock, found: _Occurrences) -> pa.Table:
        return _remove_duplicate_spans(
            block, found, whole_characters=True
        ).append_column("row", block.rows["row"])

    rows = wrap_documents(docs)
    schema = StructType.fromDDL(REMOVALS).add(rows.schema["row"])
    return unwrap_with_text(
        _find_repeats(rows, build_output, schema, min_length, block_bytes),
        col("kept").cast("string"),
    )
