"""NumPy views of Arrow batches, for the work that operators do inside a task."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
ROW_BYTES = 1 << 10


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices of about `SLICE_BYTES`, which bounds a task's working memory."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        for start, stop in pairwise([*run_starts(ends // SLICE_BYTES), len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by `key`, so that all rows of a key are in the same table."""
    held = []
    for batch in filter(len, batches):
        if last_start := run_starts(batch[key].to_numpy())[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.Table.from_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of items with these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For a row of items with these lengths, the item that each position belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges [start, start + length), one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and every position at which one of the columns changes."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts non-negative integers stably, and the sorted values.

    Sorting numbers is ten times faster than sorting positions, so each position rides in the low bits of its
    value. Where that displaces bits which mattered, the almost sorted result is put right afterwards.
    """
    place_bits = len(values).bit_length()
    displaced = max(int(values.max(initial=0)).bit_length() + place_bits - 64, 0)
    packed = values.astype(np.uint64)
    packed >>= displaced
    packed <<= place_bits
    packed |= np.arange(len(values), dtype=np.uint32)
    packed.sort()
    order = packed.astype(np.int32) & (1 << place_bits) - 1
    ordered = values.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        return order[mended], ordered[mended]
    return order, ordered


class Groups:
    """Equal values among non-negative integers: the sorted distinct `keys`, and where each has its run in `order`."""

    def __init__(self, values: np.ndarray):
        self.order, ordered = stable_sort(values)
        self.starts = run_starts(ordered)
        self.keys = ordered[self.starts]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order)).astype(np.int32)

    @cached_property
    def index(self) -> np.ndarray:
        """For each value, the place of its key."""
        opens = np.zeros(len(self.order), np.int32)
        opens[self.starts[1:]] = 1
        return self.unsorted(np.cumsum(opens, out=opens))

    def unsorted(self, column: np.ndarray) -> np.ndarray:
        """Put a column that follows `order` back into the order of the values."""
        restored = np.empty_like(column)
        restored[self.order] = column
        return restored

    def reduce(self, reduceat, column: np.ndarray) -> np.ndarray:
        """One value of `column` per key, by a function such as `np.add.reduceat`."""
        return reduceat(column.take(self.order), self.starts)


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the offsets between them."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Cut an array at these offsets into binary values, without copying it."""
    bounds = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], pa.py_buffer(data)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one. The constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more item each."""
    return mix64(hashes * np.uint64(0x9E3779B97F4A7C15) + items)


class Words(NamedTuple):
    """The words of several texts in a row, as `ids` into `vocabulary`, and the number of words `per_text`."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Lower-case A to Z and split at ASCII white space."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
    has_words = pc.not_equal(pc.list_element(lists, 0), "")
    words = lists.filter(has_words).flatten().dictionary_encode()
    per_text = (
        pc.if_else(has_words, lists.value_lengths(), 0).to_numpy().astype(np.int64)
    )
    return Words(words.dictionary, words.indices.to_numpy(), per_text)
