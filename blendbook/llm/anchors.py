"""Find candidate spans for repeated substrings, and assign each to a suffix array shard.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the substring of about half that
length with the lowest hash, as in winnowing (Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal
anchors, and adjacent windows usually share one. Corpus-wide statistics classify each anchor as one of four kinds.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blendbook.llm.arrays import (
    Groups,
    mix64,
    run_starts,
    concat_ranges,
    flatten_strings,
)
from blendbook.llm.blocks import PartialAggregate
from blendbook.llm.suffix_array import NO_BYTE, ByteText

# Occurs once, so none of its windows is repeated.
UNIQUE = 0
# Always has the same left context. Repeats can span its windows, but not start there.
INTERIOR = 1
# Repeats can start at its windows. Their suffixes are all routed to one shard.
OPENING = 2
# A hot key, too frequent for one shard. Its windows are partitioned individually by window hash.
CROWDED = 3

# At this hash width, two different contexts collide with probability 1 in 3e14, hiding the start of a repeat.
CONTEXT_BITS = 48
MIXED_CONTEXTS = 0
NO_ANCHOR = 2**32 - 1
WINDOW_BATCH_SIZE = 1 << 15
# Average number of anchors per span when their frequency is just below the `CROWDED` threshold.
ANCHORS_PER_FREQUENT_PIECE = 16


def agreed(contexts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each group's common context hash, or `MIXED_CONTEXTS` if its contexts differ."""
    min_contexts = np.minimum.reduceat(contexts, starts)
    return np.where(
        min_contexts == np.maximum.reduceat(contexts, starts),
        min_contexts,
        MIXED_CONTEXTS,
    )


def anchor_kinds(
    keys: np.ndarray,
    counts: np.ndarray,
    contexts: np.ndarray,
    crowd: int,
    in_parts: bool,
) -> np.ndarray:
    is_span_start = contexts == MIXED_CONTEXTS
    if in_parts:
        # Split a long text more often the more duplicates it has, to bound the data sent to any one shard.
        is_span_start |= mix64(keys) % (ANCHORS_PER_FREQUENT_PIECE * crowd) < counts
    return np.select(
        [counts == 1, counts > crowd, is_span_start],
        [UNIQUE, CROWDED, OPENING],
        INTERIOR,
    )


class Pieces(NamedTuple):
    """Candidate spans of a block. `starts` holds their offsets and `copies` groups the duplicates.

    The other fields have one value per distinct span. Suffixes start at its first `n_suffixes` bytes, and
    `preceding` is the byte before it, or `NO_BYTE` if no repeat can extend into it from the left.
    """

    starts: np.ndarray
    lengths: np.ndarray
    n_suffixes: np.ndarray
    preceding: np.ndarray
    routes: np.ndarray
    copies: Groups


class AnchoredBlock:
    """A block's texts concatenated in `doc_id` order, with windows grouped into segments that share an anchor."""

    def __init__(self, rows: pa.Table, min_length: int, key_bits: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = self.rows["doc_id"].to_numpy()
        data, self.offsets = flatten_strings(self.rows["text"])
        self.text = ByteText(data, overhang=min_length)
        self._min_length = min_length
        self._choices = min_length // 2

        anchors = self._window_anchors()
        starts = run_starts(anchors)
        has_anchor = anchors[starts] != NO_ANCHOR
        self._firsts = starts[has_anchor]
        self._sizes = np.diff(starts, append=len(anchors))[has_anchor]
        self._anchors = anchors[self._firsts].astype(np.int64)
        # Collisions between truncated keys only overstate anchor frequency and context diversity; no repeat is missed.
        keys = self.text.hashes(self._anchors, min_length - self._choices + 1)
        self._groups = Groups(keys >> 64 - key_bits << 64 - key_bits)

    def _window_anchors(self) -> np.ndarray:
        """Find each window's anchor position using a sliding minimum over (hash, position)."""
        anchors = np.empty(self.text.size, np.uint32)
        for start in range(0, self.text.size, WINDOW_BATCH_SIZE):
            stop = min(start + WINDOW_BATCH_SIZE, self.text.size)
            minima = self.text.words[start : stop + self._choices - 1] * np.uint64(
                0x9E3779B97F4A7C15
            )
            minima &= np.uint64(0xFFFFFFFF00000000)
            minima |= np.arange(start, start + len(minima), dtype=np.uint64)
            width = 1
            while shift := min(width, self._choices - width):
                minima = np.minimum(minima[:-shift], minima[shift:])
                width = width + shift
            anchors[start:stop] = minima.astype(np.uint32)
        tail_lengths = np.minimum(np.diff(self.offsets), self._min_length - 1)
        anchors[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = (
            NO_ANCHOR
        )
        return anchors

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def tally(self) -> PartialAggregate:
        """Return each distinct anchor's key, count and context hash (of all bytes that can precede its windows)."""
        context_starts = self._anchors - self._choices
        contexts = (
            self.text.hashes(np.maximum(context_starts, 0), self._choices)
            >> 64 - CONTEXT_BITS
        )
        contexts[context_starts < self.offsets[self.row_at(self._anchors)]] = (
            MIXED_CONTEXTS
        )
        return (
            self._groups.keys,
            self._groups.sizes,
            self._groups.reduce(agreed, contexts),
        )

    def _stretches(
        self, kinds: np.ndarray, in_parts: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last segment of each non-`CROWDED` span, and whether earlier spans end at its start."""
        follows_hot_key = np.roll(kinds == CROWDED, 1)
        is_boundary = (kinds == UNIQUE) | (kinds == CROWDED) | follows_hot_key
        is_boundary |= (
            kinds == OPENING if in_parts else np.isin(self._firsts, self.offsets)
        )
        firsts = np.flatnonzero(
            (kinds == OPENING) | ((kinds == INTERIOR) & follows_hot_key)
        )
        boundaries = np.flatnonzero(np.append(is_boundary, True))
        return (
            firsts,
            boundaries[np.searchsorted(boundaries, firsts, "right")] - 1,
            is_boundary[firsts],
        )

    def pieces(self, kinds: np.ndarray, in_parts: bool) -> Pieces:
        """Extract the candidate spans, given the kind of each anchor returned by `tally`.

        A span is either one window of a `CROWDED` segment, or starts at an `OPENING` segment and extends as far as
        the text may be repeated. With `in_parts`, it stops at the next `OPENING` segment. Kinds depend only on
        content, so all occurrences of a string are split at the same positions.
        """
        kinds = kinds[self._groups.index]
        firsts, lasts, at_boundary = self._stretches(kinds, in_parts)
        windows = concat_ranges(
            self._firsts[kinds == CROWDED], self._sizes[kinds == CROWDED]
        )
        starts = np.concatenate([self._firsts[firsts], windows])
        lengths = (
            np.concatenate([self._firsts[lasts] + self._sizes[lasts] - 1, windows])
            + self._min_length
            - starts
        )
        preceding = self.text.bytes[starts - 1].astype(np.int16)
        preceding[np.flatnonzero(at_boundary)] = preceding[len(firsts) :] = NO_BYTE

        content_ids = (
            self.text.strings(starts, lengths).dictionary_encode().indices.to_numpy()
        )
        duplicate_groups = Groups(
            content_ids.astype(np.int64) << 9 | preceding - NO_BYTE
        )
        distinct = duplicate_groups.order[duplicate_groups.starts]
        route_by_anchor = distinct < len(firsts)
        leading_segments = firsts[distinct[route_by_anchor]]
        n_suffixes = np.ones(len(distinct), np.int32)
        shard_keys = self.text.hashes(starts[distinct], self._min_length)
        n_suffixes[route_by_anchor] = self._sizes[leading_segments]
        shard_keys[route_by_anchor] = mix64(
            self._groups.keys[self._groups.index[leading_segments]] + np.uint64(1)
        )
        return Pieces(
            starts,
            lengths[distinct],
            n_suffixes,
            preceding[distinct],
            shard_keys,
            duplicate_groups,
        )
