"""Maximal repeat detection with a sparse enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blendbook.llm.arrays import extend_hash, lengths_to_offsets, run_starts

# Arrow binary views store shorter strings inline, using a different layout.
MIN_VIEW_BYTES = 13
WORD_BATCH_SIZE = 1 << 19
NO_BYTE = -1


class ByteText:
    """A byte buffer readable as 64-bit words at any offset, zero-padded to allow reads slightly past the end."""

    def __init__(self, data: np.ndarray, overhang: int = 0):
        self.size = len(data)
        self.bytes = np.concatenate([data, np.zeros(overhang + 8, np.uint8)])
        self.words = np.ndarray(
            self.size + overhang + 1, "<u8", self.bytes, strides=(1,)
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute 64-bit hashes of substrings, which must be at least eight bytes long."""
        hashes = np.ones(len(starts), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = extend_hash(hashes, self.words[starts + offset])
        return hashes

    def strings(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return zero-copy views of substrings, which may overlap and must be at least `MIN_VIEW_BYTES` long."""
        views = np.zeros((len(starts), 4), "<u4")
        views[:, 0], views[:, 1], views[:, 3] = (
            lengths,
            self.words[starts].astype(np.uint32),
            starts,
        )
        return pa.Array.from_buffers(
            pa.binary_view(),
            len(starts),
            [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.bytes)],
        )

    def common_prefixes(
        self, starts_a: np.ndarray, starts_b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each pair's longest common prefix (LCP) length. The comparison window doubles as pairs finish."""
        lcp, active, width = (
            np.zeros(len(starts_a), np.int64),
            np.arange(len(starts_a)),
            1,
        )
        while len(active):
            offsets = lcp[active, None] + 8 * np.arange(width)
            a, b = (
                self.words[np.minimum(pos[active, None] + offsets, self.size)]
                for pos in (starts_a, starts_b)
            )
            mismatches = a.view(np.uint8) != b.view(np.uint8)
            has_mismatch = (a != b).any(axis=1)
            lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), 8 * width)
            active = active[~has_mismatch & (lcp[active] < limits[active])]
            width = min(2 * width, 1 + WORD_BATCH_SIZE // max(len(active), 1))
        return np.minimum(lcp, limits)


class LcpIntervals(NamedTuple):
    """Intervals of `sizes` sorted suffixes, starting at rank `firsts`, with an LCP of exactly `lengths` bytes."""

    firsts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray


def build_lcp_intervals(lcp: np.ndarray) -> LcpIntervals:
    """Return the non-root nodes of the LCP interval tree in post-order.

    `lcp[i]` is the common prefix length of the suffixes at ranks i and i + 1. The stack holds the open intervals.
    An interval can only open or close where `lcp` changes.
    """
    lcp = np.append(lcp, 0)
    change_points = run_starts(lcp)
    intervals, stack = [], [(0, 0)]
    for rank, length in zip(change_points.tolist(), lcp[change_points].tolist()):
        first_rank = rank
        while length < stack[-1][0]:
            interval_lcp, first_rank = stack.pop()
            intervals += first_rank, rank + 1 - first_rank, interval_lcp
        if length > stack[-1][0]:
            stack.append((length, first_rank))
    return LcpIntervals(*np.array(intervals, np.int64).reshape(-1, 3).T)


def find_maximal_repeats(
    text: ByteText,
    starts: np.ndarray,
    lengths: np.ndarray,
    preceding: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, LcpIntervals]:
    """Sort the given suffixes and find the left- and right-maximal repeats of at least `min_length` bytes.

    `preceding` is the byte before each suffix, or the sentinel `NO_BYTE`, which never matches, even itself. Returns
    the suffix array, as indices into `starts`, and one interval per repeat containing all its occurrences.
    """
    order = (
        pc.sort_indices(text.strings(starts, lengths).cast(pa.large_binary()))
        .to_numpy()
        .astype(np.int64)
    )
    starts = starts[order]
    lengths = lengths[order]
    preceding = preceding[order]
    lcp = text.common_prefixes(
        starts[:-1], starts[1:], np.minimum(lengths[:-1], lengths[1:])
    )
    intervals = build_lcp_intervals(np.where(lcp >= min_length, lcp, 0))

    # Every interval is right-maximal. It is also left-maximal unless the same byte precedes all its suffixes.
    change_counts = lengths_to_offsets(
        (preceding[1:] != preceding[:-1]) | (preceding[1:] == NO_BYTE)
    )
    is_left_maximal = (
        change_counts[intervals.firsts + intervals.sizes - 1]
        > change_counts[intervals.firsts]
    )
    return order, LcpIntervals(*(column[is_left_maximal] for column in intervals))
