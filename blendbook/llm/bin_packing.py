"""Bin packing on a histogram of lengths.

Items of the same length are interchangeable, so identical bins are processed together. Running time and output
size depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from operator import attrgetter
from typing import NamedTuple


class Bins(NamedTuple):
    """`count` identical bins, each with `free` remaining capacity and ordered (length, item count) `contents`."""

    contents: tuple[tuple[int, int], ...]
    count: int
    free: int


class _RemainingItems:
    """Multiset of the items that have not been packed yet."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)

    def largest(self, max_length: int, excluded: tuple[int, ...]) -> int:
        """Return the largest item length up to `max_length`, ignoring the `excluded` items, or 0 if there is none."""
        for idx in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[length := self.lengths[idx]] > excluded.count(length):
                return length
        return 0

    def ascending(self, above: int, excluded: tuple[int, ...]) -> Iterator[int]:
        for idx in range(bisect_right(self.lengths, above), len(self.lengths)):
            length = self.lengths[idx]
            yield from (
                length for _ in range(self.counts[length] - excluded.count(length))
            )

    def can_fit(
        self, n_items: int, free: int, excluded: tuple[int, ...], above: int = 0
    ) -> bool:
        smallest = list(islice(self.ascending(above, excluded), n_items))
        return len(smallest) == n_items and sum(smallest) <= free

    def take(self, items: tuple[int, ...], capacity: int) -> Bins:
        """Fill as many bins as possible with exactly these items, removing them from the remaining items."""
        needed = Counter(items)
        count = min(
            self.counts[length] // per_bin for length, per_bin in needed.items()
        )
        for length, per_bin in needed.items():
            self.counts[length] -= per_bin * count
            if not self.counts[length]:
                del self.counts[length]
                self.lengths.remove(length)
        return Bins(
            tuple(sorted(needed.items(), reverse=True)), count, capacity - sum(items)
        )


def _find_dominant_set(
    remaining: _RemainingItems, item: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a bin of up to three items, including `item`, that provably dominates all others containing it, or None.

    Bin A dominates bin B if B's items can be partitioned into subsets that each fit within the length of a distinct
    item of A. By an exchange argument, any optimal packing can then be turned into one that contains A.
    """
    free = capacity - item
    first = remaining.largest(free, (item,))
    if not first:
        return (item,)
    if first == free or not remaining.can_fit(2, free, (item,)):
        return item, first
    if remaining.can_fit(3, free, (item,)):
        return None
    if second := remaining.largest(free - first, (item, first)):
        return (
            None
            if remaining.can_fit(2, free, (item,), above=second)
            else (item, first, second)
        )
    for other in remaining.lengths[: bisect_right(remaining.lengths, free // 2)]:
        if (
            remaining.counts[other] > (other == item)
            and other + remaining.largest(free - other, (item, other)) > first
        ):
            return None
    return item, first


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Bins], dict[int, int]]:
    """Fix dominant bins until none are left (Martello and Toth, 1990). Return them and the remaining items.

    An optimal packing of the remaining items, together with the fixed bins, is optimal for the full instance.
    """
    remaining = _RemainingItems(histogram)
    fixed_bins = []
    while True:
        previous_count = len(fixed_bins)
        for item in remaining.lengths[::-1]:
            # Removing items only eliminates alternatives, so a set stays dominant while its items are available.
            while item in remaining.counts and (
                items := _find_dominant_set(remaining, item, capacity)
            ):
                fixed_bins.append(remaining.take(items, capacity))
        if len(fixed_bins) == previous_count:
            return fixed_bins, remaining.counts


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Put each item, longest first, into the fullest bin that has room for it.

    Each distinct length adds at most two groups of identical bins, regardless of its item count.
    """
    by_free = attrgetter("free")
    groups = [Bins((), sum(histogram.values()), capacity)]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            bins = groups.pop(bisect_left(groups, length, key=by_free))
            per_bin = min(bins.free // length, remaining)
            filled = min(bins.count, remaining // per_bin)
            insort(
                groups,
                Bins(
                    (*bins.contents, (length, per_bin)),
                    filled,
                    bins.free - per_bin * length,
                ),
                key=by_free,
            )
            if filled < bins.count:
                insort(groups, bins._replace(count=bins.count - filled), key=by_free)
            remaining -= filled * per_bin
    return [bins for bins in groups if bins.contents]


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Apply the dominance reduction, then pack the remaining items with best-fit decreasing."""
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    fixed_bins, remaining = reduce_instance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)
