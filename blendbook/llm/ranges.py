"""Range partitioning with sampled boundaries, using only column expressions.

`repartitionByRange` doesn't expose a row's range id, so a window over adjacent rows would trigger a second
shuffle. It also collects full sort keys, which can be entire documents, to the driver. Here the range id is a
column and the boundaries have a fixed width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    lit,
    lpad,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from blendbook.session import get_shuffle_partitions

MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32


def to_sortable_bytes(value: Column) -> Column:
    """Encode a signed integer as eight bytes that preserve its sort order."""
    return unhex(lpad(F.hex(value.cast("long").bitwiseXOR(-(2**63))), 16, "0"))


class RangePartitioner:
    """Splits binary keys of `width` bytes into ranges of roughly equal size, one per shuffle partition."""

    def __init__(self, rows: DataFrame, key: Column, width: int):
        target_ranges = min(get_shuffle_partitions(rows.sparkSession), MAX_RANGES)
        fraction = min(1.0, target_ranges * SAMPLES_PER_RANGE / max(rows.count(), 1))
        sample = rows.sample(fraction, seed=0).agg(
            sort_array(collect_list(key)).alias("keys")
        )
        stride = ceil(size("keys") / target_ranges)
        boundaries = sample.select(
            F.filter("keys", lambda _, index: (index > 0) & (index % stride == 0))
        ).first()[0]
        self.count = len(boundaries) + 1
        self._width = width
        self._lower_bounds = lit(b"".join([bytes(width), *boundaries]))

    def _lower_bound(self, range_id: Column, length: Column) -> Column:
        return substring(self._lower_bounds, range_id * self._width + 1, length)

    def of(self, key: Column) -> Column:
        """Return the id of the range containing `key`, using binary search."""

        def advance(state: Column, step: Column) -> Column:
            next_id = state["number"] + step
            can_advance = (next_id < self.count) & (
                self._lower_bound(next_id, lit(self._width)) <= state["key"]
            )
            return when(can_advance, state.withField("number", next_id)).otherwise(
                state
            )

        steps = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])
        return aggregate(
            steps, struct(key.alias("key"), lit(0).alias("number")), advance
        )["number"]

    def may_span(self, prefix: Column, range_id: Column) -> Column:
        """Return whether keys starting with `prefix` can also fall outside range `range_id`.

        This requires a boundary that starts with the prefix, so it is true for at most two prefixes per range.
        """
        length = F.length(prefix)
        return (prefix == self._lower_bound(range_id, length)) | (
            prefix == self._lower_bound(range_id + 1, length)
        )
