"""Order-independent fingerprints of groups of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

PIECE_BITS = 21


def fingerprint(*columns: str) -> Column:
    """Aggregate a group into a fingerprint that depends only on its multiset of rows.

    Sums two independent 64-bit hashes of every row, so it supports partial aggregation and never sorts or
    collects a group. The hashes are summed in 21-bit chunks, which cannot overflow below four trillion rows.
    The collision probability for two different groups is about 2 ** -126.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_inputs = [*columns, *(col(column).isNull() for column in columns)]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
    chunks = [
        shiftrightunsigned(row_hash, chunk_idx * PIECE_BITS).bitwiseAND(
            (1 << PIECE_BITS) - 1
        )
        for row_hash in hashes
        for chunk_idx in range(64 // PIECE_BITS)
    ]
    return concat_ws(":", count("*"), *map(F.sum, chunks))
