"""Bin-pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from blendbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slices,
    concat_ranges,
    to_binary_array,
)
from blendbook.llm.bin_packing import Bins, pack_histogram
from blendbook.llm.tokens import LibraryEncoder, sanitise_utf8
from blendbook.operators.ordered import with_running_totals
from blendbook.session import broadcast, create_literal_df, materialize

CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOTS_SCHEMA = "length long, first_rank long, n_pieces long, per_sequence long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns one row per chunk: `doc_id`, `piece` (0-based index), `start` (token offset in the document), `length`
    and `ids`. Only a document's first chunk can be shorter than the capacity. A null or empty text produces one
    chunk containing only `end_id`. Duplicate rows produce duplicate chunks.
    """
    encoder = broadcast(docs.sparkSession, LibraryEncoder(tokenizer_path))

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(batch["text"], end=end_id)
        n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
        row = parent_indices(n_full + 1)
        chunk_index = concat_ranges(0, n_full + 1)
        chunk_offsets = lengths_to_offsets(
            np.where(chunk_index == 0, remainder[row] + 1, capacity)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_offsets[:-1] - offsets[row],
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(ids, chunk_offsets),
            }
        )

    return sanitise_utf8(docs).mapInArrow(
        lambda batches: map(chunk_batch, slices(batches)), CHUNKS_SCHEMA
    )


def _assign_slots(plan: Sequence[Bins]) -> Iterator[tuple]:
    """Yield `SLOTS_SCHEMA` rows that assign sequence ids and per-length chunk ranks to each bin pattern."""
    next_rank, next_sequence = Counter(), 0
    for bins in plan:
        offset = 0
        for length, per_sequence in bins.contents:
            yield length, next_rank[
                length
            ], per_sequence * bins.count, per_sequence, next_sequence, offset
            next_rank[length] += per_sequence * bins.count
            offset += per_sequence * length
        next_sequence += bins.count


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a 0-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Requires `doc_id`, `piece` and `length`. Existing `sequence_id` and `offset` columns are overwritten, and all
    other columns are preserved.

    The whole corpus is packed as one bin-packing problem. Only the length histogram, at most `capacity` entries, is
    collected to the driver. Each chunk is then matched to a slot by its rank among chunks of the same length,
    ordered by `doc_id` and `piece`, so the result doesn't depend on partitioning.
    """
    wrapped = materialize(chunks.select(struct("*").alias("row"))).select(
        col("row.length").cast("long").alias("length"), "row.doc_id", "row.piece", "row"
    )
    # More than `capacity` distinct lengths must include one that doesn't fit, which `pack_histogram` rejects.
    histogram = dict(
        wrapped.groupBy("length").count().orderBy("length").head(capacity + 1)
    )
    slots = create_literal_df(
        chunks.sparkSession,
        _assign_slots(pack_histogram(histogram, capacity)),
        SLOTS_SCHEMA,
    )

    ranked = with_running_totals(
        wrapped, ["length"], ["doc_id", "piece"], {"rank": lit(1)}
    )
    slot_index = col("rank") - 1 - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    # Safe to broadcast: at most 3 * capacity bin patterns, each with at most sqrt(2 * capacity) distinct lengths.
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < col("n_pieces")))
        .select(
            col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunks' `doc_ids` and `lengths` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
