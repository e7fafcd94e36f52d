"""Cross-document line deduplication using line hashes and per-document keep bitmaps."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    dense_rank,
    first,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from blendbook.llm.corpus import WHITESPACE, documents, unwrap_with_text, wrap_documents
from blendbook.llm.ranges import RangePartitioner, to_sortable_bytes
from blendbook.session import materialize, scratch_scope

HASH_BYTES = 16
WORD_BITS = 64
# `edition` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "edition"]


def _line_key(line: Column) -> Column:
    stripped = btrim(line, lit(WHITESPACE))
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash and position of every line whose key has at least `min_length` characters."""
    line = col("line")
    digest = substring(unhex(sha2(_line_key(line), 256)), 1, HASH_BYTES)
    return (
        documents(docs)
        .withColumn("edition", xxhash64("text"))
        .select(
            *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("position", "line")
        )
        .filter(length(btrim(line, lit(WHITESPACE))) >= min_length)
        .select(digest.alias("hash"), *DOCUMENT_KEY, "position")
    )


def _find_lines_to_drop(
    occurrences: DataFrame, min_documents: int, keep_in_largest: bool
) -> DataFrame:
    """Find lines to drop by sorting partitions by hash, document and position; a hash's first document keeps its lines."""
    doc_order = bitwise_not("doc_id") if keep_in_largest else col("doc_id")
    range_key = concat("hash", to_sortable_bytes(doc_order))
    partitioner = RangePartitioner(occurrences, range_key, HASH_BYTES + 8)
    lines_with_range = occurrences.withColumns(
        {"turn": doc_order, "range": partitioner.of(range_key)}
    )

    # A frequent line can span many partitions. Broadcast its totals: at most one row per partition boundary.
    boundary_totals = (
        lines_with_range.filter(partitioner.may_span(col("hash"), col("range")))
        .groupBy("hash")
        .agg(
            F.min("turn").alias("first_of_all"),
            count_distinct("turn").alias("documents_in_all"),
        )
    )
    hash_window = Window.partitionBy("range", "hash")
    doc_window = hash_window.orderBy("turn")
    position_window = hash_window.orderBy("turn", "position")
    return (
        lines_with_range.repartitionById(partitioner.count, "range")
        .withColumns(
            {
                "first": first("turn").over(position_window),
                "documents": dense_rank().over(doc_window),
            }
        )
        .withColumn("documents", F.max("documents").over(hash_window))
        .join(broadcast(boundary_totals), "hash", "left")
        .filter(coalesce("documents_in_all", "documents") >= min_documents)
        .filter(col("turn") != coalesce("first_of_all", "first"))
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_in_largest: bool = True,
) -> DataFrame:
    """Build per-document bitmaps of the lines to keep, without shuffling any text.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased; keys are compared by 128 bits of
    their SHA-256. If a key has at least `min_length` characters and occurs in at least `min_documents` documents,
    its lines are kept only in the one with the largest `doc_id` (the smallest if `keep_in_largest` is false). Rows
    with the same id count as one document. A null or empty text is treated as one empty line.

    Returns `doc_id`, `edition` (the `xxhash64` of the text) and `keep` for documents with at least one dropped line.
    `keep` is a sorted list of (`word`, `bits`), where bit b is set if line 64 * word + b is kept. Bitmap words with
    no dropped lines are omitted.
    """
    position = col("position")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), position % WORD_BITS)
    with scratch_scope(docs.sparkSession) as persist_result:
        occurrences = materialize(_line_occurrences(docs, min_length))
        return persist_result(
            _find_lines_to_drop(occurrences, min_documents, keep_in_largest)
            .groupBy(*DOCUMENT_KEY, (position / WORD_BITS).cast("int").alias("word"))
            .agg(bitwise_not(bit_or(bit_mask)).alias("bits"))
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep"))
        )


def _filter_lines(lines: Column, bitmap: Column) -> Column:
    """Filter lines by a sparse bitmap in a single pass. Each entry covers the lines up to the next entry."""

    def filter_segment(entry: Column, index: Column) -> Column:
        start = entry["word"] * WORD_BITS
        stop = coalesce(get(bitmap, index + 1)["word"] * WORD_BITS, size(lines))
        return F.filter(
            F.slice(lines, start + 1, stop - start),
            lambda _, bit: when(
                bit < WORD_BITS, bit_get(entry["bits"], bit) == 1
            ).otherwise(True),
        )

    leading_lines = F.slice(lines, 1, bitmap[0]["word"] * WORD_BITS)
    return when(bitmap.isNull(), lines).otherwise(
        concat(leading_lines, flatten(transform(bitmap, filter_segment)))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines, returning `doc_id`, `n_lines`, `n_dropped`, the `kept` text and a `row` struct of input columns."""
    return (
        wrap_documents(docs)
        .withColumn("edition", xxhash64("text"))
        .join(bitmaps, DOCUMENT_KEY, "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn("kept", _filter_lines(col("lines"), col("keep")))
        .select(
            "doc_id",
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("kept")).cast("long").alias("n_dropped"),
            array_join("kept", "\n").alias("kept"),
            "row",
        )
    )


def deduplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps`, preserving all input rows and columns."""
    return unwrap_with_text(
        apply_bitmaps(docs, build_keep_bitmaps(docs, **options)), col("kept")
    )
