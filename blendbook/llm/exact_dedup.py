"""Sort-based exact deduplication of documents."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    last,
    length,
    lit,
    replace,
    row_number,
    rpad,
    sha2,
    struct,
    unhex,
    when,
)

from blendbook.llm.corpus import WHITESPACE, documents
from blendbook.llm.ranges import RangePartitioner, to_sortable_bytes
from blendbook.session import materialize

PREFIX_BYTES = 64
KEY_BYTES = PREFIX_BYTES + 32 + 8 + 8


def without_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def longest_first(text: Column) -> Column:
    return -length(text)


def _content_key(content: Column, digest: Column) -> Column:
    """Build the content part of the range key: a fixed-width prefix, plus a digest to spread texts that share it."""
    return concat(rpad(content, PREFIX_BYTES, lit(b"\0")), unhex(digest))


def _range_key(content: Column, digest: Column) -> Column:
    """Append the row's rank and id to the content key, so a large duplicate group can be split across partitions."""
    return concat(
        _content_key(content, digest),
        to_sortable_bytes(col("rank")),
        to_sortable_bytes(col("doc_id")),
    )


def _sorted_runs(df: DataFrame, partitioner: RangePartitioner) -> DataFrame:
    """Sort each range partition and annotate every row with the first id and size of its run of duplicates.

    Content is set to null except on the first row of runs that may span a partition boundary.
    """
    content = col("content")
    digest = col("text_sha256")
    content_window = Window.partitionBy("range").orderBy("content", "rank", "doc_id")
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_boundary_head = col("is_head") & partitioner.may_span(
        _content_key(content, digest), col("range")
    )
    return (
        df.withColumn("range", partitioner.of(_range_key(content, digest)))
        .repartitionById(partitioner.count, "range")
        .withColumns(
            {
                "place": row_number().over(content_window),
                "is_head": ~content.eqNullSafe(lag(content).over(content_window)),
            }
        )
        .withColumn("content", when(is_boundary_head, content))
        .withColumns(
            {
                "run": count_if("is_head").over(running_window),
                "head_id": last(
                    when(col("is_head"), col("doc_id")), ignorenulls=True
                ).over(running_window),
            }
        )
        .withColumn("run_size", count("*").over(Window.partitionBy("range", "run")))
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    rank: Callable[[Column], Column] = longest_first,
) -> DataFrame:
    """Group documents whose texts are equal after `normalise`, and select one to keep per group.

    Keeps the document whose original text has the lowest `rank`, breaking ties by smallest id. Returns one row per
    input row with `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256`.

    The texts are shuffled once. Equality is determined by comparing the full content of adjacent rows, never by
    digest. Large groups are split across range partitions, and their runs are then merged using each run's first row.

    Null, empty and blank texts form one group. Every occurrence of a duplicate input row is returned and counted
    in `group_size`.
    """
    ranked_docs = documents(docs).withColumn("rank", rank(col("text")))
    content = normalise(col("text")).cast("binary")
    partitioner = RangePartitioner(
        ranked_docs, _range_key(content, sha2(content, 256)), KEY_BYTES
    )
    normalised_docs = ranked_docs.select(
        "doc_id", "rank", content.alias("content")
    ).withColumn("text_sha256", sha2("content", 256))
    runs = materialize(_sorted_runs(normalised_docs, partitioner))

    content_window = Window.partitionBy("content")
    boundary_runs = runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.min(struct("rank", "doc_id"))
        .over(content_window)["doc_id"]
        .alias("joint_id"),
        F.sum("run_size").over(content_window).alias("joint_size"),
    )
    keep_id = coalesce("joint_id", "head_id")
    # Safe to broadcast: each partition has at most two boundary runs.
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("joint_size", "run_size").alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )
