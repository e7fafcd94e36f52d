"""Parsing of CSV text stored in the `content` column of an object listing.

Lines end in LF or CRLF, empty lines are skipped and the first line is the header. Fields are split on
commas, without quoting or trimming, and an empty field is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
)

from blendbook.functions.logic import all_of
from blendbook.functions.parsing import null_if_empty
from blendbook.session import get_shuffle_partitions

LINES_PER_CHUNK = 2000


def header() -> Column:
    """Return the fields of a file's first non-empty line, or null if there is no such line."""
    first_line = regexp_extract("content", r"^(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)
    return split(null_if_empty(first_line), ",")


def field(position: Column | int) -> Column:
    """Return the field at the zero-based `position`, or null if it is empty or missing."""
    return null_if_empty(get("fields", position))


def data_lines(files: DataFrame) -> DataFrame:
    """Explode `content` into one row per data line, with its one-based `line_no` and its `fields`.

    A file without data lines yields one row in which both are null. File sizes differ by orders of
    magnitude, so lines are chunked and repartitioned before field parsing to avoid skew.
    """
    passthrough_cols = [column for column in files.columns if column != "content"]
    lines = array_remove(split(replace("content", lit("\r\n"), lit("\n")), "\n"), "")
    chunk_starts = sequence(
        lit(1), greatest(size("lines") - 1, lit(1)), lit(LINES_PER_CHUNK)
    )
    return (
        files.select(*passthrough_cols, lines.alias("lines"))
        .withColumn("start", explode_outer(chunk_starts))
        .select(
            *passthrough_cols,
            "start",
            F.slice("lines", col("start") + 1, LINES_PER_CHUNK).alias("chunk"),
        )
        .repartition(
            get_shuffle_partitions(files.sparkSession), *passthrough_cols, "start"
        )
        .select(
            *passthrough_cols,
            "start",
            posexplode_outer("chunk").alias("offset", "line"),
        )
        .select(
            *passthrough_cols,
            (col("start") + col("offset")).cast("bigint").alias("line_no"),
            split("line", ",").alias("fields"),
        )
    )


def select_csv_columns(files: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Extract `col_names` from each data line as strings. Skip files whose header omits or duplicates any of them."""
    is_valid_header = all_of(
        size("header") - size(array_remove("header", name)) == 1 for name in col_names
    )
    positions = array(
        *((array_position("header", name) - 1).cast("int") for name in col_names)
    )
    valid_files = (
        files.withColumn("header", header())
        .filter(is_valid_header)
        .withColumn("positions", positions)
    )
    return (
        data_lines(valid_files.drop("header"))
        .filter(col("line_no").isNotNull())
        .withColumns(
            {
                name: field(col("positions")[index])
                for index, name in enumerate(col_names)
            }
        )
        .drop("positions", "fields", "line_no")
    )
