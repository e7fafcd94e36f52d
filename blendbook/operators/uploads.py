"""Parse user-uploaded prediction files and run file-level validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    get,
    greatest,
    isnan,
    size,
    when,
)

from blendbook.functions.logic import all_not_null
from blendbook.functions.parsing import parse_date, parse_number
from blendbook.operators.participants import ENTRY_KEY
from blendbook.session import materialize
from blendbook.sources.csv_text import select_csv_columns, data_lines, field
from blendbook.sources.objects import named
from blendbook.sources.shards import PREDICTION_HEADER

# Columns that uniquely identify a file in the predictions table.
FILE_KEY = ("challenge", "stage", "round_date", "user_id")


def parse_upload_lines(objects: DataFrame) -> DataFrame:
    """Parse the lines of each uploaded holdout file by position into date, ticker and prediction.

    `valid` is false for malformed lines and for the placeholder row of a file with null content.
    """
    files = named(objects, "evaluation/<user_id>/predictions.csv").select(
        col("bucket").alias("challenge"),
        "user_id",
        col("content").isNotNull().alias("fetched"),
        "content",
    )
    lines = data_lines(files).withColumns(
        {
            "obs_date": parse_date(get("fields", 0)),
            "ticker": field(1),
            "pred": parse_number(get("fields", 2)),
        }
    )
    matches_schema = (
        (size("fields") == len(PREDICTION_HEADER))
        & (field(0).isNull() | col("obs_date").isNotNull())
        & (field(2).isNull() | col("pred").isNotNull())
    )
    is_valid = when(col("line_no").isNull(), col("fetched")).otherwise(matches_schema)
    return lines.select(
        *ENTRY_KEY, "line_no", "obs_date", "ticker", "pred", is_valid.alias("valid")
    )


def build_load_report(lines: DataFrame) -> DataFrame:
    """Report whether each file can be `loaded`, with its bad line count and first bad line number."""
    bad_line_no = when(~col("valid"), col("line_no"))
    return lines.groupBy(*ENTRY_KEY).agg(
        bool_and("valid").alias("loaded"),
        count(bad_line_no).alias("n_bad_lines"),
        F.min(bad_line_no).alias("first_bad_line"),
    )


def read_folder_predictions(objects: DataFrame, entries: DataFrame) -> DataFrame:
    """Read the rows with a valid date from each entry's holdout file, resolving columns by header name.

    If a user's folder has several files, the one whose name sorts last is used. It is selected by name
    alone, so the content of the other files is never shuffled.
    """
    files = named(objects, "evaluation/<user_id>/<file>").withColumnRenamed(
        "bucket", "challenge"
    )
    selected_files = (
        files.groupBy(*ENTRY_KEY)
        .agg(F.max("file").alias("file"))
        .join(entries, list(ENTRY_KEY), "semi")
    )
    contents = files.join(
        materialize(selected_files), [*ENTRY_KEY, "file"], "semi"
    ).select(*ENTRY_KEY, "content")
    date_text, ticker, pred_text = map(col, PREDICTION_HEADER)
    return (
        select_csv_columns(contents, PREDICTION_HEADER)
        .select(
            *ENTRY_KEY,
            parse_date(date_text).alias("obs_date"),
            ticker.alias("ticker"),
            parse_number(pred_text).alias("pred"),
        )
        .filter(all_not_null("obs_date"))
    )


def validate_prediction_files(
    predictions: DataFrame, count_challenges: Sequence[str]
) -> DataFrame:
    """Count not-null, unique key and range violations per file. A file with none is `accepted`."""
    has_key = all_not_null("obs_date", "ticker")
    is_number = all_not_null("pred") & ~isnan("pred")
    out_of_range = (
        is_number
        & ~col("pred").between(0, 1)
        & ~col("challenge").isin(list(count_challenges))
    )
    per_key = predictions.groupBy(*FILE_KEY, "obs_date", "ticker").agg(
        count("*").alias("n_rows"),
        count_if(~(has_key & is_number)).alias("n_incomplete"),
        count_if(out_of_range).alias("n_out_of_range"),
    )
    per_file = per_key.groupBy(*FILE_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_incomplete").alias("n_incomplete"),
        count_if(has_key & (col("n_rows") > 1)).alias("n_repeated_keys"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
    )
    return per_file.withColumn(
        "accepted", greatest("n_incomplete", "n_repeated_keys", "n_out_of_range") == 0
    )
