"""Project a corpus to the columns that operators use, and restore the caller's columns afterwards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, substring, when

WHITESPACE = "\t\n\x0b\x0c\r "


def documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, dropping null ids and replacing null text with an empty string."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Apply `documents`, keeping the original columns in a `row` struct for `unwrap_with_text` to restore."""
    return documents(
        docs, struct("*").withField("text", substring("text", 1, 0)).alias("row")
    )


def unwrap_with_text(wrapped_docs: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns from `wrap_documents` output, replacing the text. Null text stays null."""
    row = col("row").withField("text", when(col("row.text").isNotNull(), text))
    return wrapped_docs.select(row.alias("row")).select("row.*")


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from 0 to `n_folds` - 1 using the CRC32 of `doc_id`, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds
