"""Readers and writers for the CSV files exchanged between the platform and user models."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from blendbook.session import run_concurrently
from blendbook.sources.files import FileSystemClient

# A table is stored as a single "<table>.csv.gz" file or as "<table>___<number>.csv.gz" shards.
SHARD_SEPARATOR = "___"
SHARD_SUFFIX = ".csv.gz"
# Gzip is not splittable, so the shard size determines the size of a read task.
ROWS_PER_FILE = 250_000

PREDICTION_HEADER = ("OBS_DATE", "Ticker", "pred")
PREDICTION_SCHEMA = "obs_date date, ticker string, pred double"

# These options round-trip strings losslessly, preserving whitespace, quotes and empty strings vs. nulls.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0",
    "mode": "FAILFAST",
}


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    sharded: bool = True,
) -> dict[str, int]:
    """Write tables to a new folder as gzipped CSV with headers, and return each table's size in bytes.

    If `sharded` is false, each table is written to one file by a single task. Use this only for small samples.
    """
    fs_client = FileSystemClient(spark)

    def export_table(name: str, df: DataFrame) -> int:
        staging_folder = f"{folder}/_{name}"
        writer = (
            df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
            if sharded
            else df.repartition(1).write
        )
        writer.options(**WRITE_OPTIONS).csv(staging_folder, compression="gzip")
        part_files = [
            part_file
            for part_file in fs_client.names(staging_folder)
            if part_file.endswith(SHARD_SUFFIX)
        ]

        def rename_shard(index: int, part_file: str) -> int:
            stem = f"{name}{SHARD_SEPARATOR}{index:012d}" if sharded else name
            fs_client.rename(
                f"{staging_folder}/{part_file}", f"{folder}/{stem}{SHARD_SUFFIX}"
            )
            return fs_client.size(f"{folder}/{stem}{SHARD_SUFFIX}")

        return sum(
            run_concurrently(
                spark,
                *(partial(rename_shard, *shard) for shard in enumerate(part_files)),
            )
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(export_table, *table) for table in tables.items())
            ),
        )
    )


def load_tables(
    spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Load the tables in `schemas` that have files in `folder`, or in its "data" subfolder if that exists."""
    fs_client = FileSystemClient(spark)
    if fs_client.exists(f"{folder}/data"):
        folder = f"{folder}/data"
    available_tables = {
        name.removesuffix(SHARD_SUFFIX).partition(SHARD_SEPARATOR)[0]
        for name in fs_client.names(folder)
        if name.endswith(SHARD_SUFFIX)
    }
    return {
        name: spark.read.options(**READ_OPTIONS).csv(
            folder,
            schema,
            pathGlobFilter=f"{{{name},{name}{SHARD_SEPARATOR}*}}{SHARD_SUFFIX}",
        )
        for name, schema in schemas.items()
        if name in available_tables
    }


def write_predictions(
    predictions: DataFrame, folder: str, by: Sequence[str] = ()
) -> None:
    """Write CSV files headed OBS_DATE,Ticker,pred, in subfolders for the `by` columns."""
    columns = (col(name.lower()).alias(name) for name in PREDICTION_HEADER)
    writer = (
        predictions.select(*by, *columns)
        .write.partitionBy(*by)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
    )
    writer.options(**WRITE_OPTIONS).csv(folder)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read prediction files with the prediction schema, failing on malformed records."""
    return spark.read.options(**READ_OPTIONS).csv(folder, PREDICTION_SCHEMA)


def read_raw_csv_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as one untyped file, with `header`, `fields` and an increasing `line_no` per line.

    The header also gets its own row, with null `fields` and `line_no`. Fails if the files' headers differ.
    """
    raw_df = spark.read.options(**READ_OPTIONS).csv(folder, enforceSchema=False)
    lines = raw_df.select(
        array("*").alias("fields"), (monotonically_increasing_id() + 2).alias("line_no")
    )
    with_header = lines.unionByName(spark.range(1).drop("id"), allowMissingColumns=True)
    return with_header.withColumn("header", lit(raw_df.columns))
