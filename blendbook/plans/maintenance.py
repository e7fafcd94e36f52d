"""Maintenance jobs: compact frequently written tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from blendbook.functions.times import month_start
from blendbook.operators.joins import union_all
from blendbook.session import run_concurrently
from blendbook.sources.schemas import LEDGER, OBJECTS, PREDICTIONS, SANDBOX_USAGE, USAGE
from blendbook.sources.warehouse import Warehouse

# The date or timestamp column that determines each table's monthly partitions.
PARTITION_TIME_COLUMNS = {
    LEDGER.name: "transaction_timestamp",
    USAGE.name: "registry_timestamp",
    SANDBOX_USAGE.name: "start_timestamp",
    PREDICTIONS.name: "obs_date",
    OBJECTS.name: "updated",
}


def table_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = tuple(PARTITION_TIME_COLUMNS),
) -> DataFrame:
    """Compact each table's small writes into one, partitioned by month, and return row counts per month.

    Compacted tables are read as plain scans, and queries for recent rows skip older files. The data is
    unchanged, and batch and streaming jobs can run concurrently.
    """
    if unknown := set(tables) - set(PARTITION_TIME_COLUMNS):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}; choose from {list(PARTITION_TIME_COLUMNS)}."
        )
    warehouse = Warehouse(spark, data_dir, output_dir)

    def compact_table(name: str) -> DataFrame:
        month = month_start(PARTITION_TIME_COLUMNS[name])
        warehouse.compact(name, {"month": month})
        return warehouse.table(name).select(
            lit(name).alias("table_name"), month.alias("month_start")
        )

    compacted_rows = union_all(
        run_concurrently(spark, *(partial(compact_table, name) for name in tables))
    )
    return compacted_rows.groupBy("table_name", "month_start").agg(
        count("*").alias("n_rows")
    )
