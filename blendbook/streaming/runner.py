"""Helpers for running checkpointed streaming queries with exactly-once writes across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blendbook.session import create_literal_df, scratch_scope
from blendbook.sources.schemas import Table
from blendbook.sources.warehouse import MicroBatch, Warehouse

COMPACT_EVERY = 50


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to `handler`, triggered every `interval` or else `availableNow`.

    Spark replays an interrupted batch from the checkpoint. The handler must pass the batch to each of its
    writes, so that those already committed are skipped.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(rows, MicroBatch(name, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.location("streams", name))
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def read_table_or_empty(
    warehouse: Warehouse, name: str, template: DataFrame
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame with the schema of `template` if it doesn't exist yet."""
    return (
        warehouse.table(name)
        if warehouse.exists(name)
        else create_literal_df(warehouse.spark, [], template.schema)
    )


def upsert_and_compact(
    warehouse: Warehouse,
    table: Table | str,
    rows: DataFrame,
    key: Sequence[str],
    batch: MicroBatch,
) -> None:
    """Upsert into a table that only this stream writes, and compact its small writes every `COMPACT_EVERY` batches."""
    warehouse.upsert(table, rows, key, batch)
    if (batch.number + 1) % COMPACT_EVERY == 0:
        warehouse.compact(table)


def upsert_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    key: Sequence[str],
    interval: str | None,
) -> DataFrame:
    """Keep the table `name` in sync with a streaming aggregate by upserting the updated groups."""

    def upsert_batch(rows: DataFrame, batch: MicroBatch) -> None:
        upsert_and_compact(warehouse, name, rows, key, batch)

    await_all(start(warehouse, name, stream, upsert_batch, interval))
    return read_table_or_empty(warehouse, name, stream)


def append_stream(
    warehouse: Warehouse, name: str, stream: DataFrame, interval: str | None
) -> DataFrame:
    """Append each row of a stream to the table `name` exactly once."""
    await_all(
        start(
            warehouse,
            name,
            stream,
            lambda rows, batch: warehouse.append(name, rows, batch),
            interval,
        )
    )
    return read_table_or_empty(warehouse, name, stream)
