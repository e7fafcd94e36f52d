"""Validated appends: valid rows go to the target table and invalid rows to its quarantine table.

The target table is always written last, so if a job fails before then, a rerun reprocesses the same rows. If another
job writes to the table concurrently, the rows are revalidated, so overlapping runs do not create duplicates.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blendbook.operators.charges import BOOKED, to_ledger_rows
from blendbook.operators.guards import (
    ACCEPTED,
    INCOMPLETE,
    KEY_CLASH,
    validate_candidates,
)
from blendbook.operators.joins import lookup_join
from blendbook.operators.requests import to_object_listing
from blendbook.session import run_concurrently, materialize
from blendbook.sources.documents import write_requests
from blendbook.sources.schemas import LEDGER, OBJECTS, Table
from blendbook.sources.warehouse import Warehouse


def exclude_existing_rows(
    warehouse: Warehouse, table: Table | str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter out rows whose key already exists in the table."""
    return (
        lookup_join(df, warehouse.table(table), key_cols, "anti")
        if warehouse.exists(table)
        else df
    )


def append_new(
    warehouse: Warehouse,
    table: Table | str,
    df: DataFrame,
    key_cols: Sequence[str] = (),
) -> None:
    """Append rows that are not already in the table, matching on `key_cols` (all columns by default)."""
    key_cols = key_cols or df.columns
    warehouse.atomically(
        table,
        lambda: warehouse.append(
            table, exclude_existing_rows(warehouse, table, df, key_cols)
        ),
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("verdict") == ACCEPTED).drop("verdict")


def admit(
    warehouse: Warehouse,
    table: Table,
    candidates: DataFrame,
    stamp: str | None = None,
    **metadata,
) -> DataFrame:
    """Append candidates that satisfy the table's constraints, and return all candidates with a `verdict` column.

    Invalid rows are appended to `<table>_quarantine` unless already there. `stamp` names a job timestamp column,
    which is ignored when comparing rows.
    """
    compare_cols = [column for column in table.columns if column != stamp]

    def validate_and_append() -> DataFrame:
        validated = validate_candidates(
            candidates, warehouse.table(table), table, compare_cols
        )
        rejected = validated.filter(col("verdict").isin(INCOMPLETE, KEY_CLASH))
        append_new(
            warehouse,
            f"{table.name}_quarantine",
            rejected.select(*table.columns, "verdict"),
            compare_cols,
        )
        warehouse.append(table, accepted(validated), **metadata)
        return validated

    return warehouse.atomically(table, validate_and_append)


def book_ledger_entries(
    warehouse: Warehouse,
    name: str,
    classify_entries: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    workflow_type: str,
) -> DataFrame:
    """Call `classify_entries` with the current ledger, append the entries marked 'booked', and return all entries.

    Rejected entries go to `<name>_quarantine`. The ledger key does not identify a row's source entry, so
    `<name>_booked` stores the `key_cols` of booked entries. This lets a rerun distinguish entries it has already
    booked from those that conflict with a different entry.
    """
    is_booked = col("status") == BOOKED

    def classify_and_append() -> DataFrame:
        entries = materialize(classify_entries(warehouse.table(LEDGER)))
        rejected = exclude_existing_rows(
            warehouse, f"{name}_booked", entries.filter(~is_booked), key_cols
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_new(warehouse, f"{name}_quarantine", rejected, key_cols),
            lambda: append_new(
                warehouse, f"{name}_booked", entries.filter(is_booked).select(*key_cols)
            ),
        )
        warehouse.append(
            LEDGER, to_ledger_rows(entries.filter(is_booked), workflow_type)
        )
        return entries

    return warehouse.atomically(LEDGER, classify_and_append)


def enqueue(
    warehouse: Warehouse, source: str, requests: DataFrame, now: datetime
) -> None:
    """Publish run requests as JSON files, and add each once to the queue consumed by `request_queue_drain`.

    Each request has a dag_id, a run_id and the run's `configuration` as JSON.
    """
    with warehouse.publish("user_requests", source, f"{now:%Y%m%d%H%M%S}") as folder:
        write_requests(requests, folder)
    append_new(warehouse, OBJECTS, to_object_listing(requests, now), OBJECTS.key)
