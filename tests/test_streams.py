"""Test that streams reach the same final state regardless of micro-batch boundaries and restarts."""

import base64
import json
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from blendbook.plans import billing as batch_billing
from blendbook.sources.schemas import INPUT_TABLES, LEDGER
from blendbook.streaming import billing, billing_sql, competition, competition_sql
from tests.support import (
    assert_same_rows,
    ledger_row,
    machine_usage_row,
    price_row,
    rows,
    sample_dir,
    run_duckdb_sql,
    storage_object_row,
    task,
    collect_sorted_tuples,
)

# (streaming job, reference SQL for its final state, source table, last table written)
STREAMS = [
    (billing.stream_ledger, billing_sql.STREAM_LEDGER, "cloud_usage", LEDGER.name),
    (
        billing.stream_balances,
        billing_sql.STREAM_BALANCES,
        "user_transactions",
        billing.LIVE_BALANCES,
    ),
    (
        billing.stream_sandbox_daily,
        billing_sql.STREAM_SANDBOX_DAILY,
        "warehouse_jobs",
        billing.SANDBOX_DAYS,
    ),
    (
        billing.stream_resource_uptime,
        billing_sql.STREAM_RESOURCE_UPTIME,
        "task_instances",
        billing.RESOURCE_LIFETIMES,
    ),
    (
        competition.request_queue_drain,
        competition_sql.REQUEST_QUEUE_DRAIN,
        "storage_objects",
        "request_statuses",
    ),
    (
        competition.notification_stream,
        competition_sql.NOTIFICATION_STREAM,
        "storage_objects",
        "notifications",
    ),
    (
        competition.stream_round_arrivals,
        competition_sql.STREAM_ROUND_ARRIVALS,
        "storage_objects",
        "round_progress",
    ),
    (
        competition.stream_live_scores,
        competition_sql.STREAM_LIVE_SCORES,
        "targets",
        "live_scores",
    ),
]


def request(
    run_id: str,
    content: str | None,
    bucket: str = "stocks",
    dag_id: str = "stocks_user_job",
) -> dict:
    return storage_object_row(f"user_requests/{dag_id}/{run_id}", content, bucket)


@pytest.mark.parametrize(
    ("job", "sql", "followed", "written"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_final_state_matches_sql_after_out_of_order_batches_and_restart(
    data, run, stop_before_commit, monkeypatch, job, sql, followed, written
):
    monkeypatch.setattr("blendbook.streaming.runner.COMPACT_EVERY", 2)
    tables = {
        name: pq.read_table(Path(sample_dir("sf0.001"), f"{name}.parquet")).to_pylist()
        for name in INPUT_TABLES
    }
    first_batch, second_batch, third_batch = np.array_split(
        np.random.default_rng(0).permutation(tables.pop(followed)), 3
    )
    data.add(**tables, **{followed: first_batch})
    run(job)
    data.add(**{followed: second_batch})
    with stop_before_commit(written):
        run(job)
    data.add(**{followed: third_batch})
    assert_same_rows(rows(run(job)), run_duckdb_sql(sql, sample_dir("sf0.001")))


def test_ledger_has_one_row_per_run_rounded_after_aggregation(
    data, run, warehouse, stop_before_commit
):
    data.add(
        dim_cloud_resource=[price_row(1, 0.004)],
        user_transactions=[ledger_row("known", "7")],
        cloud_usage=[
            machine_usage_row("run", 1),
            machine_usage_row("known", 1),
            machine_usage_row("run", 1, zone="south"),
        ],
    )
    with stop_before_commit(LEDGER.name):
        run(billing.stream_ledger)
    for expected in ("0.01", "0.02"):
        data.add(cloud_usage=[machine_usage_row("run", 1, "2020-01-01")])
        run(billing.stream_ledger)
        assert collect_sorted_tuples(
            warehouse.table(LEDGER), "workflow_id", "amount"
        ) == [("known", 7), ("run", Decimal(expected))]
    assert collect_sorted_tuples(warehouse.table(billing.UNPRICED_USAGE), "zone") == [
        ("south",)
    ]


def test_balances_include_ledger_rows_written_by_batch_jobs(data, run):
    data.add(
        dim_cloud_resource=[price_row(1, 2.0)],
        user_transactions=[ledger_row("paid", "5", "top-up")],
    )
    assert collect_sorted_tuples(run(billing.stream_balances)) == [
        ("ann", 5, 0, 1, "paid")
    ]
    data.add(cloud_usage=[machine_usage_row("run", 1)])
    run(batch_billing.ledger_update)
    assert collect_sorted_tuples(run(billing.stream_balances)) == [
        ("ann", 3, 0, 2, "run")
    ]


def test_valid_runs_are_triggered_once_and_failures_are_recorded(data, run, warehouse):
    valid_config = json.dumps({"user_id": "ann", "zone": "north"})
    data.add(
        task_instances=[task("old", "t")],
        storage_objects=[
            request("new", valid_config),
            request("old", valid_config),
            request("mended", '{"user_id": 7}'),
            request("lost", valid_config, dag_id="stocks_legacy_job"),
        ],
    )
    assert run(competition.request_queue_drain, active=False).isEmpty()
    run(competition.request_queue_drain)

    data.add(
        task_instances=[task("new", "t")],
        storage_objects=[
            request(run_id, valid_config, "trial") for run_id in ("new", "mended")
        ],
    )
    assert collect_sorted_tuples(
        run(competition.request_queue_drain),
        "run_id",
        "n_requests",
        "n_valid",
        "status",
    ) == [
        ("lost", 1, 1, "unknown_dag"),
        ("mended", 2, 1, "triggered"),
        ("new", 2, 2, "triggered"),
        ("old", 1, 1, "already_run"),
    ]
    assert collect_sorted_tuples(
        warehouse.table(competition.TRIGGERED_RUNS), "run_id", "configuration"
    ) == [("mended", valid_config), ("new", valid_config)]
    assert collect_sorted_tuples(
        warehouse.table(competition.FAILED_REQUESTS), "run_id", "reason"
    ) == [
        ("lost", "unknown_dag"),
        ("mended", "malformed"),
        ("old", "already_run"),
    ]


def test_malformed_messages_are_recorded_without_notification(data, run):
    # All payloads, including the malformed ones, are synthetic test data.
    payloads = {
        "fine": "{'event': 'Zoë', 'email': 'zoe@example.org', 'user': 'None'}".encode(),
        "no address": b"{'user': 'ann', 'email': 7}",
        "apostrophe": b"{'email': 'o'hara@example.org'}",
        "not utf-8": b"{'email': '\xff'}",
        "a list": b"[]",
    }
    data.add(
        storage_objects=[
            storage_object_row(
                f"messages/new_user/{name}",
                base64.b64encode(payload).decode(),
                "platform",
            )
            for name, payload in payloads.items()
        ]
    )
    assert collect_sorted_tuples(
        run(competition.notification_stream).drop("topic")
    ) == [
        ("a list", False, None, None, None, False),
        ("apostrophe", False, None, None, None, False),
        ("fine", True, "Zoë", "zoe@example.org", "None", True),
        ("no address", True, None, None, "ann", False),
        ("not utf-8", False, None, None, None, False),
    ]
