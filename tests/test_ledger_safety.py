"""Tests for ledger consistency under concurrent jobs, upserts and compaction."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from blendbook.plans import billing, maintenance
from blendbook.sources.files import FileSystemClient
from blendbook.sources.schemas import LEDGER
from blendbook.streaming import billing as streams
from tests.support import (
    account,
    ledger_row,
    machine_usage_row,
    physical_plan,
    price_row,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def paid_account(data):
    data.add(
        user_registry=[account("ann")],
        dim_cloud_resource=[price_row(1, 2.0)],
        user_transactions=[ledger_row("paid", "5", "top-up")],
        cloud_usage=[machine_usage_row("run", 1)],
    )


def list_ledger_versions(output_dir: str) -> list[str]:
    return [path.name for path in Path(output_dir, "tables", LEDGER.name).iterdir()]


def test_concurrent_updates_write_transaction_once(run, warehouse, output, monkeypatch):
    original_rename = FileSystemClient.rename
    commit_barrier = Barrier(2, timeout=120)

    def rename_after_barrier(fs: FileSystemClient, source: str, target: str) -> None:
        if f"/{LEDGER.name}/" in target:
            commit_barrier.wait()
        original_rename(fs, source, target)

    monkeypatch.setattr(FileSystemClient, "rename", rename_after_barrier)
    with ThreadPoolExecutor(2) as pool:
        statuses = sorted(
            pool.map(
                lambda _: collect_sorted_tuples(run(billing.ledger_update), "status"),
                range(2),
            )
        )
    assert statuses == [[("booked",)], [("key_clash",)]]
    assert collect_sorted_tuples(warehouse.table(LEDGER), "workflow_id") == [
        ("paid",),
        ("run",),
    ]
    assert warehouse.table("user_transactions_quarantine").isEmpty()

    run(billing.ledger_update)
    run(billing.ledger_late_usage_merge)
    assert list_ledger_versions(output) == ["v000000001"]


def test_streaming_balances_reflect_upserts_and_ignore_compaction(data, run, warehouse):
    def assert_balances(
        credits: int, n_transactions: int, last_workflow_id: str
    ) -> None:
        assert collect_sorted_tuples(run(streams.stream_balances)) == [
            ("ann", credits, 0, n_transactions, last_workflow_id)
        ]
        assert collect_sorted_tuples(run(billing.credits_wallet_refresh)) == [
            ("ann", credits, 0)
        ]

    run(streams.stream_ledger)
    assert_balances(3, 2, "run")

    # The merge corrects the amount of the latest transaction and backdates it.
    data.add(
        user_transactions=[ledger_row("wrong", "9", time="2024-06-20")],
        cloud_usage=[
            machine_usage_row("run", 1, "2024-04-01"),
            machine_usage_row("wrong", 1, "2024-04-01"),
        ],
    )
    run(billing.ledger_late_usage_merge)
    run(maintenance.table_compaction, tables=[LEDGER.name])
    assert_balances(-1, 3, "run")
    plan = physical_plan(warehouse.table(LEDGER))
    assert not any(operator in plan for operator in ("Join", "Union", "Exchange"))

    data.add(user_transactions=[ledger_row("paid again", "4", "top-up", "2024-06-30")])
    assert_balances(3, 4, "paid again")


def test_merge_deduplicates_charges_for_same_run(data, run, warehouse):
    data.add(user_transactions=[ledger_row("run", "7"), ledger_row("run", "8")])
    run(billing.ledger_late_usage_merge)
    assert collect_sorted_tuples(warehouse.table(LEDGER), "workflow_id", "amount") == [
        ("paid", 5),
        ("run", 2),
    ]


def test_incremental_update_resumes_watermark_scan_from_saved_position(
    data, run, warehouse
):
    data.add(
        user_transactions=[
            ledger_row("old", "1"),
            ledger_row("day", "1", "bq-sandbox", "2024-05-02"),
        ]
    )
    run(billing.ledger_update)
    assert warehouse.note(LEDGER, "booked_until") == "2024-05-01 00:00:00"
    data.add(
        cloud_usage=[
            machine_usage_row("late", 1, "2024-05-20"),
            machine_usage_row("new", 1, "2024-06-02"),
        ]
    )
    assert collect_sorted_tuples(
        run(billing.ledger_update), "workflow_id", "status"
    ) == [("new", "booked")]
