"""Tests for the billing jobs. All accounts and payments are synthetic."""

import json
from decimal import Decimal

import pytest

from blendbook.plans import billing
from blendbook.sources.schemas import LEDGER
from tests.support import (
    account,
    at,
    ledger_row,
    day,
    machine_usage_row,
    price_row,
    storage_object_row,
    task,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def one_user_and_one_price(data):
    data.add(user_registry=[account("ann")], dim_cloud_resource=[price_row(1, 2.0)])


def payment(transaction_id: str, delivered_at: str = "2024-06-01", **fields) -> dict:
    payload = {
        "transaction_id": transaction_id,
        "user_id": "ann",
        "amount": 5,
        "currency": "USD",
        "t_timestamp": "2024-06-01 10:00:00",
    }
    return storage_object_row(
        f"topups/{transaction_id}",
        json.dumps(payload | fields),
        "platform",
        updated=at(delivered_at),
    )


def test_usage_costing_applies_each_pricing_rule(data, run):
    cases = {
        "machine": (1, 1800, None, 1.0),
        "refund": (1, -3600, None, -2.0),
        "monthly disk": (101, 100_800, None, 2.0),
        "hourly disk": (102, 3600, None, 2.0),
        "disk of unknown unit": (103, 3600, None, None),
        "transfer": (201, 5, 1.5, 3.0),
        "transfer without volume": (201, 5, None, None),
        "query": (301, 5, 500.0, 1.0),
        "storage": (302, 2, 100_800.0, 1.0),
        "storage without uptime": (302, 0, 1.0, None),
        "id without a rule": (250, 3600, 1.0, None),
        "id without a price": (2, 3600, None, None),
    }
    units = {
        101: "month",
        102: "hour",
        103: "week",
        201: "GB",
        250: "GB",
        301: "TB",
        302: "GB/month",
    }
    data.add(
        dim_cloud_resource=[
            price_row(resource_id, 2.0, unit=unit)
            for resource_id, unit in units.items()
        ],
        cloud_usage=[
            machine_usage_row(
                name,
                0,
                resource_id=resource_id,
                uptime_seconds=seconds,
                volume_gb=volume,
            )
            for name, (resource_id, seconds, volume, _) in cases.items()
        ],
    )
    billables = dict(
        collect_sorted_tuples(
            run(billing.usage_costing), "workflow_id", "cloud_billable"
        )
    )
    assert billables == {name: case[-1] for name, case in cases.items()}


def test_ledger_update_is_idempotent_and_books_only_usage_after_watermark(
    data, run, warehouse
):
    data.add(
        user_transactions=[
            ledger_row("old", "1", time="2024-05-10"),
            ledger_row("manual", "1", kind=None, time="2024-06-20"),
            ledger_row("topup-x", "1", kind="top-up", time="2024-06-20"),
        ],
        cloud_usage=[
            machine_usage_row("at the watermark", 1, "2024-05-10"),
            machine_usage_row("new", 0.5),
            machine_usage_row("new", 0.001),
            machine_usage_row("old", 1, "2024-06-05"),
            machine_usage_row("twice", 1, "2024-06-02"),
            machine_usage_row("twice", 1, "2024-06-03"),
            machine_usage_row("unpriced", 1, "2024-06-04", zone="south"),
        ],
    )
    rejected = [
        ("old", "key_clash"),
        ("twice", "key_clash"),
        ("twice", "key_clash"),
        ("unpriced", "incomplete"),
    ]
    assert collect_sorted_tuples(
        run(billing.ledger_update), "workflow_id", "status"
    ) == [("new", "booked"), *rejected]
    assert (
        collect_sorted_tuples(run(billing.ledger_update), "workflow_id", "status")
        == rejected
    )

    assert (
        collect_sorted_tuples(
            warehouse.table("user_transactions_quarantine"), "workflow_id", "verdict"
        )
        == rejected
    )
    assert warehouse.table(LEDGER).count() == 4
    assert collect_sorted_tuples(
        warehouse.table(LEDGER).filter("workflow_id = 'new'")
    ) == [
        (
            "ann",
            "new",
            "user-job",
            "USD",
            None,
            at("2024-06-01"),
            False,
            "cloud-cost",
            Decimal("1.01"),
        )
    ]


def test_daily_sandbox_usage_is_charged_to_every_account_with_matching_email(data, run):
    def make_query_row(job_id: str, email: str, start_time: str) -> dict:
        return {
            "job_id": job_id,
            "user_email": email,
            "resource_id": 301,
            "start_timestamp": at(start_time),
            "total_bytes": 10**12,
        }

    data.add(
        user_registry=[
            account(
                "old ann", user_email="ann@example.org", deleted_on=at("2024-01-01")
            )
        ],
        dim_cloud_resource=[price_row(301, 3.0)],
        bq_sandbox_usage=[
            make_query_row("a", "ann@example.org", "2024-06-01 08:00"),
            make_query_row("b", "ann@example.org", "2024-06-01 09:00"),
            make_query_row("c", "ANN@example.org", "2024-06-01 10:00"),
        ],
    )
    assert collect_sorted_tuples(
        run(billing.ledger_update),
        "user_id",
        "workflow_id",
        "transaction_timestamp",
        "amount",
        "status",
    ) == [
        (None, "bq_sandbox-2024-06-01", at("2024-06-01 10:00"), 3, "incomplete"),
        ("ann", "bq_sandbox-2024-06-01", at("2024-06-01 09:00"), 6, "booked"),
        ("old ann", "bq_sandbox-2024-06-01", at("2024-06-01 09:00"), 6, "booked"),
    ]


def test_restart_between_booking_and_balance_refresh_does_not_double_charge(
    data, run, warehouse, stop_before_commit
):
    data.add(
        cloud_usage=[machine_usage_row("run", 1)],
        user_transactions=[ledger_row("prize-2024-05-10", "7", "prize")],
    )
    with stop_before_commit(billing.BALANCES_TABLE):
        run(billing.billing_cycle)
    assert collect_sorted_tuples(run(billing.billing_cycle)) == [("ann", 0, 0, -2, 7)]
    assert collect_sorted_tuples(warehouse.table(billing.BALANCES_TABLE)) == [
        ("ann", -2, 7)
    ]


def test_billing_cycle_skips_booking_when_over_an_hour_late(data, run):
    data.add(cloud_usage=[machine_usage_row("run", 1)])
    now = at("2024-07-01 12:00")
    assert collect_sorted_tuples(
        run(billing.billing_cycle, scheduled_at=at("2024-07-01 10:59"), now=now)
    ) == [("ann", 0, 0, 0, 0)]
    assert collect_sorted_tuples(
        run(billing.billing_cycle, scheduled_at=at("2024-07-01 11:00"), now=now)
    ) == [("ann", 1, 2, -2, 0)]


def test_topup_booking_deduplicates_payments(data, run, warehouse):
    data.add(
        user_transactions=[ledger_row("topup-2024-05-01 09:00:00", "1", "top-up")],
        storage_objects=[
            payment("second", "2024-06-03", t_timestamp="2024-06-01 10:00:00.000"),
            payment("the first", "2024-06-02", amount=1.005),
            payment("fraction", t_timestamp="2024-06-01 10:00:00.250"),
            payment("known", t_timestamp="2024-05-01 09:00:00"),
            payment("amount as text", amount="5"),
            payment("no such day", t_timestamp="2024-02-30 10:00:00"),
            storage_object_row("topups/not fetched", None, "platform"),
        ],
    )
    assert collect_sorted_tuples(
        run(billing.topup_booking), "object_name", "workflow_id", "amount", "status"
    ) == [
        ("topups/amount as text", None, None, "invalid"),
        ("topups/fraction", "topup-2024-06-01 10:00:00.25", 5, "booked"),
        ("topups/known", "topup-2024-05-01 09:00:00", 5, "duplicate"),
        ("topups/no such day", None, None, "invalid"),
        ("topups/not fetched", None, None, "invalid"),
        ("topups/second", "topup-2024-06-01 10:00:00", 5, "duplicate"),
        ("topups/the first", "topup-2024-06-01 10:00:00", Decimal("1.01"), "booked"),
    ]
    assert run(billing.topup_booking).filter("status = 'booked'").isEmpty()
    assert collect_sorted_tuples(run(billing.credits_wallet_refresh)) == [
        ("ann", Decimal("7.01"), 0)
    ]
    assert warehouse.table("payments_quarantine").count() == 5


def test_late_usage_merge_upserts_missing_and_incorrect_charges(
    data, run, warehouse, stop_before_commit
):
    data.add(
        cloud_usage=[
            machine_usage_row(name, 1, "2024-04-01")
            for name in ("lost", "wrong", "right", "manual")
        ],
        user_transactions=[
            ledger_row("wrong", "9"),
            ledger_row("right", "2"),
            ledger_row("orphan", "3"),
            ledger_row("manual", "4", None),
        ],
    )
    assert collect_sorted_tuples(
        run(billing.ledger_reconciliation), "workflow_id", "finding"
    ) == [
        ("lost", "lost"),
        ("manual", "lost"),
        ("orphan", "orphan"),
        ("wrong", "wrong_amount"),
    ]
    ledger_before = collect_sorted_tuples(warehouse.table(LEDGER))
    with stop_before_commit(LEDGER.name):
        run(billing.ledger_late_usage_merge)
    assert collect_sorted_tuples(warehouse.table(LEDGER)) == ledger_before

    changes = collect_sorted_tuples(
        run(billing.ledger_late_usage_merge),
        "workflow_id",
        "action",
        "old_amount",
        "amount",
    )
    assert changes == [("lost", "insert", None, 2), ("wrong", "update", 9, 2)]
    assert run(billing.ledger_late_usage_merge).isEmpty()
    amounts = collect_sorted_tuples(warehouse.table(LEDGER), "workflow_id", "amount")
    assert amounts == [
        ("lost", 2),
        ("manual", 4),
        ("orphan", 3),
        ("right", 2),
        ("wrong", 2),
    ]


def test_statements_carry_balance_forward_through_inactive_months(data, run):
    data.add(
        user_transactions=[
            ledger_row("a", "10", "top-up", "2024-03-31 23:59"),
            ledger_row("b", "4", time="2024-05-01"),
            ledger_row("refund", "1", time="2024-05-02", transaction_side=True),
            ledger_row("prize", "50", "prize", "2024-04-01"),
            ledger_row("too late", "1", time="2024-07-01"),
        ]
    )
    assert collect_sorted_tuples(run(billing.monthly_statements).drop("user_id")) == [
        (day("2024-03-01"), 1, 0, 10, 0, 10),
        (day("2024-04-01"), 0, 10, 0, 0, 10),
        (day("2024-05-01"), 2, 10, 0, 3, 7),
        (day("2024-06-01"), 0, 7, 0, 0, 7),
    ]


def test_overdraft_check_includes_transactions_at_run_start_time(data, run):
    start_times = {
        "before": "2024-05-01 23:59",
        "at the charge": "2024-05-02",
        "at the top-up": "2024-05-03",
    }
    data.add(
        task_instances=[
            task(run_id, "t", start_date=at(start_time))
            for run_id, start_time in start_times.items()
        ],
        user_transactions=[
            ledger_row("a", "1", "top-up", "2024-05-01"),
            ledger_row("b", "3", time="2024-05-02"),
            ledger_row("c", "2", "top-up", "2024-05-03"),
        ],
    )
    assert collect_sorted_tuples(
        run(billing.overdrawn_runs), "run_id", "credits", "last_topup_at"
    ) == [("at the charge", -2, at("2024-05-01"))]
