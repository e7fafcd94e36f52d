from decimal import Decimal

import pytest

from blendbook.plans import prizes
from blendbook.session import create_literal_df
from blendbook.sources.schemas import LEDGER, POOLS, SHARES
from tests.support import (
    account,
    at,
    ledger_row,
    day,
    live_prediction,
    rows,
    share,
    target_row,
    collect_sorted_tuples,
)

ROUND = day("2024-06-21")


@pytest.fixture
def finished_round(data):
    """Add a round to both challenges in which Ann predicts three targets correctly and Bob the fourth."""
    data.add(user_registry=[account("ann")])
    for challenge in ("stocks", "trial"):
        data.add(
            targets=[
                target_row(ticker, int(ticker != "D"), ROUND, challenge)
                for ticker in "ABCD"
            ],
            predictions=[
                live_prediction(user, ticker, pred, ROUND, challenge=challenge)
                for user, pred in (("ann", 1.0), ("bob", 0.0))
                for ticker in "ABCD"
            ],
        )


def test_round_is_paid_exactly_once_after_interrupted_runs(
    finished_round, run, warehouse, stop_before_commit
):
    for table in (LEDGER.name, prizes.LEADERBOARD_TABLE):
        with stop_before_commit(table):
            run(prizes.prize_round, pool=Decimal(10))
    settlement_df = run(prizes.prize_round, pool=Decimal(10), now=at("2024-07-02"))
    assert collect_sorted_tuples(settlement_df, "user_id", "username", "prize") == [
        ("ann", "Ann", Decimal("7.5")),
        ("bob", None, Decimal("2.5")),
    ]
    assert collect_sorted_tuples(warehouse.table(POOLS)) == [(ROUND, "stocks", 10)]
    assert warehouse.table(SHARES).count() == 2
    assert collect_sorted_tuples(
        warehouse.table(LEDGER),
        "user_id",
        "workflow_id",
        "transaction_side",
        "transaction_type",
        "amount",
    ) == [
        ("ann", "prize-2024-06-21", True, "prize", Decimal("7.5")),
        ("bob", "prize-2024-06-21", True, "prize", Decimal("2.5")),
    ]
    assert warehouse.table("prizes_quarantine").isEmpty()
    assert collect_sorted_tuples(
        warehouse.table(prizes.LEADERBOARD_TABLE), "username", "ref_date", "prize"
    ) == [("Ann", ROUND, Decimal("7.5"))]


def test_rerun_with_late_arriving_data_returns_recorded_settlement(
    finished_round, data, run, warehouse
):
    settlement = collect_sorted_tuples(run(prizes.prize_round))
    published_path = warehouse.published("stocks", "prizes", ROUND)
    data.add(
        predictions=[
            live_prediction("late", ticker, float(ticker != "D"), ROUND)
            for ticker in "ABCD"
        ]
    )
    assert (
        collect_sorted_tuples(run(prizes.prize_round, pool=Decimal(99))) == settlement
    )
    assert warehouse.published("stocks", "prizes", ROUND) == published_path
    assert collect_sorted_tuples(warehouse.table(LEDGER), "user_id", "amount") == [
        ("ann", Decimal("37.5")),
        ("bob", Decimal("12.5")),
    ]


def test_second_prize_on_same_date_is_quarantined_and_reported_in_audit(
    finished_round, run, warehouse
):
    run(prizes.prize_round)
    run(prizes.prize_round, challenge="trial")
    assert (
        collect_sorted_tuples(warehouse.table("prizes_quarantine"), "status")
        == [("key_clash",)] * 2
    )
    assert collect_sorted_tuples(run(prizes.prize_pool_audit)) == [
        (ROUND, 100, 100, 50, 2, 0)
    ]


def test_unpaid_rounds_are_paid_from_their_own_pool(spark, data, run, warehouse):
    data.add(
        user_transactions=[
            ledger_row("prize-2024-06-07", "1", "prize", user_id="someone")
        ],
        prize_assignment=[
            share("ann", "1", "2024-06-07"),
            share("ann", "0.0001"),
            share("ann", "0.5", problem_id="trial"),
        ],
    )
    data.add(prize_assignment=[share("bob", "0.5", problem_id="trial")])
    warehouse.append(
        POOLS,
        create_literal_df(spark, [(day("2024-06-14"), "trial", Decimal(8))], POOLS.ddl),
    )
    assert collect_sorted_tuples(
        run(prizes.prize_payout), "user_id", "problem_id", "amount", "status"
    ) == [
        ("ann", "stocks", Decimal("0.01"), "booked"),
        ("ann", "trial", 4, "key_clash"),
        ("bob", "trial", 4, "booked"),
    ]
    assert run(prizes.prize_payout).isEmpty()
    assert warehouse.table(LEDGER).count() == 3
    assert collect_sorted_tuples(warehouse.table("prizes_quarantine"), "user_id") == [
        ("ann",)
    ]


def test_leaderboard_shows_latest_round_sorted_by_prize_descending(data, run):
    data.add(
        user_registry=[account("ann"), account("bob")],
        prize_assignment=[share("ann", "0.1"), share("ann", "0.2", problem_id="trial")],
        user_transactions=[
            ledger_row("prize-2024-06-07", "50", "prize"),
            ledger_row("prize-2024-06-14", "5", "prize"),
            ledger_row("prize-2024-06-14", "9", "prize", user_id="bob"),
            ledger_row("topup-2024-06-30 10:00:00", "1", "top-up"),
        ],
    )
    leaderboard = rows(run(prizes.leaderboard_refresh))
    assert [(row["username"], row["prize"]) for row in leaderboard] == [
        ("Bob", 9),
        ("Ann", 5),
        ("Ann", 5),
    ]
    assert {row["challenge"] for row in leaderboard} == {None, "stocks", "trial"}


def test_ties_share_rank_and_previous_rank_skips_missed_rounds(data, run):
    data.add(
        prize_assignment=[
            *(
                share(user, fraction, "2024-05-10")
                for user, fraction in (("ann", "0"), ("bob", "0.5"), ("cyd", "0.5"))
            ),
            share("bob", "1", "2024-05-17"),
            share("ann", "1", "2024-05-24"),
        ]
    )
    assert collect_sorted_tuples(
        run(prizes.leaderboard_history).filter("user_id = 'ann'"),
        "place",
        "previous_place",
        "total_prize",
    ) == [
        (1, 3, 50),
        (3, None, 0),
    ]
