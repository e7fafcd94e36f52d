"""Test round eligibility, participation and storage of round data."""

from pathlib import Path

from blendbook.plans import rounds, scores
from blendbook.sources.documents import read_user_lists
from blendbook.streaming.competition import request_queue_drain
from tests.support import (
    account,
    add_active_users,
    day,
    live_prediction,
    marker,
    storage_object_row,
    collect_sorted_tuples,
)

OPEN_ROUND = day("2024-06-28")
LAST_ROUND = day("2024-06-21")


def test_active_users_require_model_and_marker_and_are_pending_until_predictions_exist(
    spark, data, run, warehouse
):
    add_active_users(data, ["ann", "bob"])
    data.add(
        user_registry=map(account, ["idle", "nested"]),
        storage_objects=[
            storage_object_row("artifacts/idle/"),
            storage_object_row("stocks/active.bak", "", "bucket-idle"),
            storage_object_row("artifacts/nested/steps/1.bin"),
            marker("nested"),
            storage_object_row("artifacts/stranger/model.pkl"),
            storage_object_row("inference/2024-06-28/predictions/ann/predictions.csv"),
            storage_object_row("inference/2024-06-21/predictions/bob/predictions.csv"),
        ],
    )
    assert collect_sorted_tuples(run(rounds.eligible_users), "user_id", "run_id") == [
        ("ann", "ann-20240630180000"),
        ("bob", "bob-20240630180000"),
        ("idle", None),
    ]
    assert collect_sorted_tuples(
        read_user_lists(spark, warehouse.published("active_users"))
    ) == [("stocks", "ann"), ("stocks", "bob")]
    assert (
        run(rounds.eligible_users, everyone_active=True).filter("active").count() == 3
    )
    assert collect_sorted_tuples(run(rounds.pending_inference_jobs)) == [
        ("stocks", "bob", 2)
    ]
    assert collect_sorted_tuples(
        run(rounds.join_round_reminder).filter("challenge = 'stocks'"), "username"
    ) == [("Idle",)]


def test_rerun_overwrites_round_partition_even_with_empty_result(data, run, warehouse):
    data.add(
        user_registry=map(account, ["ann", "bob"]),
        predictions=[
            live_prediction(user, "A", 0.5, date)
            for user in ("ann", "bob")
            for date in (OPEN_ROUND, LAST_ROUND)
        ],
    )
    assert collect_sorted_tuples(run(rounds.round_rerun_overwrite)) == [
        ("stocks", LAST_ROUND, 2, 2)
    ]
    data.add(storage_objects=[marker("ann")])
    for _ in range(2):
        assert collect_sorted_tuples(run(rounds.round_rerun_overwrite)) == [
            ("stocks", LAST_ROUND, 2, 2),
            ("stocks", OPEN_ROUND, 1, 1),
        ]
    assert len(list(Path(warehouse.output_dir).rglob(f"round_date={LAST_ROUND}"))) == 1


def test_rerun_stores_newly_arrived_round(data, run):
    for date in (LAST_ROUND, day("2024-07-05")):
        data.add(predictions=[live_prediction("ann", "A", 0.5, date)])
        stored_rounds = collect_sorted_tuples(
            run(rounds.round_rerun_overwrite), "round_date", "n_rows"
        )
    assert stored_rounds == [(LAST_ROUND, 1), (day("2024-07-05"), 1)]


def test_only_enabled_bots_with_non_deleted_accounts_submit(
    spark, data, run, warehouse
):
    lines = [
        "bot,email,challenge,active",
        "one,a@example.org,stocks,True",
        "one,a@example.org,trial,true",
    ]
    lines += [
        "two,gone@example.org,stocks,True",
        ",a@example.org,stocks,True",
        "one,a@example.org,stocks,True",
    ]
    data.add(
        user_registry=[
            account("a"),
            account("b", user_email="a@example.org"),
            account("gone", deleted_on=0),
        ],
        storage_objects=[
            storage_object_row("config/bots.csv", "\r\n".join(lines), "platform")
        ],
    )
    assert collect_sorted_tuples(
        run(rounds.bot_submission_requests), "bot", "challenge", "user_id"
    ) == [("one", "stocks", "a")]
    request_df = spark.read.json(
        warehouse.published("user_requests", "bots", "20240629120000")
    )
    assert collect_sorted_tuples(
        request_df, "dag_id", "run_id", "user_id", "dag_retries"
    ) == [("stocks_user_job", "a-20240629120000", "a", 0)]
    run(rounds.bot_submission_requests)
    assert collect_sorted_tuples(
        run(request_queue_drain), "run_id", "n_requests", "status"
    ) == [("a-20240629120000", 1, "triggered")]
    assert collect_sorted_tuples(run(rounds.round_marker_changes)) == [
        ("stocks", "a", "bucket-a", "set")
    ]


def test_streaks_count_consecutive_rounds_regardless_of_date_gaps(data, run):
    dates = [
        day(text)
        for text in (
            "2024-01-05",
            "2024-03-01",
            "2024-03-08",
            "2024-03-15",
            "2024-06-28",
        )
    ]
    rounds_by_user = {"ann": [0, 1, 2, 4, 4], "bob": [3]}
    data.add(
        predictions=[
            live_prediction(user, None, None, dates[n])
            for user in rounds_by_user
            for n in rounds_by_user[user]
        ]
    )
    assert collect_sorted_tuples(
        run(scores.participation_streaks),
        "user_id",
        "n_rounds",
        "longest_streak",
        "current_streak",
    ) == [
        ("ann", 4, 3, 1),
        ("bob", 1, 1, 0),
    ]
