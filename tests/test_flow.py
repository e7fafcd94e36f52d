"""Integration tests for jobs that read each other's results from a shared output directory."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from blendbook.challenges import Challenges
from blendbook.plans import (
    closeout,
    ensembles,
    operations,
    prizes,
    rounds,
    scores,
    submissions,
    uploads,
)
from blendbook.sources.schemas import LEDGER, USAGE
from blendbook.streaming import competition
from tests.support import (
    HOLDOUT_DATE,
    account,
    at,
    day,
    holdout_prediction,
    live_prediction,
    marker,
    price_row,
    storage_object_row,
    target_row,
    task,
    collect_sorted_tuples,
)

OPEN_ROUND = day("2024-06-28")


def test_new_user_flow_from_submission_to_prize(data, run, warehouse):
    layer_dates = {
        "training": day("2024-01-05"),
        "evaluation": HOLDOUT_DATE,
        "inference": OPEN_ROUND,
    }
    data.add(
        user_registry=[account("ann")],
        storage_objects=[marker("ann")],
        feature_panel=[
            {
                "layer": layer,
                "obs_date": date,
                "ticker": f"T{n}",
                "ret_open_1w": n - 4.5,
                "target_variable": int(n > 4),
            }
            for layer, date in layer_dates.items()
            for n in range(10)
        ],
        targets=[
            target_row(f"T{n}", int(n > 4), date)
            for date in layer_dates.values()
            for n in range(10)
        ],
        predictions=[
            live_prediction("gatecrasher", f"T{n}", float(n > 4), OPEN_ROUND)
            for n in range(10)
        ],
    )
    assert run(rounds.eligible_users).isEmpty()
    with pytest.raises(LookupError, match="no saved model"):
        run(submissions.inference_job, user_id="ann")

    run(submissions.submission_job, user_id="ann")
    assert collect_sorted_tuples(run(rounds.eligible_users), "user_id", "active") == [
        ("ann", True)
    ]
    assert collect_sorted_tuples(run(rounds.pending_inference_jobs), "user_id") == [
        ("ann",)
    ]
    user_predictions = collect_sorted_tuples(
        run(submissions.inference_job, user_id="ann"), "ticker", "pred"
    )
    assert run(rounds.pending_inference_jobs).isEmpty()
    assert collect_sorted_tuples(
        run(competition.stream_round_arrivals), "round_date", "n_on_time"
    ) == [(OPEN_ROUND, 1)]

    assert (
        collect_sorted_tuples(run(rounds.inference_round), "ticker", "pred")
        == user_predictions
    )
    assert (
        collect_sorted_tuples(run(ensembles.metamodel_score), "ticker", "pred")
        == user_predictions
    )
    assert collect_sorted_tuples(
        run(ensembles.metamodel_weights_load), "ref_date", "user_id", "weight"
    ) == [(OPEN_ROUND, "ann", 1)]
    run(prizes.prize_round, round_date=OPEN_ROUND, active_only=True)
    assert collect_sorted_tuples(warehouse.table(LEDGER), "user_id", "amount") == [
        ("ann", 50)
    ]


def test_loaded_uploads_replace_holdout_predictions_in_key_validation_and_fit(
    data, run
):
    data.add(
        targets=[target_row("A", 1)],
        predictions=[
            holdout_prediction("ann", "A", 0.1),
            *[holdout_prediction("twice", "A", 1.0)] * 2,
        ],
        storage_objects=[
            storage_object_row(
                "evaluation/ann/predictions.csv", "OBS_DATE,Ticker,pred\n2024-03-08,A,1"
            )
        ],
    )
    run(uploads.typed_prediction_load)
    run(uploads.prediction_key_guard)
    assert collect_sorted_tuples(
        run(ensembles.metamodel_fit, guarded=True), "user_id", "fit_loss"
    ) == [("ann", 0)]


def test_new_challenge_requires_only_configuration(data, run):
    Path(data.path, "challenges.toml").write_text(
        '[weather]\nkind = "binary"\nmetric = "auc"\npool = 12.50\n'
    )
    data.add(
        storage_objects=[
            storage_object_row(
                "user_requests/weather_user_job/run", '{"user_id": "ann"}', "weather"
            ),
            storage_object_row(
                "evaluation/ann/predictions.csv",
                "header\n2024-03-08,A,0.6\n2024-03-08,B,0.5",
                "weather",
            ),
        ],
        targets=[
            target_row(ticker, int(ticker == "A"), challenge="weather")
            for ticker in "AB"
        ],
        predictions=[
            holdout_prediction("ann", "A", 1.0, challenge="weather"),
            live_prediction("ann", "A", 1.0, HOLDOUT_DATE, challenge="weather"),
        ],
    )
    assert collect_sorted_tuples(run(competition.request_queue_drain), "status") == [
        ("triggered",)
    ]
    assert collect_sorted_tuples(
        run(uploads.submission_evaluation), "metric", "score"
    ) == [("auc", 1)]
    assert collect_sorted_tuples(run(scores.eval_log_loss)) == [
        ("weather", "ann", 1, 0)
    ]
    prizes_df = run(prizes.prize_round, challenge="weather", round_date=HOLDOUT_DATE)
    assert collect_sorted_tuples(prizes_df, "prize") == [(Decimal("12.5"),)]
    with pytest.raises(ValueError, match="Unknown challenge"):
        run(prizes.prize_round, challenge="stocks")


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a = 1",
        '[a]\nkind = "binary"',
        '[a]\nkind = "count"\nmetric = "auc"',
        '[a]\nkind = "binary"\nmetric = "auc"\npool = -1',
        '[a]\nkind = "binary"\nmetric = "auc"\npool = 0.001',
        '[a]\nkind = "binary"\nmetric = "auc"\nprize = 5',
        '["a/b"]\nkind = "binary"\nmetric = "auc"',
    ],
)
def test_invalid_challenge_config_raises(text):
    with pytest.raises(ValueError):
        Challenges.parse(text)


def test_in_progress_run_is_fully_closed_out_by_later_call(data, run, warehouse):
    def make_sync_task(run_id: str, state: str, size_gib: int) -> dict:
        return task(
            run_id, "sync-code", state, transfer_log=f"Moved 1 objects/{size_gib} GiB."
        )

    quota_exceeded_task = task(
        "done", "create-vault-vm", "failed", xcom={"quota_exceeded_zone": "north"}
    )
    data.add(
        user_registry=[account("ann")],
        dim_cloud_resource=[price_row(201, 1.0, "all"), price_row(1, 0.0, "no zone")],
        task_instances=[
            make_sync_task("done", "success", 2),
            quota_exceeded_task,
            make_sync_task("slow", "running", 1),
        ],
    )
    assert collect_sorted_tuples(run(closeout.run_closeout).drop("user_id")) == [
        ("done", True, 5, 2, -2, True),
        ("slow", False, 0, None, -2, False),
    ]
    for part_file in Path(data.path, "task_instances.parquet").iterdir():
        part_file.unlink()
    data.add(
        task_instances=[
            make_sync_task("done", "success", 2),
            quota_exceeded_task,
            make_sync_task("slow", "success", 3),
        ]
    )
    assert collect_sorted_tuples(
        run(closeout.run_closeout, now=at("2024-07-01 00:10")).drop("user_id")
    ) == [
        ("done", True, 0, None, -5, True),
        ("slow", True, 5, 3, -5, False),
    ]
    assert (
        warehouse.table(USAGE).count() == 10
        and warehouse.table("cloud_usage_quarantine").isEmpty()
    )
    assert collect_sorted_tuples(
        warehouse.table(closeout.RUN_NOTICES_TABLE), "outcome"
    ) == [("suppressed",), ("user_job_success",)]
    assert collect_sorted_tuples(run(competition.request_queue_drain), "status") == [
        ("triggered",)
    ]


def test_retries_across_calls_get_unique_ids_and_preserve_config(data, run, warehouse):
    original_config = {
        "user_id": "ann",
        "zone": "north",
        "dag_retries": 0,
        "challenge": "stocks",
        "paths": {"code": ["a", 1]},
    }
    data.add(
        dim_cloud_resource=[price_row(1, 1.0, zone) for zone in ("north", "south")],
        storage_objects=[
            storage_object_row(
                "user_requests/stocks_user_job/first", json.dumps(original_config)
            )
        ],
        task_instances=[task("ann-20240701000001", "t")],
    )
    for run_id in ("first", "second"):
        data.add(
            task_instances=[
                task(
                    run_id,
                    "create-vault-vm",
                    "failed",
                    xcom={"exhausted_zone": "north"},
                )
            ]
        )
        run(operations.retry_requests)
    run(competition.request_queue_drain)
    triggered_runs = collect_sorted_tuples(
        warehouse.table(competition.TRIGGERED_RUNS), "run_id", "configuration"
    )
    retry_config = {"user_id": "ann", "zone": "south", "dag_retries": 1}
    assert [
        (run_id, json.loads(config_json)) for run_id, config_json in triggered_runs
    ] == [
        ("ann-20240701000002", original_config | retry_config | {"retry_of": "first"}),
        ("ann-20240701000003", retry_config | {"retry_of": "second"}),
    ]
