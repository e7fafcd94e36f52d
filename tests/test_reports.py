"""Test reports and simple models on small inputs against hand-calculated results."""

import math

from pytest import approx

from blendbook.plans import (
    billing,
    bots,
    datasets,
    ensembles,
    operations,
    rounds,
    scores,
)
from tests.support import (
    HOLDOUT_DATE,
    account,
    at,
    ledger_row,
    day,
    holdout_prediction,
    live_prediction,
    machine_usage_row,
    price_row,
    share,
    storage_object_row,
    target_row,
    task,
    collect_sorted_tuples,
)

ROUND = day("2024-06-21")


def test_sandbox_costing(data, run):
    usage_fields = {
        "start_timestamp": at("2024-06-01"),
        "end_timestamp": at("2024-06-16 23:00"),
        "total_bytes": 4 * 10**9,
    }
    data.add(
        user_registry=[account("ann"), account("twin", user_email="ann@example.org")],
        dim_cloud_resource=[price_row(302, 0.5)],
        bq_sandbox_usage=[
            {"job_id": "table", "user_email": "ann@example.org", "resource_id": 302}
            | usage_fields,
            {"job_id": "query", "user_email": "ANN@example.org", "resource_id": 301}
            | usage_fields,
        ],
    )
    assert collect_sorted_tuples(
        run(billing.sandbox_costing),
        "job_id",
        "price_zone",
        "user_id",
        "cloud_cost",
        "cloud_billable",
    ) == [
        ("query", None, None, None, None),
        ("table", "north", "ann", 0.5, 1),
        ("table", "north", "twin", 0.5, 1),
    ]


def test_margin_rollup(data, run):
    usage = [
        machine_usage_row("a", 1),
        machine_usage_row("b", 2, user_id="bob"),
        machine_usage_row("c", 5, zone="south"),
    ]
    data.add(dim_cloud_resource=[price_row(1, 2.0)], cloud_usage=usage)
    june = day("2024-06-01")
    assert collect_sorted_tuples(run(billing.margin_rollup)) == [
        (0, None, None, None, 3, 1, 2, 3, 6),
        (1, june, None, None, 3, 1, 2, 3, 6),
        (2, june, 1, None, 3, 1, 2, 3, 6),
        (3, june, 1, "north", 2, 0, 2, 3, 6),
        (3, june, 1, "south", 1, 1, 1, 0, 0),
    ]


def test_account_statement(data, run):
    ledger = [
        ledger_row("b", "3"),
        ledger_row("B", "10", "top-up"),
        ledger_row("a", "7", "prize", "2024-05-02"),
    ]
    data.add(user_transactions=[*ledger, ledger_row("a", "1", user_id="bob")])
    assert collect_sorted_tuples(
        run(billing.account_statement).drop("transaction_timestamp")
    ) == [
        ("ann", "B", 10, 10, 0),
        ("ann", "a", 7, 7, 7),
        ("ann", "b", -3, 7, 0),
        ("bob", "a", -1, -1, 0),
    ]


def test_zone_exhaustion_rates(data, run):
    sunday = at("2024-06-09 23:59")
    zone_errors = {"exhausted_zone": "north", "quota_exceeded_zone": "north"}
    data.add(
        task_instances=[
            task("a", "publish-run-parameters", xcom={"zone": "north"}),
            task("a", "create-vault-vm", "failed", start_date=sunday, xcom=zone_errors),
            task(
                "a",
                "create-disk-prep-vm",
                start_date=sunday,
                xcom={"exhausted_zone": ""},
            ),
            task("a", "create-user-disk", "failed", start_date=sunday),
            task("a", "create-eval-vault-vm", "skipped", start_date=sunday),
            task("b", "create-vault-vm", "failed", start_date=at("2024-06-10")),
        ]
    )
    assert collect_sorted_tuples(run(operations.zone_exhaustion_rates)) == [
        ("north", day("2024-06-03"), 2, 1, 1, 1, 0.5),
        ("unknown", day("2024-06-10"), 1, 1, 0, 0, 0),
    ]


def test_holdout_live_gap(data, run):
    preds_by_user = {"overfit": (0.8, 0.25), "coin": (0.8, 0.5)}
    data.add(
        targets=[target_row("A", 1), target_row("A", 1, ROUND)],
        predictions=[
            *(
                holdout_prediction(user, "A", preds[0])
                for user, preds in preds_by_user.items()
            ),
            *(
                live_prediction(user, "A", preds[1], ROUND)
                for user, preds in preds_by_user.items()
            ),
            holdout_prediction("never live", "A", 0.9),
        ],
    )
    assert collect_sorted_tuples(run(scores.holdout_live_gap).drop("challenge")) == [
        ("coin", 1, approx(math.log(1.25)), 1, approx(math.log(2)), False),
        ("overfit", 1, approx(math.log(1.25)), 1, approx(math.log(4)), True),
    ]


def test_prediction_calibration(data, run):
    preds = [("A", 1.0), ("B", 0.9), ("B", 0.0), ("A", 1.1)]
    data.add(
        targets=[target_row("A", 1, ROUND), target_row("B", 0, ROUND)],
        predictions=[live_prediction("ann", *row, ROUND) for row in preds],
    )
    assert collect_sorted_tuples(
        run(scores.prediction_calibration).drop("challenge", "user_id")
    ) == [
        (0, 1, 0, 0, 0),
        approx((9, 2, 0.95, 0.5, 0.405)),
    ]


def test_prediction_coverage(data, run):
    preds = [("A", 0.5), ("A", 0.5), ("B", 2.0), ("a", 0.5), (None, 0.5)]
    data.add(
        feature_panel=[
            {"layer": "inference", "obs_date": ROUND, "ticker": ticker}
            for ticker in [*"AABC", None]
        ],
        predictions=[
            *(live_prediction("ann", *row, ROUND) for row in preds),
            live_prediction("ann", "C", 0.5, ROUND, obs_date=HOLDOUT_DATE),
        ],
    )
    assert collect_sorted_tuples(run(scores.prediction_coverage)) == [
        ("stocks", ROUND, "ann", 3, 1, 2, 3)
    ]


def test_holdout_targets_and_prediction_matrix(data, run):
    preds = [("ann", "A", 0.7), ("ann", "A", 0.9), ("bob", "Z", 0.1), ("cyd", "A", 7.0)]
    data.add(
        targets=[
            target_row("A", 1),
            target_row("A", 1),
            target_row("B", 0),
            target_row("C", 2),
            target_row("A", 0, ROUND),
        ],
        predictions=[holdout_prediction(*row) for row in preds],
    )
    assert collect_sorted_tuples(
        run(ensembles.holdout_targets), "ticker", "target_variable", "copies"
    ) == [("A", 1, 2), ("B", 0, 1)]
    assert collect_sorted_tuples(
        run(ensembles.prediction_matrix).drop("challenge", "obs_date")
    ) == [
        ("A", 1, 1, 1, approx(0.65), 0.5, approx(0.8)),
        ("B", 0, 0, 2, 0.5, 0.5, 0.5),
    ]


def test_metamodel_backtest(data, run):
    data.add(
        targets=[target_row("A", 1, ROUND), target_row("unpredicted", 0, ROUND)],
        predictions=[
            live_prediction("ann", "A", 0.9, ROUND),
            live_prediction("bob", "A", 0.3, ROUND),
        ],
        prize_assignment=[
            share("ann", "0.5"),
            share("gone", "0.5"),
            share("bob", "1", "2024-06-07"),
        ],
    )
    assert collect_sorted_tuples(run(ensembles.metamodel_backtest)) == [
        (
            "stocks",
            ROUND,
            day("2024-06-14"),
            2,
            approx(-math.log(0.7 * 0.5) / 2),
            approx(-math.log(0.6 * 0.5) / 2),
        )
    ]


def test_submission_funnel(data, run):
    data.add(
        user_registry=map(account, ["ann", "bob", "cyd", "no code"]),
        storage_objects=[
            *(
                storage_object_row("stocks/code/main.py", bucket=f"bucket-{user}")
                for user in ("ann", "bob", "cyd")
            ),
            *(
                storage_object_row(f"artifacts/{user}/steps/model")
                for user in ("ann", "bob", "no code")
            ),
        ],
        predictions=[
            live_prediction(user, None, None, ROUND)
            for user in ("ann", "ann", "bob", "cyd", "no code")
        ],
        prize_assignment=[
            share("ann", "0.5"),
            share("bob", "0"),
            share("no code", "0.5"),
        ],
    )
    assert collect_sorted_tuples(
        run(rounds.submission_funnel).drop("signup_month")
    ) == [
        ("demand", 4, 0, 0, 0, 0),
        ("stocks", 4, 3, 2, 2, 1),
        ("trial", 4, 0, 0, 0, 0),
    ]


def test_feature_matrix(data, run):
    features = {
        "ret_open_1w": 1e9,
        "ret_open_2w": math.nan,
        "ret_high_1w": -math.inf,
        "range_volume_48w": -2.0,
    }
    data.add(feature_panel=[{"layer": "training", "target_variable": 1} | features])
    assert collect_sorted_tuples(run(datasets.feature_matrix)) == [
        ("training", None, None, 1, [1e9, *[0] * 97, -2], 97)
    ]


def test_key_violations_are_scoped_to_round(data, run):
    stale_prediction = live_prediction(
        "ann", "A", 0.5, day("2024-06-28"), obs_date=ROUND
    )
    duplicates = [holdout_prediction("ann", "A", 0.5)] * 3 + [
        holdout_prediction("ann", None, 0.5)
    ] * 2
    data.add(
        predictions=[
            live_prediction("ann", "A", 0.5, ROUND),
            stale_prediction,
            *duplicates,
        ]
    )
    assert collect_sorted_tuples(run(datasets.key_violations).filter("n_rows > 0")) == [
        ("predictions", 7, 2, 1, 2)
    ]


def test_class_priors_prior_model_and_sigmoid_sgd_model(data, run):
    train_rows = [
        {"layer": "training", "ret_open_1w": 2.0, "target_variable": label}
        for label in (1, 1, 1, 0, None)
    ]
    data.add(
        feature_panel=[
            *train_rows,
            {"layer": "evaluation", "ticker": "A", "ret_open_1w": 100.0},
        ]
    )
    assert collect_sorted_tuples(run(bots.class_priors)) == [(0, 1, 0.25), (1, 3, 0.75)]
    assert collect_sorted_tuples(run(bots.prior_model)) == [(None, "A", 4, 3, 0.75)]

    # The weight is always twice the bias, so each training row's logit is five times the bias.
    first_step_bias = 0.001 * 0.25
    bias = first_step_bias + 0.001 * (
        0.9 * 0.25 + 0.75 - 1 / (1 + math.exp(-5 * first_step_bias))
    )
    assert collect_sorted_tuples(run(bots.sigmoid_sgd_model), "pred") == [
        (approx(1 / (1 + math.exp(-201 * bias))),)
    ]
