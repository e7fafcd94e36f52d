"""Tests for mixture fitting, verified against optimality conditions on the dense likelihood matrix."""

import logging
import math

import numpy as np
import pandas as pd
import pytest

from blendbook.operators.mixture import MixtureProblem, NoTargetsError
from blendbook.operators.mixture_fit import fit_mixture, solve_simplex_step
from blendbook.plans import ensembles, ensembles_sql, prizes, rounds, rounds_sql
from blendbook.sources.documents import read_mixtures, read_user_lists
from blendbook.sources.schemas import PREDICTIONS, TARGETS
from blendbook.sources.warehouse import Warehouse
from tests.support import (
    account,
    assert_same_rows,
    day,
    read_file_lines,
    holdout_prediction,
    read_json_documents,
    live_prediction,
    rows,
    sample_dir,
    run_duckdb_sql,
    storage_object_row,
    target_row,
    collect_sorted_tuples,
)


def likelihood_matrix(data_dir: str, challenge: str, condition: str) -> pd.DataFrame:
    """Return the predicted probability of the true class, with one row per observation and one column per user."""
    valid_predictions_sql = f"""SELECT user_id, obs_date, ticker, avg(pred) AS pred FROM predictions
                 WHERE challenge = '{challenge}' AND {condition} AND pred BETWEEN 0 AND 1
                   AND obs_date IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL"""
    targets_sql = f"""SELECT * FROM targets WHERE challenge = '{challenge}' AND target_variable IN (0, 1) AND obs_date
                   BETWEEN (SELECT min(obs_date) FROM ({valid_predictions_sql})) AND (SELECT max(obs_date) FROM ({valid_predictions_sql}))"""
    pivoted_pdf = pd.DataFrame(run_duckdb_sql(valid_predictions_sql, data_dir)).pivot(
        index=["obs_date", "ticker"], columns="user_id", values="pred"
    )
    targets_pdf = pd.DataFrame(run_duckdb_sql(targets_sql, data_dir))
    imputed_pdf = targets_pdf.join(pivoted_pdf, on=["obs_date", "ticker"])[
        pivoted_pdf.columns
    ].fillna(0.5)
    return imputed_pdf.where(
        targets_pdf["target_variable"] == 1, 1 - imputed_pdf, axis=0
    )


def assert_optimal(fit_rows: list[dict], likelihoods: pd.DataFrame) -> None:
    weights = pd.Series({row["user_id"]: row["weight"] for row in fit_rows})
    assert sorted(row["user_id"] for row in fit_rows) == sorted(likelihoods.columns)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    mixture_likelihoods = (likelihoods @ weights).clip(1e-15, 1)
    assert [row["fit_loss"] for row in fit_rows] == pytest.approx(
        [-np.log(mixture_likelihoods).mean()] * len(fit_rows), abs=1e-10
    )
    ratios = likelihoods.div(mixture_likelihoods, axis=0).mean()
    assert ratios.max() - ratios @ weights < 1e-5


def add_holdout_matrix(data, preds: np.ndarray, labels: np.ndarray) -> None:
    """Add holdout targets and predictions from an observation-by-user matrix. NaN marks a missing prediction."""
    data.add(
        targets=[
            target_row(f"T{obs_idx}", int(label))
            for obs_idx, label in enumerate(labels)
        ],
        predictions=[
            holdout_prediction(f"u{user_idx}", f"T{obs_idx}", preds[obs_idx, user_idx])
            for obs_idx, user_idx in np.argwhere(preds >= 0)
        ],
    )


def test_perfect_model_gets_full_weight(data, run, warehouse):
    add_holdout_matrix(data, np.array([[0.0, 1.0]] * 3), np.ones(3))
    assert collect_sorted_tuples(run(ensembles.metamodel_fit)) == [
        ("stocks", "u0", 0.0, 3, 0.0),
        ("stocks", "u1", 1.0, 3, 0.0),
    ]
    assert read_json_documents(warehouse.published("stocks", "holdout_metamodel")) == [
        {"page": 1, "n_pages": 1, "performance": 0, "weights": {"u0": 0, "u1": 1}}
    ]
    assert collect_sorted_tuples(run(ensembles.metamodel_em_steps, steps=1)) == [
        ("u0", 0.0, 0.0),
        ("u1", 1.0, 0.0),
    ]


def test_holdout_fits_are_optimal_on_sample_data(spark):
    all_fit_rows = rows(ensembles.metamodel_fit(spark, sample_dir("sf0.1")))
    for challenge in ("stocks", "trial"):
        fit_rows = [row for row in all_fit_rows if row["challenge"] == challenge]
        likelihoods = likelihood_matrix(
            sample_dir("sf0.1"), challenge, "stage = 'evaluation'"
        )
        assert_optimal(fit_rows, likelihoods)
        assert {row["n_cases"] for row in fit_rows} == {len(likelihoods)}


def test_prize_backfill_fits_every_finished_round_on_sample_data(spark, output):
    backfill_df = prizes.prize_backfill(spark, sample_dir("sf0.01"), output)
    fits_by_round = pd.DataFrame(rows(backfill_df)).groupby(["challenge", "round_date"])
    assert len(fits_by_round) == 14
    for (challenge, round_date), fit_pdf in fits_by_round:
        condition = f"stage = 'inference' AND round_date = '{round_date}'"
        assert_optimal(
            fit_pdf.to_dict("records"),
            likelihood_matrix(sample_dir("sf0.01"), challenge, condition),
        )
        assert (
            fit_pdf["prize"].astype(float) - 50 * fit_pdf["weight"]
        ).abs().max() <= 0.005
    saved_df = read_mixtures(
        spark, Warehouse(spark, None, output).published("prize_backfill")
    )
    assert collect_sorted_tuples(saved_df) == collect_sorted_tuples(
        backfill_df, *saved_df.columns
    )


def test_open_and_finished_round_fits_are_optimal_on_sample_data(spark, output):
    data_dir = sample_dir("sf0.01")
    prize_rows = rows(prizes.prize_round(spark, data_dir, output))
    assert_optimal(
        prize_rows,
        likelihood_matrix(
            data_dir, "stocks", "stage = 'inference' AND round_date = '2024-06-21'"
        ),
    )

    blend_df = rounds.inference_round(spark, data_dir, output)
    saved_rows = rows(
        read_mixtures(
            spark,
            Warehouse(spark, None, output).published(
                "stocks", "metamodel", "2024-06-28"
            ),
        )
    )
    active_users_sql = f"SELECT user_id FROM ({rounds_sql.ELIGIBLE_USERS}) WHERE challenge = 'stocks' AND active"
    assert_optimal(
        saved_rows,
        likelihood_matrix(
            data_dir,
            "stocks",
            f"stage = 'evaluation' AND user_id IN ({active_users_sql})",
        ),
    )
    weights_sql = ", ".join(
        f"('{row['user_id']}', '{row['weight']}'::DOUBLE)" for row in saved_rows
    )
    expected_sql = f"""WITH {ensembles_sql.VALID_PREDICTIONS_CTE}
                   SELECT obs_date, ticker, count(*) AS n_models, sum(weight * pred) AS pred
                   FROM live JOIN (VALUES {weights_sql}) AS saved(user_id, weight) USING (user_id)
                   WHERE challenge = 'stocks' AND round_date = '2024-06-28' GROUP BY obs_date, ticker"""
    assert_same_rows(
        rows(blend_df.drop("fit_loss")), run_duckdb_sql(expected_sql, data_dir)
    )


def test_fit_handles_confidently_wrong_users_zero_likelihood_rows_and_duplicates(
    data, run, no_broadcasts, monkeypatch
):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 200)
    preds = np.where(
        rng.random((200, 30)) < 0.8, labels[:, None], 1 - labels[:, None]
    ).astype(float)
    preds[:, 0] = labels
    preds[5, :-1] = 1 - labels[5]
    preds[:3] = 1 - labels[:3, None]
    preds[:, 1] = preds[:, 0]
    add_holdout_matrix(data, preds, labels)
    data.add(
        targets=[
            target_row("T7", int(1 - labels[7])),
            target_row(None, 1),
            target_row("unpredicted", 0),
            target_row("T8", 2),
        ]
    )
    assert_optimal(
        rows(run(ensembles.metamodel_fit)),
        likelihood_matrix(data.path, "stocks", "true"),
    )
    for max_broadcast_users in (30, 29):
        monkeypatch.setattr(
            "blendbook.operators.mixture.MAX_BROADCAST_USERS", max_broadcast_users
        )
        assert_same_rows(
            rows(run(ensembles.metamodel_em_steps)),
            run_duckdb_sql(ensembles_sql.METAMODEL_EM_STEPS, data.path),
        )


def test_fit_raises_when_stalled_before_reaching_tolerance(
    data, warehouse, monkeypatch
):
    monkeypatch.setattr("blendbook.operators.mixture_fit.MAX_NEWTON_PASSES", 2)
    add_holdout_matrix(data, np.array([[0.2, 0.9]]), np.ones(1))
    with pytest.raises(ArithmeticError, match="stopped improving"):
        fit_mixture(
            MixtureProblem.of_predictions(
                warehouse.table(PREDICTIONS), warehouse.table(TARGETS)
            ),
            tolerance=-1,
        )


def test_fit_converges_with_likelihoods_near_clipping_floor(data, run):
    preds = np.array(
        [[1e-15, 1e-20], [1e-16, 1e-30], [0.9, 0.2], [0.1, 0.6], [0.3, 0.4]]
    )
    add_holdout_matrix(data, preds, np.ones(len(preds)))
    grid = np.linspace(0, 1, 10_001)
    min_loss = -np.log((preds @ [grid, 1 - grid]).clip(1e-15)).mean(axis=0).max()
    assert (
        collect_sorted_tuples(run(ensembles.metamodel_fit), "fit_loss")
        == [(pytest.approx(min_loss, abs=1e-5),)] * 2
    )


def test_nonzero_weight_count_can_exceed_working_set_size(data, warehouse):
    rng = np.random.default_rng(1)
    preds = np.full((120, 12), np.nan)
    preds[np.arange(120), np.arange(120) % 12] = rng.uniform(0.98, 1, 120)
    add_holdout_matrix(data, preds, np.ones(120))
    problem = MixtureProblem.of_predictions(
        warehouse.table(PREDICTIONS), warehouse.table(TARGETS)
    )
    fit_rows = rows(fit_mixture(problem, entrants=6, max_columns=11))
    assert_optimal(fit_rows, likelihood_matrix(data.path, "stocks", "true"))
    assert all(row["weight"] > 0 for row in fit_rows)


def test_fit_handles_single_user_and_skips_challenge_without_targets(data, run, caplog):
    data.add(
        targets=[target_row("A", 1), target_row("A", 1, day("2024-03-15"), "trial")],
        predictions=[
            holdout_prediction("ann", "A", pred, challenge=challenge)
            for challenge in ("stocks", "trial")
            for pred in (0.2, 0.3, 7)
        ],
    )
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_tuples(run(ensembles.metamodel_fit)) == [
            ("stocks", "ann", 1.0, 1, pytest.approx(math.log(4)))
        ]
    assert "trial has no targets" in caplog.text


@pytest.mark.parametrize("seed", range(20))
def test_simplex_step_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    factor = rng.normal(size=(8, 12))
    ratios = rng.normal(size=12)
    weights = rng.dirichlet(np.ones(12))
    step = solve_simplex_step(weights, ratios, factor.T @ factor)
    new_weights = weights + step
    negative_gradient = ratios - factor.T @ factor @ step
    assert new_weights.min() > -1e-15 and new_weights.sum() == pytest.approx(1)
    assert negative_gradient.max() == pytest.approx(
        negative_gradient @ new_weights, abs=1e-8
    )


def test_weights_are_paginated_across_documents(
    spark, data, run, warehouse, monkeypatch
):
    monkeypatch.setattr("blendbook.sources.documents.WEIGHTS_PER_DOCUMENT", 5)
    add_holdout_matrix(data, np.random.default_rng(2).random((10, 30)), np.ones(10))
    fit_df = run(ensembles.metamodel_fit)
    metamodel_dir = warehouse.published("stocks", "holdout_metamodel")
    pages = sorted(
        (document["page"], document["n_pages"])
        for document in read_json_documents(metamodel_dir)
    )
    assert pages == [(page, 6) for page in range(1, 7)]
    assert collect_sorted_tuples(
        read_mixtures(spark, metamodel_dir), "user_id", "weight"
    ) == collect_sorted_tuples(fit_df, "user_id", "weight")


def test_saved_weights_are_parsed_strictly_and_missing_users_contribute_zero(
    data, run, warehouse
):
    documents = {
        "2024-05-10": '{"weights": {"ann": 0.9, "bob": 0.25, "cyd": 0, "ann": 0.5}}',
        "2024-05-17": '{"performance": 0.6, "weights": {"ann": 0.5, "bob": 0.',
        "2024-05-24": '{"performance": 0.6, "weights": {"ann": 0.5, "bob": "half"}}',
        "2024-05-31": '{"performance": 0.6, "weights": {}}',
        "2024-06-31": '{"performance": 0.6, "weights": {"ann": 1}}',
    }
    round_date = day("2024-05-10")
    prediction_rows = [
        ("ann", "A", 0.25),
        ("ann", "A", 1.75),
        ("bob", "A", 0.5),
        ("ann", "B", 0.5),
        ("cyd", "C", math.nan),
        ("dee", "D", 1),
    ]
    data.add(
        storage_objects=[
            storage_object_row(f"metamodel/{ref_date}/metamodel.json", text)
            for ref_date, text in documents.items()
        ],
        predictions=[live_prediction(*row, round_date) for row in prediction_rows],
    )
    assert collect_sorted_tuples(
        run(ensembles.metamodel_weights_load), "user_id", "weight", "performance"
    ) == [
        ("ann", 0.5, None),
        ("bob", 0.25, None),
        ("cyd", 0, None),
    ]
    assert warehouse.table(ensembles.UNREADABLE_MIXTURES_TABLE).count() == 2
    assert collect_sorted_tuples(
        run(ensembles.metamodel_score), "ticker", "n_models", "pred"
    ) == [("A", 2, 0.625), ("B", 1, 0.25), ("C", 0, 0)]
    header, *lines = read_file_lines(
        f"{warehouse.published('blends')}/challenge=stocks/round_date={round_date}"
    )
    assert header == "OBS_DATE,Ticker,pred" and "2024-05-10,A,0.625" in lines


def test_inference_round_blends_active_users_and_preserves_other_rounds(
    spark, data, run, warehouse
):
    this_week = day("2024-06-28")
    last_week = day("2024-06-21")
    users = ["ann", "bob", "idle", "new"]
    holdout_rows = [
        ("ann", "A", 1),
        ("ann", "B", 0),
        ("bob", "A", 0),
        ("bob", "B", 1),
        ("idle", "A", 1),
        ("idle", "B", 1),
    ]
    data.add(
        user_registry=map(account, users),
        storage_objects=[
            *(storage_object_row(f"artifacts/{user}/model.pkl") for user in users),
            *(
                storage_object_row("stocks/active/active.txt", "", f"bucket-{user}")
                for user in ("ann", "bob", "new")
            ),
        ],
        predictions=[
            *(holdout_prediction(*row) for row in holdout_rows),
            *(
                live_prediction(user, "A", 0.8, this_week)
                for user in ("ann", "idle", "new")
            ),
            live_prediction("ann", "B", 1.5, this_week),
            live_prediction("bob", "A", 0.2, last_week),
        ],
    )
    with pytest.raises(NoTargetsError):
        run(rounds.inference_round)
    data.add(targets=[target_row("A", 1), target_row("B", 1)])
    run(rounds.inference_round, round_date=last_week)
    previous_round_dir = warehouse.published("stocks", "rounds", last_week)

    assert collect_sorted_tuples(run(rounds.inference_round)) == [
        (this_week, "A", 1, pytest.approx(0.4), pytest.approx(math.log(2)))
    ]
    round_dir = warehouse.published("stocks", "rounds", this_week)
    assert sorted(read_file_lines(f"{round_dir}/active_users")) == ["ann", "bob", "new"]
    assert collect_sorted_tuples(
        read_user_lists(spark, f"{round_dir}/undelivered")
    ) == [("stocks", "bob")]
    assert read_file_lines(f"{round_dir}/blend") == [
        "OBS_DATE,Ticker,pred",
        "2024-06-28,A,0.4",
    ]
    assert warehouse.published("stocks", "rounds", last_week) == previous_round_dir
