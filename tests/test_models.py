"""Test models against single-node NumPy reference implementations and on holdout data."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import LogisticRegression

from blendbook.models.features import select_layer
from blendbook.models.gradient import (
    LogisticModel,
    MomentumSigmoidModel,
    SoftmaxNetModel,
)
from blendbook.models.plugins import PandasModel, SparkMlModel, validate_predictions
from blendbook.models.trees import BoostedTreesModel
from blendbook.plans import bots, submissions
from blendbook.sources.schemas import FEATURES, PANEL
from blendbook.sources.shards import read_predictions
from blendbook.sources.warehouse import Warehouse
from tests.support import (
    HOLDOUT_DATE,
    day,
    read_file_lines,
    read_json_documents,
    rows,
    sample_dir,
    target_row,
    collect_sorted_tuples,
)

KEY = ["obs_date", "ticker"]


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def log_loss(labels, preds) -> float:
    return -np.log(np.where(labels == 1, preds, 1 - preds).clip(1e-15, 1)).mean()


def reference_roc_auc(labels: pd.Series, preds: pd.Series) -> float:
    positives = labels.sum()
    return (preds.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def inputs(panel: pd.DataFrame) -> np.ndarray:
    features = np.nan_to_num(
        panel[list(FEATURES)].to_numpy(float), nan=0, posinf=0, neginf=0
    )
    return np.column_stack([np.ones(len(panel)), features])


class Sample:
    """Sample feature panel with reference predictions from an exact L2-regularized logistic regression."""

    def __init__(self, scale: str):
        self.path = sample_dir(scale)
        panel, targets = (
            pd.read_parquet(f"{self.path}/{name}.parquet")
            for name in ("feature_panel", "targets")
        )
        self.targets = targets.query(
            "challenge == 'stocks' and target_variable in (0, 1)"
        ).dropna()
        self.training = panel.query("layer == 'training' and target_variable in (0, 1)")
        x = inputs(self.training)
        y = self.training["target_variable"].to_numpy()
        ridge = np.diag([0] + [1] * len(FEATURES))
        weights = np.zeros(x.shape[1])
        for _ in range(60):
            probs = sigmoid(x @ weights)
            gradient = x.T @ (probs - y) + ridge @ weights
            weights -= (
                np.linalg.solve(x.T * (probs * (1 - probs)) @ x + ridge, gradient) / 2
            )
        assert np.abs(gradient).max() < 1e-6
        self.exact = panel[["layer", *KEY]].assign(
            pred=sigmoid(inputs(panel) @ weights)
        )

    def holdout_pairs(self, predictions: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
        pairs = predictions.query("layer == 'evaluation'").merge(self.targets, on=KEY)
        return pairs["target_variable"], pairs["pred"]


@pytest.fixture(scope="module")
def sample() -> Sample:
    return Sample("sf0.1")


def panel_row(
    layer: str,
    ticker: str | None,
    value: float | None = None,
    label: int | None = None,
    **overrides,
) -> dict:
    return {
        "layer": layer,
        "obs_date": HOLDOUT_DATE,
        "ticker": ticker,
        "ret_close_12w": value,
        "target_variable": label,
    } | overrides


@pytest.fixture
def small_panel(data):
    """Add a panel labelled by the sign of one feature, plus invalid labels, non-finite values and unusual tickers."""
    values = np.linspace(-3, 3, 200)
    data.add(
        feature_panel=[
            panel_row("training", f"T{n}", value, int(value > 0))
            for n, value in enumerate(values)
        ]
    )
    data.add(
        feature_panel=[
            panel_row("training", None, np.nan, 1),
            panel_row("training", "X", np.inf, 0),
            panel_row("training", "X", 50.0, 2),
            panel_row("training", "X", -50.0),
            *(
                panel_row("evaluation", *row)
                for row in [("NA", 2.0), (' "B",\n', -2.0), ("", 0.0), (None, -np.inf)]
            ),
        ],
        targets=[target_row("NA", 1), target_row(' "B",\n', 0)],
    )


def test_submission_and_inference_match_reference_regression(spark, sample, output):
    (summary,) = rows(submissions.submission_job(spark, sample.path, output))
    labels, preds = sample.holdout_pairs(sample.exact)
    assert summary == {
        "n_train": len(sample.training),
        "n_scored": len(
            sample.exact.query("layer == 'evaluation' and ticker != ''").dropna()
        ),
        "n_matched": len(labels),
        "log_loss": pytest.approx(log_loss(labels, preds), rel=1e-5),
        "certified": True,
    }
    for job, layer in (
        (submissions.inference_job, "inference"),
        (bots.logistic_model, "evaluation"),
    ):
        actual = job(spark, sample.path, output).toPandas().sort_values([*KEY, "pred"])
        expected = sample.exact[sample.exact["layer"] == layer].sort_values(
            [*KEY, "pred"]
        )
        assert actual["ticker"].tolist() == expected["ticker"].tolist()
        assert actual["pred"].to_numpy() == pytest.approx(
            expected["pred"].to_numpy(), abs=1e-4
        )


@pytest.mark.parametrize("job", [bots.boosted_trees_model, bots.softmax_net_model])
def test_model_fits_training_data_and_generalizes_to_holdout(spark, sample, job):
    predictions = job(spark, sample.path).toPandas()
    assert len(predictions) == (sample.exact["layer"] != "inference").sum()
    assert predictions["pred"].between(0, 1).all()

    train_predictions = sample.training.dropna(subset=KEY).merge(
        predictions.drop_duplicates(KEY), on=KEY
    )
    labels = train_predictions["target_variable"]
    assert (
        log_loss(labels, train_predictions["pred"])
        < log_loss(labels, labels.mean()) - 0.02
    )
    reference_auc_gain = reference_roc_auc(*sample.holdout_pairs(sample.exact)) - 0.5
    assert (
        reference_roc_auc(*sample.holdout_pairs(predictions)) - 0.5
        > 0.9 * reference_auc_gain
    )


def test_ensemble_is_optimal_blend_of_published_predictions(spark, sample, output):
    result = bots.bot_ensemble(spark, sample.path, output).toPandas().set_index("model")
    labels, reference_preds = sample.holdout_pairs(sample.exact)
    assert result["n_cases"].tolist() == [len(labels)] * 3
    assert result.at["logistic", "model_loss"] == pytest.approx(
        log_loss(labels, reference_preds), rel=1e-5
    )
    assert result.at["prior", "model_loss"] == pytest.approx(
        log_loss(labels, sample.training["target_variable"].mean())
    )
    assert result["weight"].min() >= 0 and result["weight"].sum() == pytest.approx(1)
    assert result["fit_loss"].max() <= result["model_loss"].min() + 1e-5

    warehouse = Warehouse(spark, None, output)
    for bot in result.index:
        published = read_predictions(
            spark, warehouse.published("stocks", "evaluation", bot)
        ).toPandas()
        bot_loss = log_loss(*sample.holdout_pairs(published.assign(layer="evaluation")))
        assert bot_loss == pytest.approx(result.at[bot, "model_loss"])
    assert (
        read_json_documents(warehouse.published("stocks", "bot_ensemble"))[0]["weights"]
        == result["weight"].to_dict()
    )


def test_boosted_trees_use_exact_gradients_and_splits_are_robust_to_outlier_file(
    data, warehouse
):
    rng = np.random.default_rng(0)
    values = rng.normal(size=6000)
    labels = (rng.random(6000) < sigmoid(2.5 * values)).astype(int)
    data.add(
        feature_panel=[
            panel_row("training", "A", value, label)
            for value, label in zip(values, labels)
        ]
    )
    model = BoostedTreesModel(n_trees=8, feature_share=1)
    baseline_artifact = model.fit(select_layer(warehouse.table(PANEL), "training"))

    data.add(feature_panel=[panel_row("training", "A", 1e5, 1)])
    train_df = select_layer(warehouse.table(PANEL), "training")
    artifact, values, labels = (
        model.fit(train_df),
        np.append(values, 1e5),
        np.append(labels, 1),
    )
    logits = np.full(len(values), artifact["base_score"])
    for tree, baseline_tree in zip(
        artifact["trees"], baseline_artifact["trees"], strict=True
    ):
        assert tree["feature"] == "ret_close_12w" and tree[
            "threshold"
        ] == pytest.approx(baseline_tree["threshold"], abs=0.02)
        probs = sigmoid(logits)
        is_above = values > tree["threshold"]
        for mask, value in (is_above, tree["above"]), (~is_above, tree["below"]):
            assert value == pytest.approx(
                0.1
                * (labels - probs)[mask].sum()
                / ((probs - probs**2)[mask].sum() + 1)
            )
            logits[mask] += value
    predictions = train_df.select(
        "target_variable", model.probability(artifact).alias("pred")
    ).toPandas()
    assert np.sort(predictions["pred"]) == pytest.approx(np.sort(sigmoid(logits)))
    assert reference_roc_auc(predictions["target_variable"], predictions["pred"]) > 0.82


def test_momentum_model_uses_given_initial_weights(spark):
    small_sample = Sample("sf0.001")
    x = inputs(small_sample.training)
    y = small_sample.training["target_variable"].to_numpy()
    initial_weights = np.random.default_rng(0).normal(0, 0.1, x.shape[1])
    weights, velocity = initial_weights, 0
    for _ in range(3):
        velocity = 0.9 * velocity + x.T @ (sigmoid(x @ weights) - y) / len(y)
        weights = weights - 0.5 * velocity
    model = MomentumSigmoidModel(steps=3, learning_rate=0.5, start=initial_weights)
    assert model.fit(
        select_layer(Warehouse(spark, small_sample.path).table(PANEL), "training")
    )["unit"] == pytest.approx(weights)


@pytest.mark.parametrize(
    "model",
    [LogisticModel(), SoftmaxNetModel(), BoostedTreesModel(n_trees=50), SparkMlModel],
    ids=["logistic", "softmax", "trees", "spark ml"],
)
def test_submission_handles_edge_case_rows(small_panel, run, model):
    model = (
        SparkMlModel(LogisticRegression(regParam=0.01))
        if model is SparkMlModel
        else model
    )
    (summary,) = rows(run(submissions.submission_job, model=model))
    assert summary.pop("log_loss") < 0.2
    assert summary == {"n_train": 202, "n_scored": 2, "n_matched": 2, "certified": True}


@pytest.mark.parametrize(
    "job",
    [
        bots.logistic_model,
        bots.softmax_net_model,
        partial(bots.boosted_trees_model, model=BoostedTreesModel(30)),
    ],
)
def test_model_handles_single_class_training_data(data, run, job):
    data.add(
        feature_panel=[panel_row("training", "A", n, 1) for n in range(50)]
        + [panel_row("evaluation", "A", 1.0)]
    )
    assert all(0.9 < row["pred"] <= 1 for row in rows(run(job)))


def test_correctly_classified_extreme_outliers_do_not_change_predictions(
    small_panel, data, run
):
    baseline_preds = collect_sorted_tuples(run(bots.logistic_model), "pred")
    data.add(
        feature_panel=[panel_row("training", "X", value, 1) for value in (1e10, 1e200)]
    )
    assert np.allclose(
        collect_sorted_tuples(run(bots.logistic_model), "pred"),
        baseline_preds,
        atol=1e-6,
    )


def test_logistic_model_fits_large_magnitude_feature(data, run):
    train_rows = [
        panel_row("training", "A", sign * 1e200, int(sign * n > 0))
        for sign in (1, -1)
        for n in (-1, 1, 2, 3)
    ]
    data.add(feature_panel=[*train_rows, panel_row("evaluation", "A", 1e200)])
    assert collect_sorted_tuples(run(bots.logistic_model), "pred") == [
        (pytest.approx(0.75),)
    ]


def test_logistic_model_raises_on_non_convergence(small_panel, run):
    with pytest.raises(ArithmeticError, match="did not converge"):
        run(bots.logistic_model, model=LogisticModel(max_passes=2))


def test_tasks_can_read_large_model_artifact(small_panel, run):
    large_model = PandasModel(
        lambda train_df: np.ones(70 << 20, np.uint8),
        lambda artifact, batch: batch[["obs_date", "ticker"]].assign(
            pred=len(artifact) / (100 << 20)
        ),
    )
    assert (
        collect_sorted_tuples(
            run(submissions.plugin_model_scoring, model=large_model), "pred"
        )
        == [(0.7,)] * 4
    )


def test_inference_uses_saved_model_and_overwrites_previous_output(
    spark, small_panel, data, run, warehouse
):
    run(submissions.submission_job, user_id="ann")
    holdout_preds = collect_sorted_tuples(
        run(submissions.inference_job, user_id="ann"), "ticker", "pred"
    )
    assert [ticker for ticker, _ in holdout_preds] == [None, "", ' "B",\n', "NA"]

    data.add(feature_panel=[panel_row("training", "X", 2.0, 0)] * 500)
    data.add(
        feature_panel=[panel_row("inference", "A", 2.0, obs_date=day("2024-06-28"))]
    )
    assert collect_sorted_tuples(
        run(submissions.inference_job, user_id="ann"), "pred"
    ) == [holdout_preds[-1][1:]]
    output_path = warehouse.published("stocks", "inference", "ann")
    assert read_file_lines(output_path) == read_file_lines(
        f"{output_path}/round_date=2024-06-28"
    )
    assert read_file_lines(output_path) == [
        "OBS_DATE,Ticker,pred",
        f"2024-06-28,A,{holdout_preds[-1][1]}",
    ]


def test_failed_resubmission_revokes_previous_certification(
    small_panel, run, warehouse
):
    run(submissions.submission_job, user_id="ann")
    assert read_json_documents(warehouse.published("stocks", "quality", "ann")) == [
        {"user_id": "ann", "certified": True}
    ]
    assert (
        warehouse.files.read_json(
            f"{warehouse.published('stocks', 'metrics', 'ann')}/metrics.json"
        )["log_loss"]
        < 0.2
    )

    nan_model = PandasModel(
        lambda train_df: None,
        lambda artifact, batch: batch[["obs_date", "ticker"]].assign(pred=np.nan),
    )
    assert collect_sorted_tuples(
        run(submissions.submission_job, user_id="ann", model=nan_model),
        "log_loss",
        "certified",
    ) == [(None, False)]
    (report,) = read_json_documents(warehouse.published("stocks", "quality", "ann"))
    assert report["transform"] == {"column_not_empty": False}

    with pytest.raises(ZeroDivisionError):
        run(
            submissions.submission_job,
            user_id="ann",
            model=replace(nan_model, learn=lambda train_df: 1 / 0),
        )
    assert not any(
        warehouse.published("stocks", name, "ann")
        for name in ("quality", "metrics", "evaluation", "artifacts")
    )


def test_plugin_scoring_passes_artifact_and_enforces_output_schema(small_panel, run):
    row_count_model = PandasModel(
        lambda train_df: {"rows": train_df.count()},
        lambda artifact, batch: batch[["obs_date", "ticker"]].assign(
            pred=artifact["rows"] / 1000 + ("target_variable" in batch)
        ),
    )
    assert (
        collect_sorted_tuples(
            run(submissions.plugin_model_scoring, model=row_count_model), "pred"
        )
        == [(0.204,)] * 4
    )
    with pytest.raises(PythonException, match="exactly the columns"):
        run(
            submissions.plugin_model_scoring,
            model=replace(row_count_model, predict=lambda artifact, batch: batch),
        ).collect()


@pytest.mark.parametrize(
    "change", [{"pred": "high"}, {"OBS_DATE": 20240308}, {"Ticker": 7}, {"extra": 1}]
)
def test_validate_predictions_rejects_schema_mismatch(change):
    valid_predictions = pd.DataFrame(
        {"OBS_DATE": [HOLDOUT_DATE], "Ticker": ["A"], "pred": [0.5]}
    )
    assert validate_predictions(valid_predictions).num_rows == 1
    with pytest.raises(TypeError):
        validate_predictions(valid_predictions.assign(**change))


def test_spike_sampling_matches_fraction_with_duplicate_rows_and_respects_seed(
    data, run
):
    data.add(
        feature_panel=[
            panel_row("training", "A", label=label) for label in (0, 1, 2, 5, None)
        ]
    )
    data.add(
        feature_panel=[
            panel_row("evaluation", f"T{n}" if n < 5000 else None)
            for n in range(20_000)
        ]
    )
    predictions = run(bots.spike_models).toPandas()
    by_model = predictions.groupby(["direction", "intensity", "sample_fraction"])
    assert len(by_model) == 8
    for (direction, intensity, fraction), group in by_model:
        assert len(group) == 20_000
        assert group["spiked"].mean() == pytest.approx(fraction, abs=0.015)
        assert (group["pred"] == 0.25 + direction * intensity * group["spiked"]).all()
    by_ticker = predictions.dropna().pivot(
        index="ticker",
        columns=["direction", "intensity", "sample_fraction"],
        values="spiked",
    )
    assert np.abs(by_ticker.corr().to_numpy() - np.eye(8)).max() < 0.06

    def collect_spiked_rows(seed: int) -> list[tuple]:
        return collect_sorted_tuples(run(bots.spike_models, seed=seed).where("spiked"))

    assert collect_spiked_rows(1) == collect_spiked_rows(1) != collect_spiked_rows(2)
