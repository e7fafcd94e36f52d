"""Test batch execution of all users' scripts and models against a per-user DuckDB and NumPy reference.

The invalid scripts and models here are synthetic test data.
"""

import math
import time
from datetime import timedelta
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from blendbook.plans import all_users, cycle, ensembles, rounds, rounds_sql
from blendbook.sources.schemas import FEATURES, LEDGER, MODELS, PREDICTIONS
from tests.support import (
    add_active_users,
    assert_same_rows,
    day,
    read_json_documents,
    live_prediction,
    rows,
    sample_dir,
    run_duckdb_sql,
    target_row,
    collect_sorted_tuples,
)
from tests.test_mixture import assert_optimal

OPEN_ROUND = day("2024-06-28")
LAST_ROUND = day("2024-06-21")
KEY = ["obs_date", "ticker"]


def sigmoid(scores):
    return (1 + np.tanh(scores / 2)) / 2


class PerUserRunner:
    """Reference implementation that runs each submission in the sample tables independently."""

    def __init__(self, scale: str):
        self.path = sample_dir(scale)
        scripts, models = (
            run_duckdb_sql(f"FROM {name}", self.path)
            for name in ("user_scripts", "saved_models")
        )
        self.scripts = {
            (row["challenge"], row["user_id"]): row["script"] for row in scripts
        }
        self.models = {(row["challenge"], row["user_id"]): row for row in models}
        self.targets = pd.read_parquet(f"{self.path}/targets.parquet").query(
            "target_variable in (0, 1)"
        )
        self._output = cache(self._output)

    def _output(self, script: str, condition: str) -> pd.DataFrame | None:
        with duckdb.connect() as connection:
            source = f"'{self.path}/feature_panel.parquet' WHERE {condition}"
            connection.execute(
                f"CREATE VIEW panel AS SELECT {', '.join([*KEY, *FEATURES])} FROM {source}"
            )
            try:
                (statement,) = connection.extract_statements(script)
                output = pa.table(connection.sql(statement.query))
            except (duckdb.Error, ValueError, OSError):
                return None
        output = output.to_pandas().rename(columns=str.lower)
        return output if {*KEY} <= {*output.columns} else None

    def output(self, entry_key: tuple, condition: str) -> pd.DataFrame | None:
        return self._output(
            self.scripts.get(entry_key, "SELECT * FROM panel"), condition
        )

    def status(self, entry_key: tuple, *outputs: pd.DataFrame | None) -> str:
        if any(output is None for output in outputs):
            return "sql_failed"
        model = self.models.get(entry_key)
        if not model or model["kind"] not in ("logistic", "centred"):
            return "model_failed"
        if model["terms"] is None or None in model["terms"]:
            return "model_failed"
        params = [
            model["intercept"],
            *(
                n
                for term in model["terms"]
                for n in (term["weight"], term["split"] or 0)
            ),
        ]
        has_features = {(term["feature"] or "").lower() for term in model["terms"]} <= {
            *outputs[0].select_dtypes("number")
        }
        return (
            "ok"
            if has_features and np.isfinite(np.array(params, float)).all()
            else "model_failed"
        )

    def inputs(self, entry_key: tuple, output: pd.DataFrame) -> np.ndarray:
        columns = [np.ones(len(output))]
        for term in self.models[entry_key]["terms"]:
            values = np.nan_to_num(
                output[term["feature"].lower()].to_numpy(float),
                nan=0,
                posinf=0,
                neginf=0,
            )
            columns.append(values if term["split"] is None else values > term["split"])
        return np.column_stack(columns)

    def predictions(
        self, entry_key: tuple, output: pd.DataFrame, weights: np.ndarray | None = None
    ) -> pd.DataFrame:
        model = self.models[entry_key]
        weights = (
            [model["intercept"], *(term["weight"] for term in model["terms"])]
            if weights is None
            else weights
        )
        scores = pd.Series(self.inputs(entry_key, output) @ weights)
        if model["kind"] == "centred":
            scores -= scores.groupby(output["obs_date"].astype(str)).transform("mean")
        return output[KEY].assign(pred=sigmoid(scores))

    def pairs(self, challenge: str, output: pd.DataFrame) -> pd.DataFrame:
        return output.merge(
            self.targets[self.targets["challenge"] == challenge].dropna(), on=KEY
        )


@pytest.fixture(scope="module")
def sample() -> PerUserRunner:
    return PerUserRunner("sf0.01")


def saved_model(user_id: str, *terms: tuple, kind: str = "logistic") -> dict:
    term_structs = [
        term and dict(zip(("feature", "split", "weight"), term)) for term in terms
    ]
    return {
        "user_id": user_id,
        "challenge": "stocks",
        "kind": kind,
        "intercept": 0.0,
        "terms": term_structs,
    }


def script(user_id: str, sql: str) -> dict:
    return {"user_id": user_id, "challenge": "stocks", "script": sql}


def test_competition_cycle_weights_new_predictions_and_pays_prizes_once(
    spark, sample, output, warehouse
):
    report = pd.DataFrame(
        rows(cycle.competition_cycle(spark, sample.path, output))
    ).set_index("user_id", drop=False)
    active_entries = run_duckdb_sql(
        f"WITH {rounds_sql.ENTRIES_CTE} FROM entries WHERE active AND challenge = 'stocks'",
        sample.path,
    )

    def build_prediction_matrix(users, condition: str) -> pd.DataFrame:
        outputs = {
            ("stocks", user): sample.output(("stocks", user), condition)
            for user in users
        }
        valid_keys = [
            key
            for key, user_output in outputs.items()
            if sample.status(key, user_output) == "ok"
        ]
        long_df = pd.concat(
            sample.predictions(key, outputs[key]).assign(user_id=key[1])
            for key in valid_keys
        )
        return long_df.dropna().pivot_table("pred", KEY, "user_id")

    holdout = build_prediction_matrix(
        [row["user_id"] for row in active_entries], "layer = 'evaluation'"
    )
    live = build_prediction_matrix(
        holdout.columns, f"layer = 'inference' AND obs_date = '{LAST_ROUND}'"
    )
    assert report["n_holdout"].to_dict() == holdout.count().to_dict()
    assert (
        report["n_delivered"].to_dict()
        == live.count().reindex(report.index, fill_value=0).to_dict()
    )
    for preds, weight_col, loss_col in (holdout, "blend_weight", "fit_loss"), (
        live,
        "prize_weight",
        "prize_loss",
    ):
        dates = preds.index.get_level_values(0)
        targets = sample.targets.dropna(subset="obs_date")
        labels = targets[
            (targets["challenge"] == "stocks")
            & targets["obs_date"].between(dates.min(), dates.max())
        ]
        filled_preds = labels.join(preds, on=KEY)[preds.columns].fillna(0.5)
        fit_rows = (
            report.assign(weight=report[weight_col], fit_loss=report[loss_col])
            .loc[preds.columns]
            .to_dict("records")
        )
        assert_optimal(
            fit_rows,
            filled_preds.where(
                labels["target_variable"] == 1, 1 - filled_preds, axis=0
            ),
        )
    blended_preds = live.fillna(0) @ report["blend_weight"][live.columns]
    assert report["blend_mean"].tolist() == pytest.approx(
        [blended_preds.mean()] * len(report)
    )
    assert (
        report["prize"].astype(float) - 50 * report["prize_weight"]
    ).abs().max() <= 0.005

    assert_same_rows(
        rows(cycle.competition_cycle(spark, sample.path, output)),
        report.to_dict("records"),
    )
    assert collect_sorted_tuples(
        warehouse.table(LEDGER), "user_id", "amount"
    ) == sorted(report["prize"][live.columns].items())


def test_user_failures_do_not_block_or_delay_other_users(data, run, warehouse):
    slow_sql = """SELECT max(obs_date) AS obs_date, max(sha2(repeat(string(n), 100000{}), 256)) AS ticker, 1 AS x
                 FROM (SELECT /*+ REPARTITION(1) */ obs_date, explode(sequence(1, 500000)) AS n FROM panel)"""
    script_cases = {
        "scripted": (
            """SELECT obs_date, Ticker, 1 - ret_open_1w AS "X", ';' AS s FROM PANEL; -- drop;""",
            "ok",
        ),
        "empty": ("SELECT *, 1 AS x FROM panel WHERE false", "ok"),
        "text column": ("SELECT *, '1' AS x FROM panel", "model_failed"),
        "blank": (" ", "sql_failed"),
        "writes": ("DROP TABLE panel", "sql_failed"),
        "wants labels": (
            "SELECT obs_date, ticker, target_variable AS x FROM panel",
            "sql_failed",
        ),
        "raises": (
            "SELECT obs_date, ticker, 1 / ret_open_1w AS x FROM panel",
            "sql_failed",
        ),
        "raises in text": (
            "SELECT *, 1 AS x, string(int(ticker)) AS remark FROM panel",
            "sql_failed",
        ),
        "twice": ("SELECT obs_date, ticker, 1 AS x, 2 AS X FROM panel", "sql_failed"),
        "undated": (
            "SELECT string(obs_date) AS obs_date, ticker, 1 AS x FROM panel",
            "sql_failed",
        ),
        **{f"endless {n}": (slow_sql.format(n), "timeout") for n in range(3)},
    }
    invalid_models = [
        saved_model("null term", None),
        saved_model("null weight", ("ret_open_1w", None, None)),
        saved_model("infinite split", ("ret_open_1w", math.inf, 1.0)),
        saved_model("forest", kind="forest"),
    ]
    failing_users = ["nothing saved", *(model["user_id"] for model in invalid_models)]
    add_active_users(data, [*script_cases, *failing_users, "centred", "no terms"])
    data.add(
        user_scripts=[script(user, sql) for user, (sql, _) in script_cases.items()],
        saved_models=[
            *(saved_model(user, ("x", None, 2.0)) for user in script_cases),
            *invalid_models,
            saved_model(
                "centred",
                ("RET_OPEN_1W", 0.0, 3.0),
                ("ret_open_1w", None, 2.0),
                kind="centred",
            ),
            saved_model("no terms"),
            saved_model("inactive"),
        ],
        feature_panel=[
            {
                "layer": "inference",
                "obs_date": date,
                "ticker": f"T{n}",
                "ret_open_1w": n / 2,
            }
            for date in (OPEN_ROUND, LAST_ROUND)
            for n in range(2)
        ],
        predictions=[
            live_prediction("raises", "T0", 0.1, date)
            for date in (OPEN_ROUND, LAST_ROUND)
        ],
    )
    status_by_user = dict(
        collect_sorted_tuples(
            run(all_users.inference_all_users, time_limit=timedelta(seconds=20)),
            "user_id",
            "status",
        )
    )
    assert status_by_user == (
        {user: status for user, (_, status) in script_cases.items()}
        | dict.fromkeys(failing_users, "model_failed")
        | {"centred": "ok", "no terms": "ok"}
    )
    assert collect_sorted_tuples(
        warehouse.table(PREDICTIONS), "user_id", "ticker", "pred"
    ) == [
        ("centred", "T0", pytest.approx(sigmoid(-2))),
        ("centred", "T1", pytest.approx(sigmoid(2))),
        ("no terms", "T0", 0.5),
        ("no terms", "T1", 0.5),
        ("raises", "T0", 0.1),
        ("scripted", "T0", pytest.approx(sigmoid(2))),
        ("scripted", "T1", pytest.approx(sigmoid(1))),
    ]
    pending_users = {
        user
        for (user,) in collect_sorted_tuples(
            run(rounds.pending_inference_jobs), "user_id"
        )
    }
    assert pending_users == status_by_user.keys() - {"centred", "no terms", "scripted"}


def test_trained_models_are_eligible_for_metamodel_fit_until_retraining_fails(
    data, run, warehouse
):
    layer_dates = {"training": day("2024-01-05"), "evaluation": day("2024-03-08")}
    data.add(
        user_registry=[{"user_id": user} for user in ("ann", "bob")],
        saved_models=[
            saved_model(user, ("ret_open_1w", None, -9.0)) for user in ("ann", "bob")
        ],
        user_scripts=[script("bob", "SELECT * FROM panel WHERE ret_open_1w > 0")],
        feature_panel=[
            {
                "layer": layer,
                "obs_date": date,
                "ticker": f"T{n}",
                "ret_open_1w": n - 4.5,
            }
            for layer, date in layer_dates.items()
            for n in range(10)
        ],
        targets=[
            target_row(f"T{n}", int(n > 4), date)
            for date in layer_dates.values()
            for n in range(10)
        ],
    )
    assert collect_sorted_tuples(
        run(all_users.train_all_users), "user_id", "status", "n_train"
    ) == [
        ("ann", "ok", 10),
        ("bob", "untrainable", None),
    ]
    assert [
        row["terms"][0]["weight"] > 0
        for row in rows(warehouse.table(MODELS).orderBy("user_id"))
    ] == [True, False]
    for job in rounds.eligible_users, ensembles.metamodel_fit:
        assert collect_sorted_tuples(run(job), "user_id") == [("ann",)]
    reports_dir = warehouse.published("training")
    assert read_json_documents(f"{reports_dir}/certificates") == [
        {"user_id": "ann", "certified": True}
    ]
    assert read_json_documents(f"{reports_dir}/issues")[0]["process"] == {
        "untrainable": False
    }

    data.add(user_scripts=[script("ann", "SELEC")])
    assert collect_sorted_tuples(run(all_users.train_all_users), "status") == [
        ("sql_failed",),
        ("untrainable",),
    ]
    assert (
        run(rounds.eligible_users).isEmpty() and warehouse.table(PREDICTIONS).isEmpty()
    )
