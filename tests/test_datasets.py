"""Tests for exports, warehouse mirroring and user SQL. The malicious scripts here are synthetic test data."""

import gzip
import math
from pathlib import Path

import pytest

from blendbook.operators.user_sql import ScriptValidationError, run_script
from blendbook.plans import datasets
from blendbook.session import create_literal_df
from blendbook.sources.schemas import FEATURES, TARGETS
from blendbook.sources.shards import export_tables, load_tables
from blendbook.sources.warehouse import Warehouse
from tests.support import (
    HOLDOUT_DATE,
    assert_same_rows,
    day,
    rows,
    storage_object_row,
    target_row,
    collect_sorted_tuples,
)


@pytest.fixture
def panel(data):
    data.add(
        feature_panel=[
            {
                "layer": layer,
                "obs_date": HOLDOUT_DATE,
                "ticker": f"T{n}",
                "ret_close_4w": n,
                "target_variable": 1,
            }
            for row_count, layer in enumerate(
                ("training", "evaluation", "inference"), 1
            )
            for n in range(row_count)
        ]
    )


@pytest.mark.parametrize("sharded", [True, False])
def test_csv_round_trip_preserves_edge_case_values(
    spark, tmp_path, monkeypatch, sharded
):
    monkeypatch.setattr("blendbook.sources.shards.ROWS_PER_FILE", 2)
    texts = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "back\\slash",
        "#hash",
        "NaN",
        "é",
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324, -0.0, 1e300, 1.0]
    tables = {
        "t": create_literal_df(
            spark, zip(texts, numbers), "text string, number double"
        ),
        "t_empty": create_literal_df(spark, [], "day date"),
    }
    bytes_by_table = export_tables(spark, tables, f"{tmp_path}/data", sharded)

    files = sorted(
        Path(tmp_path, "data").glob("t___*.csv.gz" if sharded else "t.csv.gz")
    )
    assert len(files) > 4 if sharded else len(files) == 1
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"text,number\n")
        for file in files
    )
    assert bytes_by_table["t"] == sum(file.stat().st_size for file in files)
    schemas = {name: df.schema for name, df in tables.items()}
    loaded_tables = load_tables(
        spark, str(tmp_path), schemas | {"absent": tables["t"].schema}
    )
    assert list(loaded_tables) == list(tables)
    for name in tables:
        assert_same_rows(rows(loaded_tables[name]), rows(tables[name]))


def test_export_writes_selected_tables_and_reports_sizes(panel, run, warehouse):
    profile_df = run(datasets.sample_data_export, tables=["d_holdout"])
    assert set(collect_sorted_tuples(profile_df, "table_name", "n_rows")) == {
        ("d_holdout", 2)
    }
    assert profile_df.count() == len(FEATURES) + 2
    assert list(
        warehouse.files.read_json(
            f"{warehouse.published('stocks', 'sample_data')}/bytes.json"
        )
    ) == ["d_holdout"]
    with pytest.raises(ValueError):
        run(datasets.sample_data_export, tables=["predictions"])


def test_mirror_overwrites_destination_table(spark, data, run, tmp_path):
    destination = Warehouse(spark, None, f"{tmp_path}/second")
    destination.replace(TARGETS.name, create_literal_df(spark, [(1,)], "leftover int"))
    data.add(targets=[target_row("A", 1), target_row("A", 1), target_row(None, None)])
    for _ in range(2):
        profile_df = run(
            datasets.warehouse_mirror,
            destination_dir=destination.output_dir,
            tables=["targets"],
        )
        assert collect_sorted_tuples(profile_df) == [("targets", 3, 4, 2, 1)]
    assert collect_sorted_tuples(destination.table(TARGETS)) == collect_sorted_tuples(
        Warehouse(spark, data.path).table(TARGETS)
    )


def test_backfill_keeps_unmapped_signals_with_null_features(panel, data, run):
    signals_csv = "Obs_Date,Ticker\n2024-03-08,S2\n2024-03-08,S2\n2024-03-08,unmapped\n2024-03-15,S2\n"
    data.add(
        storage_objects=[
            storage_object_row("raw/p_signals___0.csv", signals_csv, "platform"),
            storage_object_row(
                "raw/ticker_map___0.csv",
                "signal_ticker,price_ticker\nS2,T2\n",
                "platform",
            ),
        ]
    )
    assert collect_sorted_tuples(
        run(datasets.inference_backfill, round_date=day("2024-03-08")),
        "signal_ticker",
        "ticker",
        "ret_close_4w",
    ) == [
        ("S2", "T2", 2.0),
        ("unmapped", None, None),
    ]


def test_script_runs_per_layer_and_overwrites_previous_output(panel, run, warehouse):
    run(datasets.user_sql_layers, dataset="ann")
    script = "WITH t AS (SELECT '{a}' AS name FROM Features) SELECT name, count(*) AS n FROM t GROUP BY 1 -- done"
    assert collect_sorted_tuples(
        run(datasets.user_sql_layers, script=script, dataset="ann")
    ) == [
        ("evaluation", "{a}", 2),
        ("inference", "{a}", 3),
        ("training", "{a}", 1),
    ]
    assert collect_sorted_tuples(warehouse.table("ann.d_holdout")) == [("{a}", 2)]


def test_missing_script_returns_default_table_with_training_labels_only(panel, run):
    labels = collect_sorted_tuples(
        run(datasets.user_sql_layers, script=None), "layer", "target_variable"
    )
    assert labels == [("evaluation", None)] * 2 + [("inference", None)] * 3 + [
        ("training", 1)
    ]


@pytest.mark.parametrize(
    "script",
    [
        "SELECT id FROM features WHERE id IN (SELECT max(id) FROM features) ORDER BY id LIMIT 3;",
        "SELECT id, label FROM features JOIN (VALUES (1, 'one')) AS names(id, label) USING (id)",
        "SELECT rank() OVER (ORDER BY id) AS place, coalesce(nullif(id, 1), 0) AS other FROM features",
        "SELECT x FROM features LATERAL VIEW explode(transform(array(id), v -> v + 1)) t AS x UNION SELECT 1",
        "SELECT id, count(*) AS n FROM features GROUP BY ROLLUP (id)",
        "WITH RECURSIVE t(n) AS (SELECT id FROM features UNION ALL SELECT n + 1 FROM t WHERE n < 1) SELECT * FROM t",
        """/* a; b */ SELECT "ID" FROM features WHERE length('it''s;\\') = 6; -- done;""",
        "SELECT * FROM (SELECT id, id % 2 AS odd FROM features) PIVOT (sum(id) FOR odd IN (0, 1))",
    ],
)
def test_valid_read_only_queries_are_allowed(spark, script):
    assert not run_script(script, spark.range(3)).isEmpty()


@pytest.mark.parametrize(
    "script",
    [
        "DROP VIEW secrets",
        "SET spark.sql.ansi.enabled = false",
        "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM features",
        "WITH f AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM f",
        "SELECT 1; DROP VIEW secrets",
        "SELECT 1) UNION (SELECT 2",
        "SELECT * FROM secrets",
        "SELECT * FROM global_temp.secrets",
        "SELECT * FROM IDENTIFIER('sec' || 'rets')",
        "SELECT * FROM parquet.`{folder}`",
        "SELECT (SELECT max(target_variable) FROM parquet.`{folder}`) FROM features",
        "WITH features AS (SELECT * FROM parquet.`{folder}`) SELECT * FROM features",
        "SELECT * FROM features WHERE EXISTS (WITH t AS (SELECT * FROM parquet.`{folder}`) SELECT * FROM t)",
        "SELECT CASE WHEN id > 0 THEN (SELECT max(target_variable) FROM parquet.`{folder}`) END FROM features",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT try_reflect('java.lang.System', 'getenv', 'HOME') FROM features",
        "SELECT * FROM VALUES (java_method('java.lang.System', 'getenv', 'HOME'))",
        "SELECT '${{env:HOME}}'",
        "SELECT TRANSFORM (id) USING 'cat' AS (line) FROM features",
    ],
)
def test_scripts_with_side_effects_or_external_access_are_rejected(spark, data, script):
    secrets_df = create_literal_df(spark, [(1,)], "answer int")
    secrets_df.createOrReplaceTempView("secrets")
    secrets_df.createOrReplaceGlobalTempView("secrets")
    with pytest.raises(ScriptValidationError):
        run_script(script.format(folder=f"{data.path}/targets.parquet"), spark.range(3))
    assert spark.catalog.tableExists("secrets")
