from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from blendbook.session import (
    create_literal_df,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from blendbook.sources.schemas import LEDGER, POOLS
from blendbook.sources.warehouse import MicroBatch, Warehouse
from tests.support import ledger_row, day, collect_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *values: create_literal_df(spark, values, "key string, value int")


def test_writes_apply_in_order(warehouse, pairs):
    warehouse.append("t", pairs(("a", 1), ("b", 1)))
    warehouse.upsert("t", pairs(("a", 9), ("c", 2)), ["key"])
    warehouse.upsert("t", pairs(("a", 3)), ["key"])
    warehouse.append("t", pairs(("d", 4)))
    snapshot_df = warehouse.table("t")
    warehouse.replace("t", pairs(("z", 0)))
    assert collect_sorted_tuples(snapshot_df) == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
        ("d", 4),
    ]
    assert collect_sorted_tuples(warehouse.table("t")) == [("z", 0)]


def test_upsert_replaces_only_earlier_rows_with_matching_keys(warehouse, pairs):
    warehouse.replace("t", pairs(("a", 0), ("b", 0)))
    warehouse.append("t", pairs(("a", 1), ("a", 2), (None, 3), (None, 4)))
    warehouse.upsert("t", pairs(("b", 5)), ["key"])
    warehouse.append("t", pairs(("b", 6)))
    expected = Counter(
        [("a", 0), ("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5), ("b", 6)]
    )
    assert Counter(collect_sorted_tuples(warehouse.table("t"))) == expected
    warehouse.compact("t")
    assert Counter(collect_sorted_tuples(warehouse.table("t"))) == expected


def test_upserts_can_use_different_key_columns(warehouse, pairs):
    warehouse.replace("t", pairs(("a", 0), ("b", 1), ("c", 2)))
    warehouse.upsert("t", pairs(("a", 1)), ["key"])
    warehouse.upsert("t", pairs(("d", 2)), ["value"])
    assert collect_sorted_tuples(warehouse.table("t")) == [("a", 1), ("b", 1), ("d", 2)]


def test_upsert_is_null_safe_before_and_after_compaction(warehouse, pairs):
    for value in range(3):
        warehouse.upsert("t", pairs((None, value)), ["key"])
        assert collect_sorted_tuples(warehouse.table("t")) == [(None, value)]
        if value == 1:
            warehouse.compact("t")


def test_writes_overlay_input_tables_without_modifying_source_files(
    spark, data, warehouse
):
    data.add(user_transactions=[ledger_row("old", "1")])
    original_paths = sorted(Path(data.path).rglob("*"))
    warehouse.append(LEDGER, warehouse.table(LEDGER).replace("old", "new"))
    assert collect_sorted_tuples(warehouse.table(LEDGER), "workflow_id") == [
        ("new",),
        ("old",),
    ]
    assert sorted(Path(data.path).rglob("*")) == original_paths
    assert Warehouse(spark, data.path).table(LEDGER).count() == 1


def test_scoped_replace_with_empty_df_deletes_matching_rows(spark, warehouse):
    df = create_literal_df(
        spark,
        [(day("2024-01-05"), 1), (day("2024-01-12"), 2), (None, 3)],
        "day date, value int",
    )
    warehouse.replace("t", df, partition_by=["day"])
    result_df = warehouse.replace(
        "t", df.limit(0), scope={"day": day("2024-01-05")}, partition_by=["day"]
    )
    assert collect_sorted_tuples(result_df) == [(None, 3), (day("2024-01-12"), 2)]


def test_scoped_replaces_use_one_anti_join_per_set_of_scope_columns(
    spark, tmp_path, pairs
):
    # An ancestor directory with a version-like name must not be parsed as a table version.
    warehouse = Warehouse(spark, None, str(tmp_path / "v000000099" / "output"))
    expected = [(None, 0), ("a", 0), ("b", 0), ("kept", 9)]
    warehouse.replace("t", pairs(*expected))
    writes = [
        ("key", "a", [("a", 1), ("a", 2)]),
        (None, None, [("a", 3), ("b", 3)]),
        ("value", 2, [("c", 2)]),
        ("key", "b", []),
        ("key", "c", [("c", 4)]),
        (None, None, [("b", 2), ("c", 5)]),
        ("key", "d", [("d", 6)]),
    ]
    for scope_column, scope_value, new_rows in writes:
        if scope_column:
            scope_df = create_literal_df(
                spark, [(scope_value,)], pairs().select(scope_column).schema
            )
            warehouse.replace(
                "t",
                pairs(*new_rows),
                scope_df,
                partition_by=["value"] * (scope_value == "c"),
            )
        else:
            warehouse.append("t", pairs(*new_rows))
        expected = [
            row for row in expected if not (scope_column and scope_value in row)
        ] + new_rows
    result_df = warehouse.table("t")
    assert Counter(collect_sorted_tuples(result_df)) == Counter(expected)
    assert (
        result_df._jdf.queryExecution().analyzed().toString().count("Join LeftAnti")
        == 2
    )


def test_uncommitted_write_is_not_visible(warehouse, pairs, stop_before_commit):
    warehouse.append("t", pairs(("a", 1)))
    with stop_before_commit("t"):
        warehouse.replace("t", pairs(("b", 2)))
    assert collect_sorted_tuples(warehouse.table("t")) == [("a", 1)]


def test_micro_batch_replay_is_idempotent_per_stream(warehouse, pairs):
    for stream, batch_id in [
        ("one", 0),
        ("other", 0),
        ("one", 0),
        ("one", 1),
        ("one", 1),
    ]:
        warehouse.append("t", pairs((stream, batch_id)), MicroBatch(stream, batch_id))
    assert collect_sorted_tuples(warehouse.table("t")) == [
        ("one", 0),
        ("one", 1),
        ("other", 0),
    ]


def test_missing_table_is_empty_if_declared_and_raises_otherwise(warehouse):
    assert warehouse.table(POOLS).columns == list(POOLS.columns)
    with pytest.raises(LookupError):
        warehouse.table("unheard_of")


def test_publish_replaces_previous_version_and_can_be_withdrawn(warehouse):
    for name in ("first", "second"):
        with warehouse.publish("reports") as publish_dir:
            warehouse.files.create(f"{publish_dir}/{name}", b"")
    assert [
        path.name for path in Path(warehouse.published("reports")).glob("[a-z]*")
    ] == ["second"]
    warehouse.withdraw("reports")
    assert warehouse.published("reports") is None


@pytest.mark.parametrize("name", ["..", "a/b", "", "*", "/root"])
def test_location_rejects_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.location("files", name)


def test_dry_run_writes_under_configured_shared_folder(spark):
    assert Warehouse(spark, None).output_dir.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_spark = SimpleNamespace(
        sparkContext=stub_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    def materialize_to_file(df) -> Path:
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    outer_file = materialize_to_file(spark.range(1))
    with scratch_scope(spark) as retain:
        scratch_file = materialize_to_file(spark.range(1))
        result_df = retain(spark.range(3))
        assert scratch_file.exists()
    assert outer_file.exists() and not scratch_file.exists()
    assert result_df.count() == 3


def test_atomically_retries_on_write_conflict(spark, warehouse, output, pairs):
    warehouse.append("t", pairs(("start", 0)))

    def append_row_count() -> None:
        count = warehouse.table("t").count()
        if count == 1:
            Warehouse(spark, None, output).append("t", pairs(("other", 0)))
        warehouse.append("t", pairs(("counted", count)))

    warehouse.atomically("t", append_row_count)
    assert collect_sorted_tuples(warehouse.table("t")) == [
        ("counted", 2),
        ("other", 0),
        ("start", 0),
    ]


def test_compaction_preserves_concurrent_writes_and_includes_each_input_file_once(
    spark, data, warehouse, output, monkeypatch
):
    original_write = warehouse._write
    other_warehouse = Warehouse(spark, data.path, output)

    def write_after_concurrent_append(*args, **kwargs) -> None:
        other_warehouse.append(
            LEDGER, other_warehouse.table(LEDGER).replace("first", "meanwhile")
        )
        original_write(*args, **kwargs)

    data.add(user_transactions=[ledger_row("first", "1")])
    monkeypatch.setattr(warehouse, "_write", write_after_concurrent_append)
    warehouse.compact(LEDGER)
    data.add(user_transactions=[ledger_row("later", "1")])
    for _ in range(2):
        assert collect_sorted_tuples(other_warehouse.table(LEDGER), "workflow_id") == [
            ("first",),
            ("later",),
            ("meanwhile",),
        ]
        other_warehouse.compact(LEDGER)


def test_discard_rejects_unowned_directories(warehouse, tmp_path):
    with pytest.raises(KeyError):
        warehouse.files.discard(str(tmp_path))
