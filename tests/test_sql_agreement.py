"""Test that every job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from blendbook.__main__ import discover_jobs
from blendbook.operators.mixture import NoTargetsError
from blendbook.sources.schemas import INPUT_TABLES, WAREHOUSE_JOBS
from tests.support import DataFolder, assert_same_rows, rows, sample_dir, run_duckdb_sql

JOBS = discover_jobs()
SQL_MODULES = {
    name: import_module(module)
    for name, job in JOBS.items()
    if find_spec(module := f"{job.__module__}_sql")
}
SQL_BY_JOB = {name: getattr(SQL_MODULES.get(name), name.upper(), None) for name in JOBS}
JOBS_WITH_SQL = [name for name in JOBS if SQL_BY_JOB[name]]
JOBS_THAT_NEED_TARGETS = (
    "inference_round",
    "prize_round",
    "bot_ensemble",
    "competition_cycle",
)


@pytest.fixture(scope="module")
def roughened_dir(tmp_path_factory) -> str:
    """Copy the sample tables, injecting nulls into nullable columns and duplicate rows into tables without a key."""
    output_dir = tmp_path_factory.mktemp("roughened")
    rng = np.random.default_rng(7)
    for name, table in INPUT_TABLES.items():
        arrow_table = pq.read_table(Path(sample_dir("sf0.01"), f"{name}.parquet"))
        row_indices = np.arange(len(arrow_table))
        # Rows of the same warehouse job are always identical, so they must share a null mask.
        mask_indices = (
            np.unique(arrow_table["job_id"], return_inverse=True)[1]
            if table is WAREHOUSE_JOBS
            else row_indices
        )
        for column in table.optional:
            with_nulls = arrow_table[column].take(
                pa.array(
                    row_indices, mask=rng.random(len(arrow_table))[mask_indices] < 0.04
                )
            )
            arrow_table = arrow_table.set_column(
                arrow_table.column_names.index(column), column, with_nulls
            )
        if not table.key:
            row_indices = np.append(
                row_indices, rng.choice(row_indices, len(arrow_table) // 10)
            )
        pq.write_table(
            arrow_table.take(rng.permutation(row_indices)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("empty")).path


def start_jobs(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the job for each selected test that uses the calling fixture. Jobs are small, so they run concurrently."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        job_names = [test.callspec.params["name"] for test in tests]
        yield {
            name: pool.submit(lambda job: rows(job(spark, data_dir)), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark):
    yield from start_jobs(request, spark, sample_dir("sf0.001"))


@pytest.fixture(scope="module")
def on_damaged_tables(request, spark, roughened_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield from start_jobs(request, session, roughened_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    yield from start_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    assert_same_rows(
        on_sample_tables[name].result(),
        run_duckdb_sql(SQL_BY_JOB[name], sample_dir("sf0.001")),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_dirty_data_without_auto_broadcast_in_non_utc_time_zone(
    on_damaged_tables, roughened_dir, name
):
    expected = run_duckdb_sql(SQL_BY_JOB[name], roughened_dir)
    assert expected
    assert_same_rows(on_damaged_tables[name].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_THAT_NEED_TARGETS]
)
def test_handles_empty_tables(on_empty_tables, empty_dir, name):
    result = on_empty_tables[name].result()
    if SQL_BY_JOB[name]:
        assert_same_rows(result, run_duckdb_sql(SQL_BY_JOB[name], empty_dir))
    else:
        assert len(result) == (name == "submission_job")


@pytest.mark.parametrize("name", JOBS_THAT_NEED_TARGETS)
def test_fit_without_targets_raises(on_empty_tables, name):
    with pytest.raises(NoTargetsError):
        on_empty_tables[name].result()
