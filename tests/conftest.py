from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from blendbook.session import build_session
from blendbook.sources.files import FileSystemClient
from blendbook.sources.warehouse import Warehouse
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, data, output) -> Warehouse:
    return Warehouse(spark, data.path, output)


@pytest.fixture
def run(spark, data, output) -> Callable:
    """Run a job on the test's input tables. All jobs in a test share one output folder."""
    return lambda job, **options: job(spark, data.path, output, **options)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing, so that small inputs are spread over many tasks like large tables."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable:
    """Return a context manager that simulates a crash after a table's files are written but before they are committed."""
    original_rename = FileSystemClient.rename

    @contextmanager
    def inject_commit_failure(table: str) -> Iterator[None]:
        def failing_rename(fs: FileSystemClient, source: str, target: str) -> None:
            if f"/{table}/" in target:
                raise OSError("simulated stop")
            original_rename(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(FileSystemClient, "rename", failing_rename)
            yield

    return inject_commit_failure
