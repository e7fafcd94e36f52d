"""SparkSession setup and execution helpers shared by all jobs."""

import pickle
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blendbook.sources.files import FileSystemClient

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # User scripts run concurrently, each in its own scheduler pool.
    "spark.scheduler.mode": "FAIR",
    # Replace the executor if a user script's task ignores cancellation.
    "spark.task.reaper.enabled": "true",
    "spark.task.reaper.killTimeout": "2m",
    # Iterative jobs plan many small queries. These three settings speed up plan building and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state never expires, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_ACTIONS = 8
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("blendbook").config(
        map={**SESSION_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="blendbook-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to parallelize stages that are expensive for their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when its `scratch_scope` (or the application) exits."""
    root = _scope.get() or FileSystemClient(spark).application_folder(
        get_shared_folder(spark)
    )
    return f"{root}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics. These let it choose
    between a broadcast join and a shuffle join before the other side has been shuffled.
    """
    folder = folder or new_scratch_folder(df.sparkSession)
    df.write.options(**NO_SUCCESS_FILE).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch data that this thread materializes inside the block when the block exits.

    Yields a function that materializes a DataFrame outside the scope, so that it survives the cleanup.
    """
    fs_client = FileSystemClient(spark)
    results_folder = new_scratch_folder(spark)
    scope_folder = fs_client.new_folder(
        fs_client.application_folder(get_shared_folder(spark))
    )
    token = _scope.set(scope_folder)
    try:
        yield lambda df: materialize(df, f"{results_folder}/{uuid.uuid4().hex}")
    finally:
        _scope.reset(token)
        fs_client.discard(scope_folder)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that scanning it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once, thread_name_prefix="blendbook") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is pickled by value. Each Python worker deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
