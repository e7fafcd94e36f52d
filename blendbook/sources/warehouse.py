"""Versioned storage for the tables and published files that the jobs read and write."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import cached_property, partial, reduce
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when, xxhash64
from pyspark.sql.types import StructType

from blendbook.challenges import CHALLENGES_FILE, Challenges
from blendbook.functions.logic import all_of, all_not_null
from blendbook.session import NO_SUCCESS_FILE, create_literal_df, get_shared_folder
from blendbook.sources.files import FileSystemClient
from blendbook.sources.schemas import INPUT_TABLES, Table
from blendbook.sources.versions import (
    VERSION_NAME_PATTERN,
    ConcurrentWriteError,
    Version,
    VersionedFolder,
)

SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")
# Caps the micro-batch size while a stream processes a backlog. An interruption loses at most one batch of work.
FILES_PER_BATCH = 1000

# Selects the rows that a write overwrites, either by column values or by a DataFrame of keys.
Scope = Mapping[str, object] | DataFrame


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch, so that writes to a table are idempotent on replay."""

    stream: str
    number: int


def _table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table


def _write_and_reload(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE).partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _with_version_column(scan: DataFrame) -> DataFrame:
    """Add a `_version` column, parsed from the path of each row's source file."""
    version_number = regexp_extract(
        "_metadata.file_path", f"^.*/{VERSION_NAME_PATTERN.pattern}/", 1
    )
    return scan.withColumn("_version", version_number.cast("int"))


def _key_join_conditions(
    left: DataFrame, right: DataFrame, key: Sequence[str], nulls_match: bool
) -> list[Column]:
    return [
        left[name].eqNullSafe(right[name]) if nulls_match else left[name] == right[name]
        for name in key
    ]


class Warehouse:
    """Input tables in `data_dir`, merged on read with the jobs' writes in `output_dir`.

    The inputs are immutable: adding ten rows to a huge ledger writes only ten rows. Every write is a new
    Parquet folder that is committed atomically. Without an `output_dir`, writes go to a new folder under
    the session's shared folder, which serves as a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = (
            output_dir or f"{get_shared_folder(spark)}/blendbook-{uuid.uuid4().hex}"
        )
        self._seen: dict[str, int] = {}

    @cached_property
    def files(self) -> FileSystemClient:
        return FileSystemClient(self.spark)

    @cached_property
    def challenges(self) -> Challenges:
        """Those of the data folder's `challenges.toml`, or else the standard ones."""
        path = f"{self.data_dir}/{CHALLENGES_FILE}"
        if self.data_dir and self.files.exists(path):
            return Challenges.parse(self.files.read(path).decode())
        return Challenges.standard()

    def table(self, table: Table | str) -> DataFrame:
        """Return a snapshot of the table. Later writes don't change the returned DataFrame."""
        return self._as_of(table, self._history(table).versions())

    def stream(self, table: Table) -> DataFrame:
        """Read an input table as a stream of its incoming files and the rows that jobs add to it."""
        return self._follow(table, "append", "part").drop("sign")

    def changes(self, table: Table) -> DataFrame:
        """Like `stream`, but as a change feed with upserts: `sign` is 1 for a new row and -1 for a row it replaces."""
        return self._follow(table, "append", "upsert", "replaced")

    def exists(self, table: Table | str) -> bool:
        """Return whether the table is readable: it has a declared schema, or a job has written it."""
        return isinstance(table, Table) or bool(self._history(table).versions())

    def note(self, table: Table | str, name: str) -> object:
        """Return the latest value of `name` in the table's commit metadata, or None."""
        versions = reversed(self._history(table).versions())
        return next(
            (version.notes[name] for version in versions if name in version.notes), None
        )

    def atomically[Result](
        self, table: Table | str, operation: Callable[[], Result]
    ) -> Result:
        """Run a read-modify-write operation on a table with optimistic concurrency, retrying on write conflicts."""
        if (name := _table_name(table)) in self._seen:
            return operation()
        try:
            while True:
                self._seen[name] = self._history(table).newest()
                with suppress(ConcurrentWriteError):
                    return operation()
        finally:
            self._seen.pop(name, None)

    def append(
        self,
        table: Table | str,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        **notes,
    ) -> None:
        """Append rows to the table."""
        self._write(table, "append", rows, batch, **notes)

    def upsert(
        self,
        table: Table | str,
        rows: DataFrame,
        key: Sequence[str],
        batch: MicroBatch | None = None,
    ) -> None:
        """Insert rows, replacing existing rows with the same key. Key comparison is null-safe."""
        self.atomically(
            table, partial(self._write, table, "upsert", rows, batch, key=list(key))
        )

    def replace(
        self,
        table: Table | str,
        rows: DataFrame,
        scope: Scope | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the whole table, or only the rows matching `scope`, with `rows`.

        Unlike a dynamic partition overwrite, this clears the scope even if `rows` is empty. Returns the
        table as stored.
        """
        partitions = {name: col(name) for name in partition_by}
        self._write(
            table,
            "whole" if scope is None else "part",
            rows,
            partitions=partitions,
            scope=scope,
        )
        return self.table(table)

    def compact(
        self, table: Table | str, partitions: Mapping[str, Column] | None = None
    ) -> None:
        """Compact all versions into one, partitioned by `partitions`, so that reading the table is a plain scan again.

        Streams don't see this as a change. Concurrent writes and input files that arrive later remain visible.
        """
        versions = self._history(table).versions()
        snapshot = self._as_of(table, versions)
        notes = {"through": versions[-1].number if versions else 0}
        if self._is_input(table):
            compacted_files = {
                *snapshot.inputFiles(),
                *(self.note(table, "inputs") or ()),
            }
            notes["inputs"] = sorted(compacted_files & self._input_files(table))
        if partitions:
            snapshot = snapshot.repartitionByRange(
                *partitions.values(), xxhash64(*snapshot.columns)
            )
        self._write(table, "whole", snapshot, partitions=partitions, **notes)

    @contextmanager
    def publish(self, *path: object) -> Iterator[str]:
        """Yield a staging folder whose files, on success, supersede everything previously published under `path`."""
        publications = self._publications(path)
        staging_dir = publications.new_draft()
        yield f"{staging_dir}/published"
        publications.commit(staging_dir, "published")

    def published(self, *path: object) -> str | None:
        """Return the folder last published under `path`, or None if there is none or it was withdrawn."""
        versions = self._publications(path).versions()
        return (
            versions[-1].folder
            if versions and versions[-1].kind == "published"
            else None
        )

    def withdraw(self, *path: object) -> None:
        """Unpublish the files under `path`, if any."""
        if self.published(*path):
            publications = self._publications(path)
            publications.commit(publications.new_draft(), "withdrawn")

    def location(self, *path: object) -> str:
        """Build a path under the output folder, validating each segment to prevent path traversal."""
        for segment in path:
            if not SAFE_NAME_PATTERN.fullmatch(str(segment)):
                raise ValueError(f"{segment!r} cannot be used as the name of a folder.")
        return "/".join((self.output_dir, *map(str, path)))

    def _publications(self, path: Sequence[object]) -> VersionedFolder:
        return VersionedFolder(self.files, self.location("files", *path))

    def _history(self, table: Table | str) -> VersionedFolder:
        return VersionedFolder(self.files, self.location("tables", _table_name(table)))

    def _is_input(self, table: Table | str) -> bool:
        return bool(self.data_dir) and _table_name(table) in INPUT_TABLES

    def _input(self, table: Table | str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[_table_name(table)].ddl).parquet(
            f"{self.data_dir}/{_table_name(table)}.parquet"
        )

    def _input_files(self, table: Table | str) -> set[str]:
        return set(self._input(table).inputFiles())

    def _follow(self, table: Table, *subfolders: str) -> DataFrame:
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        # The braces make the path a glob, which the file source accepts for either a folder or a single file.
        input_stream = reader.parquet(
            f"{self.data_dir}/{{{table.name}}}.parquet"
        ).withColumn("sign", lit(1))
        sign = when(col("_metadata.file_path").rlike("/replaced/[^/]+$"), -1).otherwise(
            1
        )
        return input_stream.unionByName(
            reader.parquet(self._history(table).pattern(*subfolders)).withColumn(
                "sign", sign
            )
        )

    def _has_taken(self, table: Table | str, batch: MicroBatch) -> bool:
        committed = (
            version.notes["batch"]
            for version in reversed(self._history(table).versions())
        )
        return (
            next(
                (
                    batch_id
                    for stream, batch_id in filter(None, committed)
                    if stream == batch.stream
                ),
                -1,
            )
            >= batch.number
        )

    def _write(
        self,
        table: Table | str,
        kind: str,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        partitions: Mapping[str, Column] | None = None,
        scope: Scope | None = None,
        **notes,
    ) -> None:
        if batch and self._has_taken(table, batch):
            return
        if isinstance(table, Table):
            rows = rows.select(*table.typed_columns())
        name = _table_name(table)
        history = self._history(table)
        partitions = dict(partitions or {})
        staging_dir = history.new_draft()
        staged_rows = _write_and_reload(
            rows.withColumns(partitions), f"{staging_dir}/{kind}", list(partitions)
        )
        if (
            kind in ("append", "upsert")
            and self.exists(table)
            and staged_rows.isEmpty()
        ):
            self.files.discard(staging_dir)
            return
        if kind == "upsert" and self._is_input(table):
            existing_rows = self.table(table)
            join_conditions = _key_join_conditions(
                existing_rows, staged_rows, notes["key"], nulls_match=True
            )
            _write_and_reload(
                existing_rows.join(staged_rows, join_conditions, "semi"),
                f"{staging_dir}/replaced",
            )
        if partitions:
            notes["partitions"] = list(partitions)
        if isinstance(scope, DataFrame):
            notes["scope_schema"] = _write_and_reload(
                scope, f"{staging_dir}/scope"
            ).schema.jsonValue()
        elif scope is not None:
            notes["scope"] = scope
        number = history.commit(
            staging_dir,
            kind,
            self._seen.get(name),
            schema=rows.schema.jsonValue(),
            batch=batch,
            **notes,
        )
        if name in self._seen:
            self._seen[name] = number

    def _as_of(self, table: Table | str, versions: list[Version]) -> DataFrame:
        """Rebuild the table from the full snapshot that covers the most versions, applying later writes on top."""
        base, covered_through = None, -1
        for version in takewhile(
            lambda version: version.number > covered_through, reversed(versions)
        ):
            if (
                version.kind == "whole"
                and (through := version.notes.get("through", version.number))
                > covered_through
            ):
                base, covered_through = version, through
        rows = self._whole(table, base) if base else self._initial(table, versions)
        deltas = [
            version
            for version in versions
            if version.number > covered_through and version.kind != "whole"
        ]

        def get_merge_fn(
            version: Version,
        ) -> Callable[[DataFrame, list[Version]], DataFrame]:
            return (
                self._replaced_by_values
                if "scope" in version.notes
                else self._replaced_by_keys
            )

        for merge_fn, group in groupby(deltas, key=get_merge_fn):
            rows = merge_fn(rows, list(group))
        return rows

    def _initial(self, table: Table | str, versions: list[Version]) -> DataFrame:
        if self._is_input(table):
            return self._input(table)
        if isinstance(table, Table):
            return create_literal_df(self.spark, [], table.ddl)
        if versions:
            return self._scan(versions[:1]).limit(0)
        raise LookupError(
            f"No job has written the table {table!r} to {self.output_dir}."
        )

    def _scan(self, versions: list[Version]) -> DataFrame:
        schema = StructType.fromJson(versions[-1].notes["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(*(version.folder for version in versions))
            .select(*schema.names)
        )

    def _whole(self, table: Table | str, version: Version) -> DataFrame:
        """Read a full snapshot: an overwritten table, or a compacted one plus the input files added since."""
        rows = self._scan([version])
        compacted_files = version.notes.get("inputs")
        new_files = (
            self._input_files(table) - {*compacted_files}
            if compacted_files is not None and self._is_input(table)
            else ()
        )
        return (
            rows.unionByName(
                self.spark.read.schema(rows.schema).parquet(*map(unquote, new_files))
            )
            if new_files
            else rows
        )

    def _replaced_by_values(
        self, rows: DataFrame, versions: list[Version]
    ) -> DataFrame:
        for version in versions:
            in_scope = all_of(
                col(name).eqNullSafe(value)
                for name, value in version.notes["scope"].items()
            )
            rows = rows.filter(~in_scope).unionByName(self._scan([version]))
        return rows

    def _replaced_by_keys(self, rows: DataFrame, versions: list[Version]) -> DataFrame:
        """Apply any number of appends, upserts and overwrites, with one anti join per write kind and key schema.

        Every submission produces such a write. A row is kept unless a later version has its key in scope. The scope
        of an upsert is the keys of its own rows, and an append has none. A write skips the joins that have no later
        scope, and its null-key rows skip the first join that has one, if that join is for an overwrite.
        """
        scope_folders = defaultdict(list)
        latest_versions = {}
        for version in versions:
            if schema := version.notes.get("scope_schema"):
                key_schema = StructType.fromJson(schema).toNullable()
                folder = f"{version.path}/scope"
            elif version.kind == "upsert":
                table_schema = StructType.fromJson(version.notes["schema"]).toNullable()
                key_schema = StructType(
                    [table_schema[name] for name in version.notes["key"]]
                )
                folder = version.folder
            else:
                continue
            scope_folders[version.kind, key_schema].append(folder)
            latest_versions[version.kind, key_schema] = version.number
        if not scope_folders:
            return rows.unionByName(self._scan(versions))
        rows = rows.withColumn("_version", lit(0))
        for (kind, schema), latest_version in sorted(
            latest_versions.items(), key=itemgetter(1)
        ):
            scans = self._numbered_scans(
                [version for version in versions if version.number < latest_version]
            )
            versions, null_key_scans = [
                version for version in versions if version.number >= latest_version
            ], []
            if kind != "upsert":
                has_key = all_not_null(*schema.names)
                scans, null_key_scans = (
                    [scan.filter(predicate) for scan in scans]
                    for predicate in (has_key, ~has_key)
                )
            rows = reduce(DataFrame.unionByName, scans, rows)
            scopes = _with_version_column(
                self.spark.read.schema(schema).parquet(*scope_folders[kind, schema])
            )
            join_conditions = _key_join_conditions(
                rows, scopes, schema.names, nulls_match=kind == "upsert"
            )
            rows = rows.join(
                scopes,
                [*join_conditions, rows["_version"] < scopes["_version"]],
                "anti",
            )
            rows = reduce(DataFrame.unionByName, null_key_scans, rows)
        return reduce(DataFrame.unionByName, self._numbered_scans(versions), rows).drop(
            "_version"
        )

    def _numbered_scans(self, versions: list[Version]) -> list[DataFrame]:
        """Read the given versions as DataFrames with a `_version` column."""
        scan_groups = defaultdict(list)
        for version in versions:
            # Partition discovery handles one root folder at a time; unpartitioned writes share a single scan.
            scan_groups[
                version.number if "partitions" in version.notes else None
            ].append(version)
        return [
            (
                _with_version_column(self._scan(group))
                if group[1:]
                else self._scan(group).withColumn("_version", lit(group[0].number))
            )
            for group in scan_groups.values()
        ]
