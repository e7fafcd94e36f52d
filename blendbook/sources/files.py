"""Small-file I/O and folder listing on any file system that Spark can access."""

import json
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

APPLICATION_FOLDER = f"blendbook-scratch-{uuid.uuid4().hex}"


def resolve_arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path. Both can be serialized for use in tasks."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else location)


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers don't provide."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._config = spark._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def _open(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._config), path

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI (scheme and absolute path), which resolves identically on every node."""
        hadoop_fs, path = self._open(location)
        return hadoop_fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        hadoop_fs, path = self._open(location)
        return hadoop_fs.exists(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
        hadoop_fs, path = self._open(folder)
        if not hadoop_fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in hadoop_fs.listStatus(path)
        )

    def size(self, location: str) -> int:
        hadoop_fs, path = self._open(location)
        return hadoop_fs.getFileStatus(path).getLen()

    def read(self, location: str) -> bytes:
        hadoop_fs, path = self._open(location)
        stream = hadoop_fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, location: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        hadoop_fs, path = self._open(location)
        stream = hadoop_fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, location: str) -> dict:
        return json.loads(self.read(location))

    def create_json(self, location: str, document: dict) -> None:
        self.create(location, json.dumps(document, default=str).encode())

    def application_folder(self, parent: str) -> str:
        """Get or create this application's scratch folder under `parent`. It is deleted on application exit."""
        hadoop_fs, path = self._open(f"{parent}/{APPLICATION_FOLDER}")
        if not hadoop_fs.exists(path) and hadoop_fs.mkdirs(path):
            hadoop_fs.deleteOnExit(path)
        return f"{parent}/{APPLICATION_FOLDER}"

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named subfolder of `parent`."""
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        hadoop_fs, path = self._open(folder)
        hadoop_fs.mkdirs(path)
        self._own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder created by this client's `new_folder`. Raises KeyError for any other folder."""
        self._own_folders.remove(folder)
        hadoop_fs, path = self._open(folder)
        hadoop_fs.delete(path, True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting. If two folder renames race for a target, only one succeeds."""
        hadoop_fs, target_path = self._open(target)
        if hadoop_fs.exists(target_path):
            raise FileExistsError(target)
        source_path = self._path(source)
        if not hadoop_fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {source} to {target}.")
        # If a folder was created at the target after the check above, Hadoop moves the source into it. Roll that back.
        if hadoop_fs.exists(
            nested_path := self._path(target_path, source_path.getName())
        ):
            hadoop_fs.rename(nested_path, source_path)
            raise FileExistsError(target)
