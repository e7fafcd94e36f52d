"""Versioned output folders, which let a job replace earlier output without deleting it."""

import re
from functools import cached_property

from blendbook.sources.files import FileSystemClient

METADATA_FILE = "_notes.json"
VERSION_NAME_PATTERN = re.compile(r"v(\d{9})")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed a newer version than the one this job read."""


class Version:
    """A committed write. Its data files are stored in a subfolder named after its `kind`."""

    def __init__(self, fs_client: FileSystemClient, root: str, number: int):
        self._files = fs_client
        self.number = number
        self.path = f"{root}/v{number:09d}"

    @cached_property
    def notes(self) -> dict:
        return self._files.read_json(f"{self.path}/{METADATA_FILE}")

    @property
    def kind(self) -> str:
        return self.notes["kind"]

    @property
    def folder(self) -> str:
        return f"{self.path}/{self.kind}"


class VersionedFolder:
    """A folder with one numbered subfolder per committed write.

    Each write is staged in a draft folder and committed with a single rename. Readers therefore never see
    partial output from a failed job, and if two jobs race for the same version number only one succeeds.
    """

    def __init__(self, fs_client: FileSystemClient, root: str):
        self._files = fs_client
        self._root = root

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        matches = filter(
            None, map(VERSION_NAME_PATTERN.fullmatch, self._files.names(self._root))
        )
        return [Version(self._files, self._root, int(match[1])) for match in matches]

    def newest(self) -> int:
        return max((version.number for version in self.versions()), default=0)

    def pattern(self, *subfolders: str) -> str:
        """Return a glob pattern matching `subfolders` in all existing and future versions."""
        return f"{self._root}/v*/{{{','.join(subfolders)}}}"

    def new_draft(self) -> str:
        return self._files.new_folder(self._root, "draft-")

    def commit(
        self, draft_folder: str, kind: str, base_version: int | None = None, **metadata
    ) -> int:
        """Commit a draft as the latest version. Raises `ConcurrentWriteError` if `base_version` is given and stale."""
        self._files.create_json(
            f"{draft_folder}/{METADATA_FILE}", {"kind": kind, **metadata}
        )
        while True:
            version = Version(
                self._files,
                self._root,
                (self.newest() if base_version is None else base_version) + 1,
            )
            try:
                self._files.rename(draft_folder, version.path)
                return version.number
            except FileExistsError:
                if base_version is not None:
                    self._files.discard(draft_folder)
                    raise ConcurrentWriteError(
                        f"{version.path} was written by another job."
                    ) from None
