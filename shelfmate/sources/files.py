"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = "") -> Any:
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at())
        )

    def fingerprint(self) -> list[list[int]]:
        """Return the byte size, file count and modification time of each glob match, to detect input changes."""
        fingerprints = []
        for entry in self._fs.globStatus(self._at()) or []:
            summary = self._fs.getContentSummary(entry.getPath())
            fingerprints.append(
                [
                    summary.getLength(),
                    summary.getFileCount(),
                    entry.getModificationTime(),
                ]
            )
        return fingerprints

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._at(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Mapping[str, Any]) -> None:
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(
                json.dumps(content, indent=1, sort_keys=True, default=str).encode()
            )
        finally:
            stream.close()

    def publish_json(self, name: str, content: Mapping[str, Any]) -> None:
        """Write a new JSON file atomically, so that readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        self.rename(temp_name, name)

    @contextmanager
    def temporary(self, prefix: str = "run") -> Iterator[str]:
        """Yield the path of a new, uniquely named subfolder. Only that subfolder is deleted on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)


class VersionedOutput:
    """A job's output folder. Each new version is staged in a sibling folder and swapped in only when complete.

    The previous version is archived under a hidden name rather than deleted, and can be restored until the owner's
    retention policy removes it. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        parent, separator, self._name = self._folder.path.rpartition("/")
        self._siblings = Folder(spark, parent + separator or ".")
        self._outgoing, self._replaced = (
            f".{self._name}.outgoing",
            f".{self._name}.replaced-",
        )

    def claim(self) -> None:
        """Verify that the folder is empty or holds a previous run's output, and recover from any interrupted swap.

        The first run writes a hidden marker file next to the folder. A non-empty folder without one is rejected.
        """
        marker_file = f".{self._name}.output"
        if not self._siblings.exists(marker_file):
            if self._folder.names():
                raise FileExistsError(
                    f"{self._folder.path} holds files that no job of this library wrote"
                )
            self._siblings.write_json(marker_file, {})
        self._settle()

    @contextmanager
    def staged(self) -> Iterator[str]:
        """Yield a staging path for the next version and commit it on success.

        On failure, the staged data is deleted and the current version is left unchanged.
        """
        self.claim()
        with self._siblings.temporary(f".{self._name}.staged") as staging_path:
            yield f"{staging_path}/{self._name}"
            self._exchange(f"{staging_path.rpartition('/')[2]}/{self._name}")

    def replaced_versions(self) -> list[str]:
        """Return the paths of the archived versions, oldest first."""
        return [
            f"{self._siblings.path}/{name}"
            for name in self._siblings.names()
            if name.startswith(self._replaced)
        ]

    def roll_back(self) -> None:
        """Restore the most recently archived version and archive the current one."""
        self._settle()
        if not (archived_paths := self.replaced_versions()):
            raise FileNotFoundError(
                f"no earlier version of {self._folder.path} is left"
            )
        self._exchange(archived_paths[-1].rpartition("/")[2])

    def _exchange(self, source_name: str) -> None:
        try:
            if self._folder.exists():
                self._siblings.rename(self._name, self._outgoing)
            self._siblings.rename(source_name, self._name)
        finally:
            self._settle()

    def _settle(self) -> None:
        """Archive the outgoing version if its replacement is in place; otherwise restore it."""
        if self._siblings.exists(self._outgoing):
            archive_name = f"{self._replaced}{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            self._siblings.rename(
                self._outgoing, archive_name if self._folder.exists() else self._name
            )
