"""Atomically replace a job's output on any Hadoop file system.

Each version is written to its own directory and committed by creating an empty marker file.
Readers therefore see the previous version until the new one is complete, an interrupted write is
never treated as committed, and output from earlier runs is never deleted.
Only one job at a time may write to a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_MARKER_DIR = "_versions"

SNAPSHOT = "whole"
DELTA = "changes"


class Version(NamedTuple):
    """A committed directory containing a full snapshot or a delta against the previous version."""

    number: int
    kind: str
    folder: str


class Versions:
    """Tracks the committed versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written_here: list[Version] = []

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        marker_dir = self._hadoop_path(f"{self.path}/{_MARKER_DIR}")
        if not self._files.exists(marker_dir):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(marker_dir)
        )
        return sorted(self._version(name) for name in names)

    def latest_number(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max((version.number for version in self.finished()), default=-1)

    def current_folder(self) -> str:
        """Return the directory of the latest version."""
        versions = self.finished()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published under {self.path}.")
        return versions[-1].folder

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at a path inside a version."""
        return self._files.exists(self._hadoop_path(path))

    @contextmanager
    def publish(self, number: int | None = None, kind: str = SNAPSHOT) -> Iterator[str]:
        """Yield a new directory path and commit it as a version if the block does not raise."""
        if number is None:
            number = self.latest_number() + 1
        version = self._version(f"{number:08d}-{kind}-{uuid.uuid4().hex[:12]}")
        yield version.folder
        self._files.create(self._marker(version), False).close()
        self._written_here.append(version)

    def discard_own_before(self, number: int) -> None:
        """Delete the versions older than ``number`` that this instance published."""
        for version in [
            version for version in self._written_here if version.number < number
        ]:
            self._files.delete(self._marker(version), False)
            self._files.delete(self._hadoop_path(version.folder), True)
            self._written_here.remove(version)

    def _version(self, name: str) -> Version:
        number, kind, _ = name.split("-")
        return Version(int(number), kind, f"{self.path}/{name}")

    def _marker(self, version: Version):
        return self._hadoop_path(
            f"{self.path}/{_MARKER_DIR}/{version.folder.rpartition('/')[2]}"
        )
