"""Versioned outputs for full-refresh jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from careledger.sources import files


class ReleaseStore:
    """Stores versioned releases of a full-refresh job under one root directory.

    Each run writes to its own directory, then commits a numbered pointer file under `_releases`. Readers
    resolve the highest-numbered pointer, so multiple tables are published atomically, incomplete runs are
    never visible, and earlier releases remain readable.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._pointers = f"{root}/_releases"

    def count(self) -> int:
        return len(files.list_dir(self._spark, self._pointers))

    def folder(self, version: int) -> str:
        """Return the directory of the given release version (1-based)."""
        return f"{self._root}/{files.read_text(self._spark, self._pointer(version))}"

    def current(self) -> str:
        version = self.count()
        if version == 0:
            raise FileNotFoundError(f"nothing has been published under {self._root}")
        return self.folder(version)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new directory path and commit it as the current release if the block succeeds."""
        version = self.count() + 1
        release_name = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self._root}/{release_name}"
        files.write_text(self._spark, self._pointer(version), release_name)

    def _pointer(self, version: int) -> str:
        return f"{self._pointers}/{version:06d}"
