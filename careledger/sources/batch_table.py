"""Parquet tables with atomic, exactly-once batch appends."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from careledger.sources import files
from careledger.sources.schemas import SCHEMAS

# Append-only audit tables, which are never rewritten or pruned.
IMMUTABLE_TABLES = ("prediction_override", "drift_history", "model_changes")

_IDS_PER_BATCH = 10**12
# Commits are also stored in bundles of these sizes, so loading even a long commit log takes few reads.
_COMMIT_BUNDLE_SIZES = (4096, 256, 16)
_PART_PATH_PATTERN = r"/(data/[^/]+(/part=[^/]+)?)/[^/]+$"


class ImmutableTableError(RuntimeError):
    """Raised on an attempt to update or delete rows in an audit table."""


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a row hash that can be summed without overflow. Null flags are included because xxhash64 skips nulls."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")


def compute_digest(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum."""
    count, checksum = rows.agg(F.count("*"), F.sum(row_checksum(rows.columns))).first()
    return count, int(checksum or 0)


class BatchTable:
    """A table of Parquet directories ("parts") with one numbered commit file per batch under `_commits`.

    Rows are written first and become visible only once their commit file exists. Partial writes are therefore never
    read, redelivered batches are deduplicated by name, and if two writers race for a commit, one fails.
    File streams ignore the commit log, so a batch's directory is moved into `data` only after it is committed.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(schema) if schema else SCHEMAS[name]
        self._root = root
        self._folders = files.ManagedDirectories(spark)
        self._known_commits: list[dict] = []
        self._batches: dict[str, dict] = {}
        self._live: dict[str, dict] = {}
        self._retired: list[str] = []

    def exists(self) -> bool:
        return any(
            files.exists(self.spark, f"{self._root}/{subdir}")
            for subdir in ("_commits", "_pending")
        )

    def commits(self) -> list[dict]:
        """Load any new commits and return the full commit log, oldest first."""
        while new_commits := self._next_notes():
            for commit in new_commits:
                if commit["table"] != self.name:
                    raise ValueError(
                        f"{self._root} holds {commit['table']}, not {self.name}"
                    )
                self._known_commits.append(commit)
                self._batches[commit["batch"]] = commit
                self._live |= dict.fromkeys(commit["added"], commit)
                self._retired += [
                    part for part in commit["retired"] if self._live.pop(part, None)
                ]
        return self._known_commits

    def has_batch(self, batch: str) -> bool:
        self.commits()
        return batch in self._batches

    def parts(self, commit_filter: Callable[[dict], bool] = bool) -> list[str]:
        """Return the active part directories, oldest first and relative to the table root.

        `commit_filter` selects batches by commit metadata, which avoids listing the files of other batches.
        """
        self.commits()
        return [part for part, commit in self._live.items() if commit_filter(commit)]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        pending_dirs = self._waiting_folders()
        paths = [
            (
                f"{self._root}/_pending/{part}"
                if part.startswith(pending_dirs)
                else f"{self._root}/{part}"
            )
            for part in (self.parts() if parts is None else parts)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def follow(self, reader: DataStreamReader, snapshot_path: str) -> DataFrame:
        """Stream the table snapshot recorded when `snapshot_path` was first used, plus all later appends.

        Later rewrites are skipped because they contain no new rows.
        """
        if not files.exists(self.spark, snapshot_path):
            files.write_json(
                self.spark,
                snapshot_path,
                {"commits": len(self.commits()), "parts": list(self._live)},
            )
        snapshot = files.read_json(self.spark, snapshot_path)
        part = regexp_extract("_metadata.file_path", _PART_PATH_PATTERN, 1)
        is_later_append = (
            regexp_extract(part, r"^data/batch-(\d+)-", 1).try_cast("long")
            > snapshot["commits"]
        )
        rows = reader.schema(self.schema).parquet(self._root, recursiveFileLookup=True)
        return rows.filter(part.isin(snapshot["parts"]) | is_later_append)

    def read_batch(self, batch: str) -> DataFrame:
        return self.read(self._batches[batch]["added"] if self.has_batch(batch) else [])

    def parts_where(self, condition: Column) -> list[str]:
        """Return the parts containing a row that matches `condition`. The scan uses Parquet statistics to skip files."""
        part = regexp_extract("_metadata.file_path", _PART_PATH_PATTERN, 1)
        return sorted(
            row[0]
            for row in self.read().filter(condition).select(part).distinct().collect()
        )

    def first_free_id(self) -> int:
        """Return the first row ID in the range reserved for the next batch."""
        return len(self.commits()) * _IDS_PER_BATCH + 1

    def append(
        self,
        rows: DataFrame,
        batch: str,
        split_by: Column | None = None,
        **metadata: object,
    ) -> bool:
        """Append a batch unless one with the same name exists, and return whether it was appended.

        `split_by` partitions the batch into one part per value, so each part can later be retired independently.
        """
        self._reveal()
        if self.has_batch(batch):
            return False
        version = len(self._known_commits) + 1
        added = self._write(rows, f"batch-{version:08d}", split_by)
        self._commit(
            version, {"batch": batch, "added": added, "retired": [], **metadata}
        )
        return True

    def rewrite(
        self,
        parts: Sequence[str],
        rows: DataFrame,
        split_by: Column | None = None,
        **metadata: object,
    ) -> None:
        """Atomically replace `parts` with `rows`, after verifying the written data's row count and checksum."""
        self.require_mutable()
        self._reveal()
        version = len(self.commits()) + 1
        added = self._write(rows, f"rewrite-{version:08d}", split_by)
        written = self.spark.read.schema(self.schema).parquet(
            *[f"{self._root}/_pending/{part}" for part in added]
        )
        if compute_digest(written) != compute_digest(self._conformed(rows)):
            raise RuntimeError(
                f"the rewritten rows of {self.name} differ from those to be kept"
            )
        self._commit(
            version,
            {
                "batch": f"rewrite-{uuid.uuid4().hex}",
                "added": added,
                "retired": list(parts),
                **metadata,
            },
        )

    def require_mutable(self) -> None:
        if self.name in IMMUTABLE_TABLES:
            raise ImmutableTableError(
                f"{self.name} is an audit table: its rows are never changed or removed"
            )

    def discard_retired(self) -> list[str]:
        """Delete the retired parts written by this instance, and return the paths of any others still on disk."""
        self.commits()

        def discard_and_check_exists(path: str) -> bool:
            return not self._folders.discard(path) and files.exists(self.spark, path)

        self._retired = [
            part
            for part in self._retired
            if discard_and_check_exists(f"{self._root}/{part}")
        ]
        return [f"{self._root}/{part}" for part in self._retired]

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(self, rows: DataFrame, label: str, split_by: Column | None) -> list[str]:
        relative_path = self._folders.new(f"{self._root}/data", label).removeprefix(
            f"{self._root}/"
        )
        pending_dir = f"{self._root}/_pending/{relative_path}"
        if split_by is None:
            self._conformed(rows).write.parquet(pending_dir)
            return [relative_path]
        partitioned = (
            self._conformed(rows).withColumn("part", split_by).hint("rebalance", "part")
        )
        partitioned.write.partitionBy("part").parquet(pending_dir)
        return [
            f"{relative_path}/{name}"
            for name in files.list_dir(self.spark, pending_dir)
        ]

    def _note_path(self, *versions: int) -> str:
        """Return the path of a single commit file, or of a bundle given its first and last versions."""
        return f"{self._root}/_commits/" + "-".join(
            f"{version:08d}" for version in versions
        )

    def _next_notes(self) -> list[dict]:
        """Read the largest bundle that follows the loaded commits, falling back to the next single commit."""
        last_version = len(self._known_commits)
        for bundle_size in _COMMIT_BUNDLE_SIZES:
            if last_version % bundle_size == 0 and files.exists(
                self.spark,
                path := self._note_path(last_version + 1, last_version + bundle_size),
            ):
                return files.read_json(self.spark, path)
        path = self._note_path(last_version + 1)
        return (
            [files.read_json(self.spark, path)]
            if files.exists(self.spark, path)
            else []
        )

    def _commit(self, version: int, commit: dict) -> None:
        files.write_json(
            self.spark, self._note_path(version), {"table": self.name, **commit}
        )
        self._reveal()
        for bundle_size in _COMMIT_BUNDLE_SIZES:
            if version % bundle_size == 0:
                bundle = self.commits()[version - bundle_size : version]
                files.write_json(
                    self.spark,
                    self._note_path(version - bundle_size + 1, version),
                    bundle,
                )

    def _waiting_folders(self) -> tuple[str, ...]:
        """Return the latest commit's directories that have not yet been moved from `_pending` into `data`."""
        latest_dirs = {
            part.partition("/part=")[0]
            for commit in self.commits()[-1:]
            for part in commit["added"]
        }
        return tuple(
            subdir
            for subdir in latest_dirs
            if files.exists(self.spark, f"{self._root}/_pending/{subdir}")
        )

    def _reveal(self) -> None:
        """Move committed directories from `_pending` into `data`.

        This also runs before every write, in case the previous writer failed right after committing.
        """
        for subdir in self._waiting_folders():
            files.move(
                self.spark, f"{self._root}/_pending/{subdir}", f"{self._root}/{subdir}"
            )
