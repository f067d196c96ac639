"""Small-file I/O and directory listing on any Spark-accessible file system (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory's contents."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a change-detection fingerprint built from the path, modification time and size."""
    file_system, hadoop_path = _locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()}:{status.getModificationTime()}:{size_in_bytes(spark, path)}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file atomically by renaming a temporary file. Never overwrites an existing file."""
    file_system, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Never overwrites an existing target."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(target)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


class ManagedDirectories:
    """Allocates unique directory paths and restricts deletion to those directories and their contents."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def new(self, parent: str, label: str) -> str:
        folder = f"{parent}/{label}-{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        return folder

    def discard(self, path: str) -> bool:
        """Delete `path` if it is a managed directory or a direct child of one. Return whether it was deleted."""
        parent, _, name = path.rpartition("/")
        if name == ".." or self._made.isdisjoint({path, parent}):
            return False
        file_system, hadoop_path = _locate(self._spark, path)
        return file_system.delete(hadoop_path, True)
