"""Small-file I/O and listings on any Hadoop-compatible file system. Nothing here deletes files."""

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob."""
    return bool(_glob_statuses(spark, pattern))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every process resolves it as Spark does."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def names_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of all glob matches, sorted by path."""
    return [status.getPath().getName() for status in _glob_statuses(spark, pattern)]


def last_name_matching(spark: SparkSession, pattern: str) -> str | None:
    """Return the last entry of ``names_matching``, if any, without fetching the other names."""
    matches = _glob_statuses(spark, pattern)
    return matches[-1].getPath().getName() if matches else None


def fingerprint(spark: SparkSession, *patterns: str) -> str:
    """Return a short hash of each match's path, size and modification time, to detect changes."""
    digest = hashlib.sha256()
    for status in (
        status for pattern in patterns for status in _glob_statuses(spark, pattern)
    ):
        path = status.getPath()
        size = (
            _get_filesystem_and_path(spark, path.toString())[0]
            .getContentSummary(path)
            .getLength()
        )
        digest.update(
            f"{path.toString()}|{size}|{status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, target = _get_filesystem_and_path(spark, path)
    stream = file_system.create(target, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create or overwrite a small JSON file."""
    write_text(spark, path, json.dumps(document, indent=1, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, source = _get_filesystem_and_path(spark, path)
    stream = file_system.open(source)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    """Return the ``FileStatus`` of each glob match. Hadoop sorts them by path."""
    file_system, glob = _get_filesystem_and_path(spark, pattern)
    return file_system.globStatus(glob) or []


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
