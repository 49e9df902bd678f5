"""Atomically committed snapshots: readers see the old or the new version, never a partial write."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import files


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned snapshots of a directory.

    Each write attempt uses a new directory and commits it by creating an empty marker file of the
    same name in ``committed``. Output from an interrupted writer is never read. Concurrent writers
    cannot corrupt each other's files, but only one of their versions takes effect.
    """

    spark: SparkSession
    root: str

    def latest(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        marker = self._marker()
        return int(marker.partition("-")[0]) if marker else None

    def folder(self, version: int | None = None) -> str:
        """Return the directory of a committed version, defaulting to the latest."""
        marker = self._marker(version)
        if marker is None:
            raise FileNotFoundError(f"no such version is committed under {self.root}")
        return f"{self.root}/{marker}"

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the next version's directory and commit it if the block exits without error."""
        latest = self.latest()
        name = f"{0 if latest is None else latest + 1:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        files.write_text(self.spark, f"{self.root}/committed/{name}", "")

    def _marker(self, version: int | None = None) -> str | None:
        version_glob = "[0-9]*" if version is None else f"{version:010d}"
        return files.last_name_matching(
            self.spark, f"{self.root}/committed/{version_glob}-*"
        )


class VersionedTable(SnapshotStore):
    """A Parquet table that is overwritten atomically."""

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later overwrites do not affect the returned DataFrame."""
        return self.spark.read.parquet(self.folder())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        with self.next_version() as version_dir:
            rows.write.parquet(version_dir)
