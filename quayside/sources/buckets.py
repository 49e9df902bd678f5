"""Tables hash-bucketed by id, so that a batch only processes the buckets it affects.

Data files are immutable. Each table version is a manifest of the directories that hold its buckets,
and reuses the previous version's directories for any data it did not write.
"""

import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from quayside.operators.columns import create_local_dataframe
from quayside.schema import ID
from quayside.sources import files
from quayside.workspace import shuffle_tasks


@dataclass(frozen=True)
class BucketedTable:
    """One version of a bucketed table. Paths in ``folders`` are relative to ``root``."""

    spark: SparkSession
    root: str
    schema: StructType
    count: int
    folders: Mapping[int, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def like(cls, df: DataFrame, root: str) -> Self:
        """Create an empty table with the schema of ``df`` and one bucket per shuffle partition."""
        return cls(df.sparkSession, root, df.schema, shuffle_tasks(df.sparkSession))

    @classmethod
    def load(cls, spark: SparkSession, version_dir: str, name: str) -> Self:
        """Load the table from the manifest that ``save`` wrote to ``version_dir``."""
        manifest = files.read_json(spark, f"{version_dir}/{name}.json")
        schema = StructType.fromJson(manifest["schema"])
        folders = {int(bucket): paths for bucket, paths in manifest["folders"].items()}
        return cls(
            spark, posixpath.dirname(version_dir), schema, manifest["count"], folders
        )

    def save(self, version_dir: str, name: str) -> None:
        """Write the manifest to ``version_dir``, which must be a direct child of the root."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "count": self.count,
            "folders": self.folders,
        }
        files.write_json(self.spark, f"{version_dir}/{name}.json", manifest)

    def bucket(self) -> Column:
        """Return a column expression that hashes each row's id to its bucket."""
        return pmod(xxhash64(ID), lit(self.count)).alias("bucket")

    def touched_by(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of ``df`` for each bucket it affects."""
        return dict(sorted(df.groupBy(self.bucket()).count().collect()))

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        selected = self.folders if buckets is None else buckets
        paths = [
            f"{self.root}/{path}" for b in selected for path in self.folders.get(b, ())
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def without(self, buckets: Collection[int]) -> Self:
        """Return a copy of the table with the given buckets emptied."""
        return replace(
            self, folders={b: self.folders[b] for b in self.folders.keys() - buckets}
        )

    def with_rows(self, df: DataFrame, location: str) -> Self:
        """Write ``df`` to a new location under the root and return the table with it appended."""
        bucketed_df = df.select(*self.schema.names, self.bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(location)
        return self.with_written(location)

    def with_written(self, location: str) -> Self:
        """Return a copy that also includes the bucket partitions at a location under the root."""
        folders = dict(self.folders)
        relative_path = location.removeprefix(f"{self.root}/")
        for name in files.names_matching(self.spark, f"{location}/bucket=*"):
            bucket = int(name.removeprefix("bucket="))
            folders[bucket] = [*folders.get(bucket, ()), f"{relative_path}/{name}"]
        return replace(self, folders=folders)
