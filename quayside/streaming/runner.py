"""Read directories as file streams and run streaming queries that write to durable tables."""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from quayside.operators.columns import create_local_dataframe
from quayside.sources.snapshots import VersionedTable
from quayside.sources.tables import Folders, first_readable, candidate_paths
from quayside.workspace import output_folder

# Unbounded per-message state outgrows the heap, so use RocksDB with changelog checkpointing, which
# uploads only each batch's changes. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` splits a backlog into smaller micro-batches. With an ``interval`` such as
    '1 minute' the job keeps running; without one it stops after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """One run of a streaming job, with tables and checkpoints stored in its output directory."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, pace: TriggerConfig
    ) -> None:
        self.spark = spark
        self.folder = output_folder(spark, output_dir)
        self.pace = pace

    def source(self, data_dir: Folders, table: str, schema: StructType) -> DataFrame:
        """Read a named Parquet table as a file stream with the given schema."""

        def read_stream(_: SparkSession, location: str) -> DataFrame:
            return self.follow_parquet(location, schema)

        return first_readable(
            self.spark, candidate_paths(data_dir, f"{table}.parquet"), read_stream
        )[1]

    def follow_parquet(self, location: str, schema: StructType) -> DataFrame:
        """Read a Parquet directory or a single Parquet file as a stream."""
        # The file stream source rejects a single file's path, but accepts a glob that matches it.
        parent, name = posixpath.split(location)
        return self.reader().schema(schema).parquet(f"{parent}/{{{name}}}")

    def reader(self) -> DataStreamReader:
        """Return a stream reader, with ``maxFilesPerTrigger`` set if configured."""
        reader = self.spark.readStream
        max_files = self.pace.files_per_batch
        return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

    def appending(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends each row to a Parquet table exactly once."""
        return (
            self._writer(df, table)
            .format("parquet")
            .option("path", self._location(table))
        )

    def each_batch(
        self, df: DataFrame, name: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer. A micro-batch may be replayed after a restart."""
        return self._writer(df, name).foreachBatch(batch_fn)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Write the stream to an append-only table and return that table."""
        self.run(self.appending(df, table))
        return self.spark.read.schema(df.schema).parquet(self._location(table))

    def keep_current(
        self, agg_df: DataFrame, table: str, *other_writers: DataStreamWriter
    ) -> DataFrame:
        """Overwrite a table with the complete aggregate after each batch, and return the table."""
        sink = VersionedTable(self.spark, f"{self.folder}/{table}")
        writer = self.each_batch(
            agg_df, table, lambda batch_df, _: sink.replace(batch_df)
        )
        self.run(writer.outputMode("complete"), *other_writers)
        if sink.latest() is None:
            return create_local_dataframe(self.spark, [], agg_df.schema.toDDL())
        return sink.read()

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop the others."""
        queries = []
        try:
            with self._state_settings():
                for writer in writers:
                    queries.append(writer.start())
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        if self.pace.interval:
            return writer.trigger(processingTime=self.pace.interval)
        return writer.trigger(availableNow=True)

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily set any missing state store configs. A query copies them when it starts."""
        conf = self.spark.conf
        missing_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                conf.unset(key)
