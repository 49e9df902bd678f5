"""Streaming ingestion of CSV export files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import parsing
from quayside.operators.columns import create_local_dataframe
from quayside.schema import LINE_SCHEMA
from quayside.sources import files
from quayside.sources.exports import export_locations, number_lines, with_file_positions
from quayside.sources.tables import Folders, first_readable, is_parquet
from quayside.streaming.runner import TriggerConfig, StreamJob
from quayside.workspace import run_concurrently, repartition_if_small

_LOG_SCHEMA = "file_name string, skipped long, loaded long, rejected long, late long"
_OUTPUTS = {
    "shipments": parsing.loaded_records,
    "quarantine": parsing.rejected_lines,
    "load_log": parsing.load_log,
}


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append valid records, quarantine rejected lines, and return the load log per file.

    The three output tables are stored under ``ingested``. Each micro-batch overwrites only its own
    partition of each table, so replaying a batch after a restart is idempotent.
    """
    job = StreamJob(spark, output_dir, pace)
    folder = f"{job.folder}/ingested"

    def read_stream(_: SparkSession, location: str) -> DataFrame:
        if is_parquet(location):
            return job.follow_parquet(location, LINE_SCHEMA)
        return with_file_positions(job.reader().text(location))

    _, lines = first_readable(spark, export_locations(data_dir), read_stream)
    job.run(job.each_batch(lines, "ingested", partial(load_batch, folder)))

    if not files.exists(spark, f"{folder}/load_log.parquet"):
        return create_local_dataframe(spark, [], _LOG_SCHEMA)
    log_df = (
        spark.read.schema(_LOG_SCHEMA)
        .parquet(f"{folder}/load_log.parquet")
        .drop("batch")
    )
    return log_df.groupBy("file_name").agg(
        *[F.sum(col).alias(col) for col in log_df.columns[1:]]
    )


def load_batch(folder: str, lines: DataFrame, batch: int) -> None:
    """Parse a micro-batch of lines once and overwrite its partition in each output table."""
    numbered_df = (
        repartition_if_small(lines)
        if "line_no" in lines.columns
        else number_lines(lines)
    )
    parsed_df = parsing.parse_lines(numbered_df).persist()

    def write_partition(table: str) -> None:
        partition_path = f"{folder}/{table}.parquet/batch={batch}"
        _OUTPUTS[table](parsed_df).write.parquet(partition_path, mode="overwrite")

    try:
        run_concurrently(
            lines.sparkSession, *[partial(write_partition, table) for table in _OUTPUTS]
        )
    finally:
        parsed_df.unpersist()
