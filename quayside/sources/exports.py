"""Read raw CSV exports as numbered lines, from a directory of files or a Parquet archive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from quayside.operators.ordering import select_numbered_rows, with_row_numbers
from quayside.schema import LINE_SCHEMA
from quayside.sources.tables import Folders, first_readable, candidate_paths, is_parquet
from quayside.workspace import repartition_if_small


@dataclass(frozen=True)
class Exports:
    """Raw export lines, either pre-numbered from an archive or from ``with_file_positions``."""

    lines: DataFrame

    @property
    def is_numbered(self) -> bool:
        """Whether the lines already have line numbers. If not, numbering them stages the data."""
        return "line_no" in self.lines.columns

    def numbered(self, condition: Column | None = None) -> DataFrame:
        """Return each line's ``file_name``, ``line_no`` and ``line_text``, optionally filtered."""
        if condition is None:
            return self.lines if self.is_numbered else number_lines(self.lines)
        if self.is_numbered:
            return self.lines.filter(condition)
        df = select_numbered_rows(
            self.lines, ["file_path"], "split_start", "line_no", condition
        )
        return df.select(*LINE_SCHEMA.names)


def export_locations(data_dir: Folders) -> list[str]:
    """Return the candidate raw export paths per directory: CSV files, then the Parquet archive."""
    return candidate_paths(data_dir, "shipment_exports", "shipment_csv_lines.parquet")


def read_exports(spark: SparkSession, data_dir: Folders) -> Exports:
    """Read the raw exports from the first readable location."""
    return Exports(first_readable(spark, export_locations(data_dir), _read_lines)[1])


def with_file_positions(text_df: DataFrame) -> DataFrame:
    """Add the source file and split offset to each line of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("value").alias("line_text"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, without shuffling a large file into a single partition."""
    numbered_df = with_row_numbers(lines_df, ["file_path"], "split_start", "line_no")
    return numbered_df.select(*LINE_SCHEMA.names)


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    if is_parquet(location):
        return repartition_if_small(
            spark.read.parquet(location).select(*LINE_SCHEMA.names)
        )
    text_df = spark.read.text(location)
    if not text_df.inputFiles():
        raise FileNotFoundError(f"{location} holds no files")
    return with_file_positions(text_df)
