"""Jobs that ingest and validate the raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import parsing
from quayside.operators.inference import describe_columns
from quayside.reporting import write_report
from quayside.sources.exports import Exports, read_exports
from quayside.sources.tables import (
    Folders,
    normalise_folders,
    first_readable,
    write_and_reload,
    read_csv_by_header,
    write_table,
)
from quayside.workspace import run_concurrently, output_folder


def ingest_shipment_csv(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed table with normalised column names, quarantining bad lines.

    Overwrites ``shipments.parquet`` and ``quarantine.parquet``, so the output folder can be the
    next job's ``data_dir``. Every line is skipped, loaded or quarantined exactly once.
    """
    output_path = output_folder(spark, output_dir)
    exports = read_exports(spark, data_dir)
    suspect_df = exports.numbered(parsing.is_possibly_malformed())
    shipments_df = parsing.loaded_records(
        parsing.parse_lines(_lines_to_load(exports, suspect_df))
    )
    rejected_df = parsing.rejected_lines(parsing.parse_lines(suspect_df))
    row_count, rejected_count = run_concurrently(
        spark,
        lambda: write_table(shipments_df, f"{output_path}/shipments.parquet"),
        lambda: write_table(rejected_df, f"{output_path}/quarantine.parquet"),
    )
    schema = dict(shipments_df.dtypes)
    write_report(
        spark,
        output_path,
        "ingestion",
        schema=schema,
        rows=row_count,
        quarantined=rejected_count,
    )
    return spark.read.schema(shipments_df.schema).parquet(
        f"{output_path}/shipments.parquet"
    )


def ingest_csv_by_header(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV file or folder using its header and inferred types, and describe its columns.

    ``data_dir`` is the path of the export itself. Each column gets the narrowest type that fits all
    its values, so extra numeric columns stay numeric. Overwrites ``shipments.parquet``.
    """
    _, typed_df = first_readable(spark, normalise_folders(data_dir), read_csv_by_header)
    return describe_columns(
        write_and_reload(
            typed_df, f"{output_folder(spark, output_dir)}/shipments.parquet"
        )
    )


def csv_reject_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List rejected lines and their reasons, so that the affected exports can be resent."""
    suspect_df = read_exports(spark, data_dir).numbered(parsing.is_possibly_malformed())
    return parsing.rejected_lines(parsing.parse_lines(suspect_df))


def infer_csv_schema(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Infer each field's type in each file, to find exports that violate the declared schema."""
    return parsing.inferred_types(read_exports(spark, data_dir).numbered())


def _lines_to_load(exports: Exports, suspect_df: DataFrame) -> DataFrame:
    """Return all lines, computing line numbers only if a header could parse as a valid record."""
    if not exports.is_numbered:
        headers_df = parsing.parse_lines(
            parsing.without_line_numbers(suspect_df.filter("line_no = 1"))
        )
        if headers_df.filter("status <> 'loaded'").count() == len(
            exports.lines.inputFiles()
        ):
            return parsing.without_line_numbers(exports.lines)
    return exports.numbered()
