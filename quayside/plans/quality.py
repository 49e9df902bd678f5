"""Data-quality jobs that profile and validate a raw export."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import quality
from quayside.reporting import write_report
from quayside.rules import QUALITY_LIMITS, QualityLimits
from quayside.sources.tables import Folders, load_table
from quayside.workspace import checkpoint, output_folder


class ExportQualityError(RuntimeError):
    """Raised when an export-level quality check fails."""


def column_quality_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Profile each column's data type, null count and exact distinct count."""
    return quality.column_profile(load_table(spark, data_dir, "shipments"))


def approx_distinct_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return exact null counts and approximate distinct counts, without shuffling any values."""
    return quality.estimated_column_profile(load_table(spark, data_dir, "shipments"))


def quality_gate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    limits: QualityLimits = QUALITY_LIMITS,
    enforce: bool = False,
) -> DataFrame:
    """Check row counts and null rates against ``limits``, for the whole export and per warehouse.

    Failed checks are returned as rows. The export-level result is written to the run report. If
    ``enforce`` is set, an export-level failure raises ``ExportQualityError``.
    """
    checks_df = checkpoint(
        quality.limit_checks(load_table(spark, data_dir, "shipments"), limits)
    )
    failures = quality.failed_export_checks(checks_df)
    write_report(
        spark,
        output_folder(spark, output_dir),
        "quality",
        passed=not failures,
        failed=failures,
    )
    if failures and enforce:
        raise ExportQualityError(f"the export fails on {', '.join(failures)}")
    return checks_df


def repeated_id_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find duplicate ids, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_ids(load_table(spark, data_dir, "shipments"))
