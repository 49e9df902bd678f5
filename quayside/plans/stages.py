"""Orchestration of the cleaning, analytics and feature engineering stages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.measures import percentage
from quayside.operators.cleaning import impute_missing, repair_counts
from quayside.operators.columns import create_local_dataframe
from quayside.plans.cleaning import CLEANED_PARQUET, read_cleaned, store_cleaned
from quayside.plans.delivery import BATCH_TIME, folder_sink, publish_analyses
from quayside.plans.features import store_ml_dataset
from quayside.plans.ingestion import ingest_shipment_csv
from quayside.plans.quality import quality_gate
from quayside.reporting import write_report
from quayside.rules import CleaningRules
from quayside.settings import EXAMPLE_SETTINGS, Settings
from quayside.sources.sinks import FolderSink, PublishError, Sink
from quayside.sources.tables import STORAGE_ERRORS, Folders, error_summary, load_table
from quayside.workspace import run_concurrently, output_folder

log = logging.getLogger(__name__)

# Stages run by each mode. Stages downstream of cleaning read the stored cleaned shipments.
MODES = {
    "all": ("clean", "analytics", "ml"),
    "analytics": ("clean", "analytics"),
    "ml": ("clean", "ml"),
    "processing": ("analytics",),
}


class StageError(RuntimeError):
    """Raised when a stage downstream of cleaning fails, after the remaining stages have run."""


def run_stages(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    mode: str = "all",
    batch_time: str = BATCH_TIME,
    sink: Sink | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the stages for ``mode`` and return each stage's input and output row counts.

    A missing input or a cleaning failure aborts the run. Downstream stages are independent, so
    their failures are reported and raised only after all of them have run. Only the cleaning rules
    and table names in ``settings`` are used.
    """
    mode = mode.lower()
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    output_path = output_folder(spark, output_dir)

    def run_analytics(df: DataFrame) -> int:
        target_sink = sink or folder_sink(output_path)
        return publish_analyses(df, target_sink, batch_time, settings.table_names)[
            0
        ].count()

    downstream_stages: dict[str, Callable[[DataFrame], int]] = {
        "analytics": run_analytics,
        "ml": lambda df: store_ml_dataset(df, output_path)[1],
    }

    row_counts, failures = {}, {}
    if "clean" in MODES[mode]:
        raw_df = load_table(spark, data_dir, "shipments")
        copy_paths = [f"{output_path}/{CLEANED_PARQUET}"]
        clean_stats = store_cleaned(
            raw_df, output_path, copies=copy_paths, chosen=settings.cleaning
        )
        row_counts["clean"] = clean_stats.input_rows, clean_stats.rows
    cleaned_df = read_cleaned(spark, output_path)
    for stage in (stage for stage in MODES[mode] if stage in downstream_stages):
        try:
            row_counts[stage] = cleaned_df.count(), downstream_stages[stage](cleaned_df)
        except (PublishError, *STORAGE_ERRORS) as error:
            failures[stage] = error_summary(error)
            log.error("stage %s failed: %s", stage, failures[stage])

    write_report(
        spark,
        output_path,
        "stages",
        mode=mode,
        finished=list(row_counts),
        failed=failures,
    )
    if failures:
        raise StageError(
            "; ".join(f"{stage}: {reason}" for stage, reason in failures.items())
        )
    rows = [(mode, stage, *counts) for stage, counts in row_counts.items()]
    return create_local_dataframe(
        spark, rows, "run_mode string, stage string, rows_read long, rows_out long"
    )


def run_features_then_analytics(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    batch_time: str = BATCH_TIME,
) -> DataFrame:
    """Run mode 'ml', then run the analytics on the stored cleaned shipments.

    Produces the same outputs as mode 'all', but makes the model features available first.
    """
    output_path = output_folder(spark, output_dir)
    ml_counts_df = run_stages(spark, data_dir, output_path, "ml")
    return ml_counts_df.union(
        run_stages(spark, data_dir, output_path, "processing", batch_time)
    )


def csv_to_analysis_tables(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    batch_time: str = BATCH_TIME,
    sink: Sink | None = None,
) -> DataFrame:
    """Ingest raw CSV exports, write the cleaned data as CSV, and publish the analysis tables.

    Returns the summary. Any stage failure aborts the run.
    """
    output_path = output_folder(spark, output_dir)
    shipments_df = ingest_shipment_csv(spark, data_dir, output_path)
    store_cleaned(shipments_df, output_path)
    cleaned_df = read_cleaned(spark, output_path)
    _, summary_df = publish_analyses(
        cleaned_df, sink or folder_sink(output_path), batch_time
    )
    loaded_col = lit(shipments_df.count()).cast("long").alias("loaded")
    return summary_df.select(
        "batch_time", loaded_col, *summary_df.drop("batch_time", "avg_late").columns
    )


def run_from_settings(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batch_time: str = BATCH_TIME,
    sink: Sink | None = None,
) -> DataFrame:
    """Validate, clean and publish using ``settings``, and return an audit of rows and repairs.

    The audit lists input, missing, repaired, removed and cleaned counts by ``section`` and
    ``item``, each also as a percentage of the input rows. Quality checks are reported, not enforced.
    """
    output_path = output_folder(spark, output_dir)
    locations = settings.locations
    data_dir, cleaned_dir = locations.data or data_dir, (
        locations.cleaned or output_path
    ).rstrip("/")
    sink = sink or (
        FolderSink(locations.tables) if locations.tables else folder_sink(output_path)
    )
    raw_df = load_table(spark, data_dir, "shipments")
    copy_paths = [f"{cleaned_dir}/{CLEANED_PARQUET}"]

    clean_stats, _ = run_concurrently(
        spark,
        lambda: store_cleaned(
            raw_df, cleaned_dir, copies=copy_paths, chosen=settings.cleaning
        ),
        lambda: quality_gate(spark, data_dir, output_path, settings.quality),
    )
    cleaned_df = read_cleaned(spark, cleaned_dir)
    (metrics_df, _), repaired_counts = run_concurrently(
        spark,
        lambda: publish_analyses(cleaned_df, sink, batch_time, settings.table_names),
        lambda: repair_counts(
            impute_missing(raw_df, clean_stats.gaps), settings.cleaning.ranges
        ),
    )
    sections = {
        "rows": {"input": clean_stats.input_rows, "cleaned": clean_stats.rows},
        "missing": clean_stats.missing,
        "repaired": repaired_counts,
        "removed": clean_stats.removed(),
    } | _category_counts(metrics_df, settings.cleaning)
    rows = [
        (section, *item)
        for section, counts in sections.items()
        for item in counts.items()
    ]
    audit_df = create_local_dataframe(
        spark, rows, "section string, item string, n long"
    )
    return audit_df.withColumn("pct", percentage(col("n"), lit(clean_stats.input_rows)))


def run_example_settings(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Call ``run_from_settings`` with the bundled example settings file."""
    return run_from_settings(
        spark, data_dir, output_dir, Settings.from_file(EXAMPLE_SETTINGS)
    )


def _category_counts(
    metrics_df: DataFrame, rules: CleaningRules
) -> dict[str, dict[str, int]]:
    """Return cleaned row counts per derived category value from the metrics, defaulting to 0."""
    category_labels = {
        "weight_category": rules.weight_category.labels,
        "cost_category": rules.cost_category.labels,
        "high_maintenance": ["0", "1"],
    }
    counts = {
        name: dict.fromkeys(labels, 0) for name, labels in category_labels.items()
    }
    for row in metrics_df.filter(col("analysis").isin(*category_labels)).collect():
        counts[row.analysis][row.key1] = row.total
    return counts
