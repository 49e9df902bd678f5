"""Jobs that profile the raw export. They use the mean of the outcome flag as the on-time rate."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside import rules
from quayside.functions.spelling import unified_warehouse
from quayside.operators import statistics
from quayside.operators.correlation import graded_correlations
from quayside.operators.delivery import headline_figures
from quayside.operators.quality import column_profile
from quayside.reporting import records, write_report
from quayside.schema import CATEGORICALS, NUMERICS, OUTCOME
from quayside.sources.snapshots import SnapshotStore
from quayside.sources.tables import Folders, write_and_reload, load_table
from quayside.workspace import run_concurrently, output_folder

REPORT_SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "headline": headline_figures,
    "statistics": lambda raw: statistics.describe(raw, NUMERICS),
    "correlations": lambda raw: graded_correlations(raw, NUMERICS, OUTCOME),
    "categories": lambda raw: statistics.category_profile(
        raw, CATEGORICALS, col(OUTCOME)
    ),
    "quality": column_profile,
}


def build_exploration_report(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write the full exploration report and return its headline metrics.

    Sections are computed concurrently and committed as a single ``exploration`` snapshot, so
    readers never see a mix of sections from different runs.
    """
    folder = output_folder(spark, output_dir)
    raw = load_table(spark, data_dir, "shipments")
    with SnapshotStore(spark, f"{folder}/exploration").next_version() as version_dir:

        def write_section(name: str) -> DataFrame:
            return write_and_reload(
                REPORT_SECTIONS[name](raw), f"{version_dir}/{name}.parquet"
            )

        headline, *_ = run_concurrently(
            spark, *[partial(write_section, name) for name in REPORT_SECTIONS]
        )
    write_report(
        spark, folder, "exploration", sections=version_dir, **records(headline)[0]
    )
    return headline


def describe_numerics(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write summary statistics for each numeric column, both raw and normalised across columns."""
    summary = statistics.describe(load_table(spark, data_dir, "shipments"), NUMERICS)
    return write_and_reload(
        summary, f"{output_folder(spark, output_dir)}/numeric_summary.parquet"
    )


def numeric_histograms(
    spark: SparkSession, data_dir: Folders, bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram with counts and densities for each numeric column."""
    return statistics.histograms(
        load_table(spark, data_dir, "shipments"), NUMERICS, bins
    )


def box_plot_statistics(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each numeric column."""
    return statistics.box_plots(load_table(spark, data_dir, "shipments"), NUMERICS)


def approx_quartiles(
    spark: SparkSession, data_dir: Folders, rank_error: float = rules.RANK_ERROR
) -> DataFrame:
    """Estimate each numeric column's quartiles, overall and per warehouse, in a single scan."""
    raw = load_table(spark, data_dir, "shipments").withColumn(
        "warehouse", unified_warehouse()
    )
    return statistics.estimated_quartiles(raw, NUMERICS, "warehouse", rank_error)


def categorical_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the count, share and on-time percentage per value of each categorical column."""
    return REPORT_SECTIONS["categories"](load_table(spark, data_dir, "shipments"))
