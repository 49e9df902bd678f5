"""Streaming jobs that consume the shipment update feed. An outcome of 1 means a late delivery.

Messages and their duplicates can arrive arbitrarily late, so no job uses a watermark. Results match
a single batch run over the whole feed, regardless of micro-batch boundaries or arrival order.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.expressions import alias_columns
from quayside.functions.measures import means_from_partials
from quayside.operators import updates
from quayside.operators.cleaning import Imputation, fit_imputations, repair
from quayside.operators.ledger import RouteLedger
from quayside.reporting import read_report, write_report
from quayside.rules import QUALITY_LIMITS, QualityLimits
from quayside.schema import SHIPMENT_COLUMNS, UPDATE_SCHEMA
from quayside.sources.snapshots import SnapshotStore
from quayside.sources.tables import Folders, load_table
from quayside.streaming.runner import TriggerConfig, StreamJob


def read_update_stream(job: StreamJob, data_dir: Folders) -> DataFrame:
    """Read shipment updates as a streaming DataFrame."""
    return job.source(data_dir, "shipment_updates", UPDATE_SCHEMA)


def stream_clean_updates(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate, normalise and repair updates, imputing missing values from stored shipments.

    Imputations are fitted on the first run and saved, so cleaning is consistent across restarts.
    """
    job = StreamJob(spark, output_dir, pace)
    deduplicated_df = updates.deduplicate_updates(
        read_update_stream(job, data_dir), *SHIPMENT_COLUMNS
    )
    imputations = {
        name: Imputation(**params)
        for name, params in read_report(spark, job.folder, "fill_values").items()
    }
    if not imputations:
        imputations = fit_imputations(load_table(spark, data_dir, "shipments"))
        write_report(
            spark,
            job.folder,
            "fill_values",
            **{name: asdict(imputations[name]) for name in imputations},
        )
    return job.append(repair(deduplicated_df, imputations), "cleaned_updates")


def stream_route_performance(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain delivery metrics per route over the latest version of every shipment in the feed.

    A newer version retracts the older one from the aggregates, and empty routes are dropped.
    """
    job = StreamJob(spark, output_dir, pace)
    updates_df = read_update_stream(job, data_dir)
    ledger = RouteLedger(SnapshotStore(spark, f"{job.folder}/live_routes"))
    if not ledger.exists():
        ledger.create()
    job.run(
        job.each_batch(
            updates_df, "live_routes", lambda batch_df, _: ledger.apply(batch_df)
        )
    )
    metrics = {
        "pending": col("total") - col("late_n"),
        **means_from_partials("late", "cost"),
    }
    return ledger.totals().select(
        "route", "total", "on_time", "late", *alias_columns(metrics)
    )


def stream_daily_delivery(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count delivery reports by event date and mode, updating the counts as late data arrives.

    Messages without an event time are quarantined in ``undated_updates.parquet``.
    """
    job = StreamJob(spark, output_dir, pace)
    updates_df = read_update_stream(job, data_dir)
    undated_df = updates.deduplicate_updates(
        updates_df.filter("event_time IS NULL"), "received_at", *SHIPMENT_COLUMNS
    )
    undated_writer = job.appending(undated_df, "undated_updates")
    return job.keep_current(
        updates.daily_deliveries(updates_df), "daily_delivery", undated_writer
    )


def stream_quality_gate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    limits: QualityLimits = QUALITY_LIMITS,
) -> DataFrame:
    """Check row counts and null rates per arrival date. Failures are output as rows, not raised."""
    job = StreamJob(spark, output_dir, pace)
    checks_df = updates.daily_quality(read_update_stream(job, data_dir), limits)
    return job.keep_current(checks_df, "daily_quality")


def stream_running_statistics(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each numeric column's statistics and outcome correlation over the whole feed."""
    job = StreamJob(spark, output_dir, pace)
    stats_df = updates.running_statistics(read_update_stream(job, data_dir))
    return job.keep_current(stats_df, "running_statistics")
