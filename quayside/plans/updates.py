"""Incremental jobs that apply the update feed to stored tables. An outcome flag of 1 means late.

The jobs are idempotent: a rerun with the same ``output_dir`` resumes from the stored state, and
replayed updates have no effect. Concurrent runs on the same output folder are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from quayside.functions.expressions import alias_columns
from quayside.functions.measures import means_from_partials
from quayside.operators import updates
from quayside.operators.history import RouteHistory
from quayside.operators.ledger import RouteLedger
from quayside.operators.merging import MergedShipments
from quayside.sources.snapshots import SnapshotStore
from quayside.sources.tables import Folders, load_table
from quayside.workspace import output_folder


def merge_shipment_updates(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected shipments into the stored table, initialised from ``shipments``.

    The merge is atomic: if interrupted, it leaves the table unchanged.
    """
    updates_df = load_table(spark, data_dir, "shipment_updates")
    snapshot_store = SnapshotStore(
        spark, f"{output_folder(spark, output_dir)}/merged_shipments"
    )
    table = MergedShipments(snapshot_store)
    if not table.exists():
        table.create(load_table(spark, data_dir, "shipments"))
    table.merge(updates_df)
    return table.buckets().read().drop("event_time")


def refresh_route_totals(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Update the stored route totals of ``shipments`` and return the initial and current totals.

    A corrected shipment is subtracted from its old route and added to its new one.
    """
    ledger = RouteLedger(
        SnapshotStore(spark, f"{output_folder(spark, output_dir)}/route_totals")
    )
    if not ledger.exists():
        ledger.create(load_table(spark, data_dir, "shipments"))
    ledger.apply(load_table(spark, data_dir, "shipment_updates"))

    before_df = (
        ledger.totals(version=0).select("route", "total", "late").alias("before")
    )
    count_cols = {
        f"{name}_{snapshot}": zeroifnull(f"{snapshot}.{name}")
        for name in ("total", "late")
        for snapshot in ("before", "after")
    }
    routes_df = before_df.join(ledger.totals().alias("after"), "route", "full")
    return routes_df.select(
        "route", *alias_columns(count_cols | means_from_partials("late", "cost"))
    )


def append_batch_history(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Add daily route metrics to the history table and return the full history.

    The input may be the full feed or any subset of it. Only days with new messages are rewritten.
    """
    history = RouteHistory(spark, output_folder(spark, output_dir))
    return history.add(load_table(spark, data_dir, "shipment_updates"))


def warehouse_batch_trend(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each warehouse's daily and seven-day rolling late rates."""
    return updates.warehouse_trend(load_table(spark, data_dir, "shipment_updates"))
