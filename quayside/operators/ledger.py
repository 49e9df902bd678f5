"""Delivery totals per route, maintained incrementally from the update feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from quayside.functions.expressions import alias_columns
from quayside.functions.spelling import normalized_route
from quayside.operators.columns import create_local_dataframe, union_all
from quayside.operators.lookup import with_match_flag
from quayside.operators.updates import VERSION_COLUMNS, latest_versions
from quayside.schema import COST, ID, LATE, ON_TIME, OUTCOME, UPDATE_SCHEMA
from quayside.sources.buckets import BucketedTable
from quayside.sources.snapshots import SnapshotStore
from quayside.sources.tables import write_and_reload
from quayside.workspace import run_concurrently, stage

# Compact a log bucket once it has this many parts, dropping superseded entries.
COMPACTION_INTERVAL = 20


@dataclass(frozen=True)
class RouteLedger:
    """Persisted totals per route, with a log of the latest update for each shipment.

    Totals are initialized from the opening shipments, if any. A newer update adds its own entry
    and retracts what it supersedes: an earlier update, or else all opening rows with its ID. Both
    lookups read only the buckets affected by the batch. Totals and log are committed atomically,
    so applying updates is idempotent across retries and accidental replays.
    """

    versions: SnapshotStore

    def exists(self) -> bool:
        """Return whether the ledger has been created."""
        return self.versions.latest() is not None

    def create(self, opening_shipments: DataFrame | None = None) -> None:
        """Write the entries and totals for the opening shipments, along with an empty log."""
        empty_df = create_local_dataframe(
            self.versions.spark, [], UPDATE_SCHEMA.toDDL()
        )
        with self.versions.next_version() as path:
            entries = BucketedTable.like(_to_log_entries(empty_df), self.versions.root)
            if opening_shipments is not None:
                entries = entries.with_rows(
                    _to_log_entries(opening_shipments), f"{path}/opening"
                )
            entries.save(path, "opening")
            BucketedTable.like(
                _to_log_entries(empty_df, *VERSION_COLUMNS), self.versions.root
            ).save(path, "log")
            write_and_reload(
                _sum_by_route([_route_deltas(entries.read(), 1)]),
                f"{path}/totals.parquet",
            )

    def totals(self, version: int | None = None) -> DataFrame:
        """Read the totals per route, omitting routes with no shipments.

        Returns ``total``, ``on_time``, ``late`` and the ``partial_mean_aggregates`` of the late
        flag and cost. Version 0 is the opening snapshot; the default is the latest version.
        """
        return self.versions.spark.read.parquet(
            f"{self.versions.folder(version)}/totals.parquet"
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the totals. Batches may arrive out of order."""
        spark, totals = self.versions.spark, self.totals()
        opening_table = BucketedTable.load(spark, self.versions.folder(0), "opening")
        log = BucketedTable.load(spark, self.versions.folder(), "log")
        incoming = stage(latest_versions(_to_log_entries(updates, *VERSION_COLUMNS)))
        affected_buckets = log.touched_by(incoming)
        changes = stage(_get_changed_entries(incoming, log.read(affected_buckets)))

        new_entries = changes.select(ID, "current.*")
        superseded = changes.filter("previous IS NOT NULL").select("previous.*")
        deltas = [_route_deltas(new_entries, 1), _route_deltas(superseded, -1)]
        if opening_table.folders:
            first_update_ids = changes.filter("previous IS NULL").select(ID)
            flagged = with_match_flag(
                opening_table.read(affected_buckets), first_update_ids, "replaced"
            )
            deltas.append(_route_deltas(flagged.filter("replaced"), -1))
        with self.versions.next_version() as path:
            run_concurrently(
                spark,
                lambda: write_and_reload(
                    _sum_by_route([totals, *deltas]), f"{path}/totals.parquet"
                ),
                lambda: _append_to_log(log, new_entries, path).save(path, "log"),
            )


def _to_log_entries(shipments: DataFrame, *columns: str) -> DataFrame:
    return shipments.select(
        ID, *columns, normalized_route().alias("route"), OUTCOME, COST
    )


def _get_changed_entries(incoming: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Return the IDs whose latest version changed, with ``current`` and ``previous`` entries."""
    existing = log_entries.join(incoming, ID, "semi").withColumn("logged", lit(True))
    # The version columns come first in the struct, so max() selects the latest entry.
    entry = struct(*VERSION_COLUMNS, "route", OUTCOME, COST)
    return (
        union_all([incoming.withColumn("logged", lit(False)), existing])
        .groupBy(ID)
        .agg(
            F.max(entry).alias("current"),
            F.max(when(col("logged"), entry)).alias("previous"),
        )
        .filter("NOT (current.update_id <=> previous.update_id)")
    )


def _append_to_log(
    log: BucketedTable, new_entries: DataFrame, path: str
) -> BucketedTable:
    """Append entries and compact as needed. If an ID has several entries, the latest applies."""
    log = log.with_rows(new_entries, f"{path}/changes")
    to_compact = [
        bucket
        for bucket, parts in log.folders.items()
        if len(parts) >= COMPACTION_INTERVAL
    ]
    if not to_compact:
        return log
    return log.without(to_compact).with_rows(
        latest_versions(log.read(to_compact)), f"{path}/entries"
    )


def _route_deltas(entries: DataFrame, sign: int) -> DataFrame:
    """Return each entry's contribution to its route totals; a ``sign`` of -1 retracts it."""
    outcome, cost = col(OUTCOME), col(COST)
    metrics = {
        "total": lit(1),
        "on_time": outcome == ON_TIME,
        "late": outcome == LATE,
        "late_sum": outcome,
        "late_n": outcome.isNotNull(),
        "cost_sum": cost,
        "cost_n": cost.isNotNull(),
    }
    deltas = {
        name: sign * zeroifnull(metric.cast("long")) for name, metric in metrics.items()
    }
    return entries.select("route", *alias_columns(deltas))


def _sum_by_route(dfs: list[DataFrame]) -> DataFrame:
    combined = union_all(dfs)
    sums = [F.sum(name).alias(name) for name in combined.columns if name != "route"]
    return combined.groupBy("route").agg(*sums).filter("total > 0")
