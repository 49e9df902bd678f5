"""Upserts from the update feed into the persisted shipment table."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from quayside.operators.lookup import with_match_flag
from quayside.operators.updates import VERSION_COLUMNS, latest_versions
from quayside.schema import ID, SHIPMENT_COLUMNS
from quayside.sources.buckets import BucketedTable
from quayside.sources.snapshots import SnapshotStore
from quayside.workspace import run_concurrently, stage

# This many IDs are guaranteed to fit in a single broadcast.
IDS_PER_PASS = 1_000_000

_TABLE = "shipments"
_MAX_CONCURRENT_PASSES = 4


@dataclass(frozen=True)
class MergedShipments:
    """A shipment table that tracks the ``update_id`` and ``action`` of each row's latest change.

    Merged rows store their version, so a late-arriving older update cannot overwrite them. Each
    merge is committed atomically.
    """

    versions: SnapshotStore

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.versions.latest() is not None

    def create(self, shipments: DataFrame) -> None:
        """Create the table from the initial shipments, with no updates applied."""
        rows = shipments.select(
            *SHIPMENT_COLUMNS,
            lit(None).cast("timestamp").alias("event_time"),
            lit(None).cast("long").alias("update_id"),
            lit("kept").alias("action"),
        )
        with self.versions.next_version() as path:
            table = BucketedTable.like(rows, self.versions.root)
            table.with_rows(rows, f"{path}/rows").save(path, _TABLE)

    def buckets(self) -> BucketedTable:
        """Load the latest version of the bucketed table."""
        return BucketedTable.load(self.versions.spark, self.versions.folder(), _TABLE)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch, keeping the latest row per updated ID and leaving other rows unchanged.

        Only buckets containing an updated ID are read, once each. Their rows are split, without a
        shuffle, by whether their ID matches an update.
        """
        incoming = updates.select(
            *SHIPMENT_COLUMNS, *VERSION_COLUMNS, lit("inserted").alias("action")
        )
        ids = stage(incoming.select(ID).distinct())
        target = self.buckets()
        affected_buckets = target.touched_by(ids)
        unchanged = target.without(affected_buckets)
        matched = target.without(target.folders)

        with self.versions.next_version() as path:

            def split_buckets(buckets: list[int]) -> str:
                pass_path = f"{path}/pass-{buckets[0]}"
                flagged = read_buckets_with_match_flag(target, buckets, ids)
                flagged.write.partitionBy("contested", "bucket").parquet(pass_path)
                return pass_path

            passes = [
                partial(split_buckets, buckets)
                for buckets in _group_buckets_into_passes(affected_buckets)
            ]
            for pass_path in run_concurrently(
                target.spark, *passes, workers=_MAX_CONCURRENT_PASSES
            ):
                unchanged = unchanged.with_written(f"{pass_path}/contested=false")
                matched = matched.with_written(f"{pass_path}/contested=true")
            upserts = _resolve_upserts(matched.read().unionByName(incoming))
            unchanged.with_rows(upserts, f"{path}/winners").save(path, _TABLE)


def read_buckets_with_match_flag(
    table: BucketedTable, buckets: list[int], ids: DataFrame
) -> DataFrame:
    """Read the given buckets, adding ``bucket`` and a ``contested`` flag for IDs in ``ids``."""
    rows = table.read(buckets).select("*", table.bucket())
    return with_match_flag(rows, ids.filter(table.bucket().isin(buckets)), "contested")


def _group_buckets_into_passes(
    id_counts_by_bucket: Mapping[int, int],
) -> Iterator[list[int]]:
    """Yield bucket groups of at most ``IDS_PER_PASS`` IDs; a larger bucket gets its own group."""
    group, total = [], 0
    for bucket, id_count in id_counts_by_bucket.items():
        if group and total + id_count > IDS_PER_PASS:
            yield group
            group, total = [], 0
        group.append(bucket)
        total += id_count
    if group:
        yield group


def _resolve_upserts(candidates: DataFrame) -> DataFrame:
    latest = latest_versions(
        candidates, was_stored=bool_or(col("action") != "inserted")
    )
    return latest.withColumn("action", expr("if(was_stored, 'updated', 'inserted')"))
