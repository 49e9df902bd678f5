"""Tests that incremental loads converge regardless of batching, order, replays or interruptions."""

import random
from pathlib import Path

import pytest

from quayside.operators import history, ledger, merging
from quayside.plans import updates, updates_sql
from quayside.sources import files
from quayside.sources.buckets import BucketedTable
from quayside.sources.snapshots import SnapshotStore
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import read_records, shipment, update, write_tables


def test_upsert_replaces_all_matching_rows_with_latest_event(spark, tmp_path):
    events = [
        update(1, 1, hour=5, gender=None),
        update(2, 1, hour=4),
        update(3, 1, hour=None),
        update(4, 3, hour=7),
        update(5, 3, hour=7, gender="M"),
    ]
    existing_rows = [shipment(1), shipment(1, gender="M"), shipment(2), shipment(2)]
    data_dir = write_tables(
        tmp_path, shipments=existing_rows, shipment_updates=events * 2
    )
    merged_df = updates.merge_shipment_updates(spark, data_dir)
    assert_same_rows(
        merged_df.select("id", "gender", "update_id", "action").collect(),
        [
            (1, None, 1, "updated"),
            *[(2, "F", None, "kept")] * 2,
            (3, "M", 5, "inserted"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (updates.merge_shipment_updates, updates_sql.MERGED_SHIPMENTS),
        (updates.refresh_route_totals, updates_sql.ROUTE_TOTALS),
    ],
    ids=["merge", "totals"],
)
def test_out_of_order_and_replayed_batches_match_single_batch(
    spark, odd_dir, tmp_path, out, monkeypatch, job, statement
):
    monkeypatch.setattr(ledger, "COMPACTION_INTERVAL", 2)
    monkeypatch.setattr(merging, "IDS_PER_PASS", 100)
    events = read_records(odd_dir, "shipment_updates")
    random.Random(3).shuffle(events)
    for index, batch in enumerate(
        [events[0::3], events[1::3], events[0::3], events[2::3], events]
    ):
        batch_dir = write_tables(tmp_path / str(index), shipment_updates=batch)
        result_df = job(spark, [batch_dir, odd_dir], out)
        if index >= 3:
            assert_matches_sql(result_df, odd_dir, statement)


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, out, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    initial_dir = write_tables(
        tmp_path / "first", shipments=[shipment(1)], shipment_updates=[]
    )
    updates_dir = write_tables(
        tmp_path / "second", shipment_updates=[update(1, 2, hour=0)]
    )
    updates.merge_shipment_updates(spark, initial_dir, out)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", raise_interrupt)
        updates.merge_shipment_updates(spark, updates_dir, out)
    table = merging.MergedShipments(SnapshotStore(spark, f"{out}/merged_shipments"))
    assert table.buckets().read().count() == 1
    assert updates.merge_shipment_updates(spark, updates_dir, out).count() == 2


@pytest.mark.parametrize(
    "job", [updates.merge_shipment_updates, updates.refresh_route_totals]
)
def test_small_batch_reads_and_writes_only_affected_bucket(
    spark, odd_dir, tmp_path, out, monkeypatch, job
):
    def spy_read(table, buckets=None):
        df = original_read(table, buckets)
        if buckets is not None:
            read_files.extend(map(Path, df.inputFiles()))
        return df

    job(spark, odd_dir, out)
    existing_files = set(Path(out).glob("**/bucket=*/*.parquet"))
    read_files = []
    original_read = BucketedTable.read
    monkeypatch.setattr(BucketedTable, "read", spy_read)
    job(
        spark,
        write_tables(tmp_path, shipment_updates=[update(10**9, 5, hour=10**5)]),
        out,
    )

    new_files = set(Path(out).glob("**/bucket=*/*.parquet")) - existing_files
    assert len({path.parent.name for path in existing_files}) == 8
    assert (
        read_files
        and new_files
        and len({path.parent.name for path in [*read_files, *new_files]}) == 1
    )


def filter_by_day(events, day):
    return [
        row
        for row in events
        if row["received_at"] == update(0, 0, 0, day)["received_at"]
    ]


BATCHING_STRATEGIES = {
    "daily with copies": lambda events: [
        [*filter_by_day(events, day), *filter_by_day(events, day - 1)[:1]]
        for day in (0, 1, 2, 900)
    ],
    "a day in two parts": lambda events: [
        events[::2],
        filter_by_day(events, 2),
        events[1::2],
    ],
    "shuffled": lambda events: [
        random.Random(0).sample(events, len(events))[n::3] for n in (2, 0, 2, 1)
    ],
    "future row first": lambda events: [events[-9:], events[:-9]],
}


@pytest.mark.parametrize("division", BATCHING_STRATEGIES)
def test_history_is_independent_of_batching_strategy(spark, tmp_path, out, division):
    events = [
        update(n, n % 7, 0, n % 3, cost_of_product=n, reached_on_time=n % 2)
        for n in range(60)
    ]
    events.append(update(60, 1, 0, day=900))
    for index, batch in enumerate(BATCHING_STRATEGIES[division](events)):
        batch_dir = write_tables(tmp_path / str(index), shipment_updates=batch)
        result_df = updates.append_batch_history(spark, batch_dir, out)
    all_events_dir = write_tables(tmp_path / "whole", shipment_updates=events)
    assert_matches_sql(result_df, all_events_dir, updates_sql.ROUTE_HISTORY)


def test_history_resumes_after_interrupt_without_rewriting_unaffected_partitions(
    spark, tmp_path, out, monkeypatch
):
    def list_first_partition_files():
        return sorted(
            Path(out, "route_history.parquet", "batch_date=2025-01-01").iterdir()
        )

    def interrupt_on_update_events(df):
        if "update_id" in df.columns:
            raise KeyboardInterrupt
        return original_by_day(df)

    events = [update(n, n, 0, day=n // 2) for n in range(6)]
    original_by_day = history._by_day
    updates.append_batch_history(
        spark, write_tables(tmp_path, shipment_updates=events[:3]), out
    )
    original_files = list_first_partition_files()
    data_dir = write_tables(tmp_path, shipment_updates=events)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(history, "_by_day", interrupt_on_update_events)
        updates.append_batch_history(spark, data_dir, out)
    resumed_df = updates.append_batch_history(spark, data_dir, out)
    assert_matches_sql(resumed_df, data_dir, updates_sql.ROUTE_HISTORY)
    assert list_first_partition_files() == original_files
