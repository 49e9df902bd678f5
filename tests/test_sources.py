"""Tests for table I/O, snapshots and the shared working directory."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from quayside import workspace
from quayside.operators.columns import with_export_headers
from quayside.reporting import read_report, write_report
from quayside.schema import SHIPMENT_SCHEMA
from quayside.sources import files, tables
from quayside.sources.snapshots import SnapshotStore, VersionedTable
from tests.comparing import assert_same_rows
from tests.datasets import HEADER, shipment


@pytest.mark.parametrize("name", ["shipments.csv", "shipments.parquet"])
def test_round_trip_preserves_edge_case_strings(spark, odd_dir, out, name):
    shipments_df = tables.load_table(spark, odd_dir, "shipments")
    row_count = tables.write_table(with_export_headers(shipments_df), f"{out}/{name}")
    reloaded_df = tables.load_table(spark, out, "shipments")
    assert reloaded_df.schema == SHIPMENT_SCHEMA
    assert row_count == shipments_df.count()
    assert_same_rows(reloaded_df.collect(), shipments_df.collect())


@pytest.mark.parametrize("text", ["a\r\nb", "a\rb", "a\nb", "\r", "a\0b"])
def test_csv_round_trip_preserves_control_characters_in_first_record(spark, out, text):
    rows = [(text, "x"), ("plain", text)]
    tables.write_csv(
        spark.createDataFrame(rows, "a string, b string"), out, single_file=True
    )
    assert_same_rows(tables.read_csv(spark, out).collect(), rows)


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    csv_path = Path(tmp_path, "shipments.csv")
    for text, is_splittable in (('say "no", twice', True), ("two\nlines", False)):
        rows = [shipment(i, warehouse_block=text, gender=None) for i in range(500)]
        with csv_path.open("w", newline="") as stream:
            csv.writer(stream).writerows(
                [HEADER.split(","), *[row.values() for row in rows]]
            )
        df = tables.read_table(spark, str(csv_path))
        assert (df.rdd.getNumPartitions() > 4) == is_splittable
        assert_same_rows(df.collect(), [row.values() for row in rows])


def test_read_csv_supports_schema_inference_and_glob_patterns(spark, tmp_path):
    for part in "12":
        Path(tmp_path, f"part{part}.csv").write_text(f"ID,share,note\n{part},0.5,x\n")
    Path(tmp_path, "readme.txt").write_text("not a table")
    inferred_df = tables.read_csv(spark, f"{tmp_path}/*.csv", infer=True)
    assert inferred_df.dtypes == [
        ("ID", "int"),
        ("share", "double"),
        ("note", "string"),
    ]
    assert inferred_df.count() == 2


def test_load_table_raises_on_malformed_values(spark, tmp_path):
    Path(tmp_path, "shipments.csv").write_text(
        f"{HEADER}\n1,A1,Ship,many,3,200,4,low,F,5,3000,0\n"
    )
    with pytest.raises(tables.STORAGE_ERRORS):
        tables.load_table(spark, str(tmp_path), "shipments")


def test_corrupt_table_falls_back_to_next_directory(spark, tmp_path, sparse_dir):
    # Simulate a corrupt Parquet file.
    Path(tmp_path, "shipments.parquet").write_text("no Parquet at all")
    assert tables.load_table(spark, [tmp_path, sparse_dir], "shipments").count() == 4
    with pytest.raises(tables.MissingInputError, match="shipments.parquet"):
        tables.load_table(spark, str(tmp_path), "shipments")


def test_failed_replace_leaves_table_unchanged(spark, out):
    table = VersionedTable(spark, out)
    table.replace(spark.range(3))
    original_df = table.read()
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert table.read().count() == 3

    table.replace(table.read().union(spark.range(2)))
    assert (table.latest(), table.read().count(), original_df.count()) == (1, 5, 3)


def test_snapshot_version_increments_on_commit(spark, out):
    store = SnapshotStore(spark, out)
    for version in range(12):
        with store.next_version() as version_dir:
            assert store.latest() == (version - 1 if version else None)
        assert store.folder() == store.folder(version) == version_dir


def test_concurrent_writes_are_isolated(spark, out):
    table = VersionedTable(spark, out)
    with table.next_version() as slow_writer_dir:
        table.replace(spark.range(3))
        spark.range(5).write.parquet(slow_writer_dir)
    assert table.read().count() in (3, 5)


def test_truncated_report_is_treated_as_missing(spark, out):
    write_report(spark, out, "load", rows=3)
    assert read_report(spark, out, "load") == {"rows": 3}
    files.write_text(spark, f"{out}/reports/load.json", '{"ro')
    assert read_report(spark, out, "load") == {}


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    Path(tmp_path, "a").write_text("1")
    before = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == before
    Path(tmp_path, "b").write_text("2")
    assert files.fingerprint(spark, str(tmp_path)) != before


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.stage(spark.range(5)).inputFiles()
    )
    assert workspace.output_folder(spark, None).startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(spark)
