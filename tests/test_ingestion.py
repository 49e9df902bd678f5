"""Test CSV line parsing and ingestion of export files from disk."""

import random
from pathlib import Path

import pytest

from quayside.operators import ordering, parsing
from quayside.plans import ingestion, ingestion_sql
from quayside.plans.cleaning import clean_shipments
from quayside.schema import LINE_SCHEMA, SHIPMENT_COLUMNS
from quayside.sources.exports import read_exports
from quayside.sources.tables import MissingInputError, load_table
from tests import datasets
from tests.comparing import assert_matches_sql, assert_same_rows, load_report
from tests.datasets import HEADER, csv_line, shipment, write_exports


@pytest.mark.parametrize(
    ("line", "status", "position", "warehouse"),
    [
        ("1,A1,Ship,3,3,200,4,low,F,5,3000,0", "loaded", None, "A1"),
        ('"+1"," a,""b"" ",Ship,3,3,200,4,low,F,5,3000,""', "loaded", None, ' a,"b" '),
        ('1,5" disk,Ship,3,3,200,4,low,F,5,3000,0', "loaded", None, '5" disk'),
        (",,,,,,,,,,,", "loaded", None, None),
        ('1,"A1,Ship,3,3,200,4,low,F,5,3000,0', "shape", None, None),
        ('1,"A"1,Ship,3,3,200,4,low,F,5,3000,0', "shape", None, None),
        ("NA,A1,Ship,3,3,200,4,low,F,5,3000", "shape", None, None),
        ("1,A1,Ship,3,3,200,4,low,F,5,3000,0,", "shape", None, None),
        ("\t", "shape", None, None),
        ("1,A1,Ship,3,3.0,NA,4,low,F,5,3000,0", "type", 5, None),
        ("1,A1,Ship,3,3,200,4,low,F,5, 3000,0", "type", 11, None),
        ("2147483648,A1,Ship,2147483648,3,200,4,low,F,5,3000,0", "type", 4, None),
        (HEADER, "type", 1, None),
        ("   ", "skipped", None, None),
    ],
)
def test_parse_lines_classifies_valid_and_malformed_lines(
    spark, line, status, position, warehouse
):
    # The malformed lines are synthetic test data.
    row = parsing.parse_lines(
        spark.createDataFrame([("a.csv", 2, line)], LINE_SCHEMA)
    ).first()
    assert (row.status, row.first_bad_position) == (status, position)
    assert status != "loaded" or row.warehouse_block == warehouse


def test_long_quoted_field_is_not_truncated(spark):
    long_value = 'a,"b' * 200_000
    line = csv_line(shipment(warehouse_block=long_value))
    lines_df = spark.createDataFrame(
        [("a.csv", 2, line), ("a.csv", 3, line[:-50])], LINE_SCHEMA
    )
    complete_row, truncated_row = (
        parsing.parse_lines(lines_df).orderBy("line_no").collect()
    )
    assert (complete_row.status, truncated_row.status) == ("loaded", "shape")
    assert complete_row.warehouse_block == long_value


def test_file_ingestion_matches_sql_on_archived_lines(spark, tmp_path, odd_dir, out):
    data_dir = write_exports(tmp_path, datasets.read_exports(odd_dir))
    loaded_df = ingestion.ingest_shipment_csv(spark, data_dir, out)
    quarantine_df = spark.read.parquet(f"{out}/quarantine.parquet")
    assert_matches_sql(loaded_df, odd_dir, ingestion_sql.LOADED_SHIPMENTS)
    assert_matches_sql(quarantine_df, odd_dir, ingestion_sql.REJECTED_LINES)
    report = load_report(out, "ingestion")
    assert (report["rows"], report["quarantined"]) == (
        loaded_df.count(),
        quarantine_df.count(),
    )
    assert tuple(report["schema"]) == SHIPMENT_COLUMNS


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    files = {
        "long.csv": [HEADER, *datasets.fuzzed_lines(random.Random(1), 600)],
        "short.csv": [HEADER, "", "x"],
    }
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 8000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    exports = read_exports(spark, write_exports(tmp_path, files, line_end="\r\n"))
    expected = [tuple(line.values()) for line in datasets.numbered_lines(files)]
    assert_same_rows(exports.numbered().collect(), expected)
    quoted_df = exports.numbered(exports.lines.line_text.contains('"'))
    assert_same_rows(quoted_df.collect(), [line for line in expected if '"' in line[2]])


def test_valid_lines_are_not_staged_unless_header_parses_as_data(
    spark, tmp_path, monkeypatch
):
    def stage_spy(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    staged_dfs, original_stage = [], ordering.stage
    monkeypatch.setattr(ordering, "stage", stage_spy)
    records = [csv_line(shipment(shipment_id)) for shipment_id in range(500)]
    data_dir = write_exports(tmp_path, {"a.csv": [HEADER, *records, "bad"]})
    assert ingestion.ingest_shipment_csv(spark, data_dir).count() == 500
    assert sum(df.count() for df in staged_dfs) == 3

    write_exports(tmp_path, {"without_header.csv": records})
    assert ingestion.ingest_shipment_csv(spark, data_dir).count() == 999


def test_ingest_by_header_infers_arbitrary_schema(spark, tmp_path, out):
    header = "Reached.on.Time_Y.N,price.net,ID,huge,note,padded,unused\n"
    Path(tmp_path, "a.csv").write_text(f'{header}1,2,+1,{2**63},"a,""b""\nc",7,\n')
    Path(tmp_path, "b.csv").write_text(f'{header}"",0.5,{2**31},1,NA, 7,""\n')
    profile_df = ingestion.ingest_csv_by_header(spark, tmp_path, out)
    expected = [
        ("reached_on_time", 1, "int", 2, 1, 50.0, 1.0, 1.0, 1.0),
        ("price.net", 2, "double", 2, 0, 0.0, 0.5, 2.0, 1.25),
        ("id", 3, "bigint", 2, 0, 0.0, 1.0, 2.0**31, 2**30 + 0.5),
        ("huge", 4, "double", 2, 0, 0.0, 1.0, 2.0**63, 2.0**62),
        ("note", 5, "string", 2, 0, 0.0, None, None, None),
        ("padded", 6, "string", 2, 0, 0.0, None, None, None),
        ("unused", 7, "string", 2, 2, 100.0, None, None, None),
    ]
    assert_same_rows(profile_df.collect(), expected)
    assert {row.note for row in load_table(spark, out, "shipments").collect()} == {
        'a,"b"\nc',
        "NA",
    }


def test_cleaning_preserves_extra_columns_with_inferred_types(spark, tmp_path):
    line = f"{csv_line(shipment())},3.000,12,x"
    Path(tmp_path, "shipments.csv").write_text(
        f"{HEADER},Weight.kg,Loyalty_score,Note\n{line}\n"
    )
    cleaned_df = clean_shipments(spark, str(tmp_path))
    extra_dtypes = [
        ("Weight.kg", "double"),
        ("Loyalty_score", "int"),
        ("Note", "string"),
    ]
    assert (cleaned_df.dtypes[12:15], cleaned_df.first()[12:15]) == (
        extra_dtypes,
        (3.0, 12, "x"),
    )


def test_reingestion_overwrites_previous_output(spark, tmp_path, out):
    for shipment_id in (1, 2):
        data_dir = write_exports(
            tmp_path, {"a.csv": [HEADER, csv_line(shipment(shipment_id))]}
        )
        loaded_df = ingestion.ingest_shipment_csv(spark, data_dir, out)
    assert [row.id for row in loaded_df.collect()] == [2]


def test_ingestion_uses_first_readable_directory(spark, tmp_path):
    Path(tmp_path, "hollow", "shipment_exports").mkdir(parents=True)
    unreadable_dirs = [
        str(tmp_path / "absent"),
        str(tmp_path / "hollow"),
        "nowhere://exports",
    ]
    valid_dir = write_exports(
        tmp_path / "filled", {"a.csv": [HEADER, csv_line(shipment())]}
    )
    assert (
        ingestion.ingest_shipment_csv(spark, [*unreadable_dirs, valid_dir]).count() == 1
    )
    with pytest.raises(MissingInputError):
        ingestion.ingest_shipment_csv(spark, unreadable_dirs)
