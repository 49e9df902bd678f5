"""Test the tables and reports written by the analysis jobs."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from quayside.plans import correlation, correlation_sql, exploration, exploration_sql
from quayside.plans.cleaning import clean_shipments
from quayside.plans.quality_sql import COLUMN_QUALITY
from quayside.sources.tables import MissingInputError, load_table, read_csv
from tests.comparing import assert_matches_sql, assert_same_rows, load_report
from tests.datasets import read_records, write_tables


def table_names(directory):
    return {path.stem for path in Path(directory).glob("*.parquet")}


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    return clean_shipments(spark, small_dir)


def test_exploration_report_writes_all_sections_to_one_directory(spark, odd_dir, out):
    exploration.build_exploration_report(spark, odd_dir, out)
    section_queries = {
        "headline": exploration_sql.REPORT_HEADLINE,
        "statistics": exploration_sql.NUMERIC_STATISTICS,
        "correlations": correlation_sql.GRADED_CORRELATIONS,
        "categories": exploration_sql.CATEGORY_PROFILE,
        "quality": COLUMN_QUALITY,
    }
    sections_dir = load_report(out, "exploration")["sections"]
    assert table_names(sections_dir) == set(section_queries)
    for name, query in section_queries.items():
        assert_matches_sql(load_table(spark, sections_dir, name), odd_dir, query)


def test_cleaned_correlation_job_writes_matrix_and_summary(spark, small_dir, out):
    matrix_df = correlation.correlate_cleaned_features(spark, small_dir, out)
    stored_df = read_csv(spark, f"{out}/cleaned_correlations.csv", matrix_df.schema)
    assert_same_rows(stored_df.collect(), matrix_df.collect())
    cells = {
        (row.feature1, row.feature2): row.correlation for row in matrix_df.collect()
    }
    assert all(cells[a, b] == cells[b, a] and cells[a, a] == 1 for a, b in cells)

    report = load_report(out, "cleaned_correlations")
    assert [pair["position"] for pair in report["strongest_pairs"]] == list(
        range(1, 11)
    )
    assert report["with_outcome"][0]["feature"] == "discount_offered"
    assert {row["importance_level"] for row in report["with_outcome"]} <= {
        "High",
        "Medium",
        "Low",
    }


def test_falls_back_to_raw_export_when_training_file_is_missing(
    spark, odd_dir, tmp_path, out
):
    data_dir = write_tables(
        tmp_path, shipments=read_records(odd_dir, "train_shipments")
    )
    matrix_df = correlation.analyse_target_correlations(spark, data_dir, out)
    assert_matches_sql(matrix_df, odd_dir, correlation_sql.TRAINING_MATRIX)
    assert read_csv(spark, f"{out}/correlations.csv").count() == 121
    selected_column_count = len(load_report(out, "correlations")["ranking"]) + 1
    assert (
        read_csv(spark, f"{out}/related_correlations.csv").count()
        == selected_column_count**2
    )
