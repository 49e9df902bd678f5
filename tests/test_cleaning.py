"""Test cleaning and data quality job outputs and reports, and jobs with no SQL equivalent."""

from pathlib import Path

import pytest

from quayside.operators.cleaning import (
    clean,
    fit_imputations,
    range_violations,
    impute_with_counts,
)
from quayside.plans import cleaning, cleaning_sql, quality
from quayside.rules import OUTLIER_COLUMNS, RANGE_RULES, QualityLimits, RangeRule
from quayside.schema import (
    CALLS,
    COST,
    ID,
    PURCHASES,
    RATING,
    SHIPMENT_SCHEMA,
    WAREHOUSE,
    WEIGHT,
)
from quayside.sources.tables import MissingInputError, load_table, read_csv
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    is_near_quantile,
    quantile,
    load_report,
)
from tests.datasets import read_records, shipment, non_null_values, write_tables


def filter_within_iqr_bounds(rows, column, q1, q3):
    if q1 is None:
        return rows
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    return [
        row for row in rows if row[column] is not None and lower <= row[column] <= upper
    ]


def test_cleaning_steps_apply_in_order(spark):
    rows = [
        shipment(1, mode_of_shipment="air", weight_in_gms=900),
        shipment(2, mode_of_shipment="air", weight_in_gms=0, customer_care_calls=4),
        shipment(
            3, mode_of_shipment="Ship", weight_in_gms=1100, product_importance=" HIGH"
        ),
        shipment(
            4, mode_of_shipment="ship ", weight_in_gms=1200, customer_care_calls=99
        ),
        shipment(
            5, mode_of_shipment="SHIPPING", weight_in_gms=90_000, customer_care_calls=4
        ),
        shipment(6, mode_of_shipment=None, weight_in_gms=None, gender=None),
    ]
    raw_df = spark.createDataFrame(rows, SHIPMENT_SCHEMA)
    cleaned = {row.id: row for row in clean(raw_df).rows.collect()}
    assert sorted(cleaned) == [1, 2, 3, 4, 6]
    # Imputation uses the most frequent raw value, although Ship is the mode after normalization.
    assert (cleaned[6].mode_of_shipment, cleaned[6].weight_in_gms) == ("Flight", 1100)
    assert cleaned[6].gender is None
    assert (cleaned[2].weight_in_gms, cleaned[2].weight_category) == (1000, "Light")
    assert (cleaned[2].cost_per_gram, cleaned[4].customer_care_calls) == (0.2, 2)
    assert (cleaned[3].product_importance, cleaned[3].high_maintenance) == ("high", 0)


def test_cleaned_csv_round_trips_and_is_overwritten(spark, small_dir, odd_dir, out):
    cleaning.clean_shipments(spark, small_dir, out)
    row_count = cleaning.clean_shipments(spark, odd_dir, out).count()
    stored_df = read_csv(spark, f"{out}/{cleaning.CLEANED_CSV}")
    assert_matches_sql(stored_df, odd_dir, cleaning_sql.CLEANED_SHIPMENTS)

    raw = read_records(odd_dir, "shipments")
    report = load_report(out, "cleaning")
    assert report["missing"] == {
        name: len(raw) - len(non_null_values(raw, name)) for name in raw[0]
    }
    assert report["input_rows"] == len(raw)
    assert report["missing_pct"] == {
        k: 100 * n / len(raw) for k, n in report["missing"].items()
    }
    assert tuple(report["outliers_removed"]) == OUTLIER_COLUMNS
    assert (
        report["rows"]
        == row_count
        == len(raw) - sum(report["outliers_removed"].values())
    )


def test_failed_copy_is_reported_and_stale_copy_is_ignored(
    spark, small_dir, sparse_dir, out
):
    cleaning.clean_shipments(spark, small_dir, out)
    cleaned_df = cleaning.clean_shipments(
        spark, sparse_dir, out, copy_dir="nowhere://spare"
    )
    (failed_copy,) = load_report(out, "cleaning")["failed_copies"]
    assert failed_copy.startswith("nowhere://spare")
    assert_matches_sql(cleaned_df, sparse_dir, cleaning_sql.CLEANED_SHIPMENTS)


def test_read_cleaned_falls_back_to_csv_when_parquet_is_corrupt(spark, sparse_dir, out):
    rows = cleaning.clean_shipments(spark, sparse_dir, out).collect()
    # Deliberately corrupt the Parquet files for this test.
    for part_file in Path(out, cleaning.CLEANED_PARQUET).glob("*.parquet"):
        part_file.write_text("damaged on purpose")
    assert_same_rows(cleaning.read_cleaned(spark, out).collect(), rows)


def test_missing_input_raises_error(spark, out):
    with pytest.raises(MissingInputError):
        cleaning.clean_shipments(spark, out)
    with pytest.raises(MissingInputError):
        cleaning.read_cleaned(spark, out)


@pytest.mark.parametrize(
    ("columns", "derived"),
    [([ID, WEIGHT], ["weight_category"]), ([WAREHOUSE], []), ([ID], [])],
)
def test_rules_for_missing_columns_are_skipped(spark, small_dir, out, columns, derived):
    cleaning.store_cleaned(
        load_table(spark, small_dir, "shipments").select(*columns), out
    )
    assert cleaning.read_cleaned(spark, out).columns == columns + derived


def test_nan_counts_as_missing_in_double_column(spark):
    costs_df = spark.createDataFrame(
        zip([1.5, float("nan"), None, 2.5, 9.0]), f"{COST} double"
    )
    imputations = fit_imputations(costs_df)
    assert (imputations[COST].missing, imputations[COST].fill_value) == (2, 2.5)
    expected = [(1.5, 0), (2.5, 1), (2.5, 1), (2.5, 0), (9.0, 0)]
    assert_same_rows(impute_with_counts(costs_df, imputations).collect(), expected)


def test_validated_table_has_no_range_violations(spark, odd_dir, out):
    assert cleaning.validate_ranges(spark, odd_dir, out).count() > 0
    validated_df = load_table(spark, out, "validated_shipments")
    assert validated_df.count() == len(read_records(odd_dir, "shipments"))
    assert range_violations(validated_df, ID).count() == 0


def test_range_rules_can_be_overridden(spark, sparse_dir):
    rule = RangeRule(PURCHASES, minimum=0, default=7)
    violations_df = cleaning.validate_ranges(spark, sparse_dir, range_rules=[rule])
    assert_same_rows(violations_df.collect(), [(1, PURCHASES, -1, "below_min", 7)])


@pytest.mark.parametrize("tables", ["sample", "odd", "sparse", "empty"])
def test_outliers_are_removed_until_stable(spark, request, out, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    rows, expected, iteration, previous_count = (
        read_records(data_dir, "shipments"),
        [],
        0,
        None,
    )
    while previous_count != len(rows):
        iteration = iteration + 1
        previous_count = len(rows)
        for step, column in enumerate(OUTLIER_COLUMNS, start=1):
            q1, q3 = (quantile(non_null_values(rows, column), p) for p in (0.25, 0.75))
            inliers = filter_within_iqr_bounds(rows, column, q1, q3)
            expected.append((iteration, step, column, q1, q3, len(rows), len(inliers)))
            rows = inliers

    log_df = cleaning.remove_outliers_until_stable(spark, data_dir, out)
    assert_same_rows(log_df.collect(), expected)
    inliers_df = load_table(spark, out, "stable_shipments")
    assert_same_rows(inliers_df.collect(), [row.values() for row in rows])


@pytest.mark.parametrize(
    ("tables", "error"),
    [
        ("sample", 0.01),
        ("sample", 0.2),
        ("odd", 0.01),
        ("sparse", 0.01),
        ("empty", 0.01),
    ],
)
def test_approximate_cleaning_is_consistent_with_estimates(
    spark, request, out, tables, error
):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    estimates = cleaning.clean_shipments_approximate(
        spark, data_dir, out, error
    ).collect()
    rows = read_records(data_dir, "shipments")
    assert len(estimates) == 6

    for name, missing, fill_value, *_ in estimates:
        assert missing == len(rows) - len(non_null_values(rows, name))
        assert is_near_quantile(fill_value, non_null_values(rows, name), 0.5, error)
        rows = [row | {name: fill_value} if row[name] is None else row for row in rows]
    for rule in RANGE_RULES:
        valid_range = range(
            rule.minimum, 2**31 if rule.maximum is None else rule.maximum + 1
        )
        for row in rows:
            if row[rule.column] is not None and row[rule.column] not in valid_range:
                row[rule.column] = rule.default

    steps = sorted((row for row in estimates if row.step), key=lambda row: row.step)
    assert [step.variable for step in steps] == [CALLS, RATING, COST, WEIGHT]
    for step in steps:
        assert is_near_quantile(
            step.q1, non_null_values(rows, step.variable), 0.25, error
        )
        assert is_near_quantile(
            step.q3, non_null_values(rows, step.variable), 0.75, error
        )
        inliers = filter_within_iqr_bounds(rows, step.variable, step.q1, step.q3)
        assert (step.rows_in, step.rows_out) == (len(rows), len(inliers))
        rows = inliers
    stored_df = cleaning.read_cleaned(spark, out).select(ID, COST, WEIGHT)
    assert_same_rows(
        stored_df.collect(), [(row[ID], row[COST], row[WEIGHT]) for row in rows]
    )


@pytest.mark.parametrize(
    ("rows", "gaps", "failed"),
    [(100, 30, []), (100, 31, [RATING]), (99, 0, ["min_records"])],
)
def test_quality_gate_reports_overall_status(spark, tmp_path, out, rows, gaps, failed):
    shipments = [
        shipment(n, customer_rating=None if n < gaps else 3) for n in range(rows)
    ]
    quality.quality_gate(spark, write_tables(tmp_path, shipments=shipments), out)
    assert load_report(out, "quality") == {"passed": not failed, "failed": failed}


def test_enforced_quality_gate_raises_on_export_but_not_warehouse_failures(
    spark, odd_dir
):
    assert (
        quality.quality_gate(spark, odd_dir, enforce=True).filter("NOT passed").count()
        > 0
    )
    with pytest.raises(quality.ExportQualityError, match="min_records"):
        quality.quality_gate(
            spark, odd_dir, limits=QualityLimits(min_records=10**6), enforce=True
        )
