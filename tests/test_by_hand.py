"""Test ties, nulls and boundary values on small tables with hand-computed expected results."""

import math
from datetime import date

import pytest

from quayside.plans import cleaning, correlation, exploration, features, quality
from quayside.plans.updates import warehouse_batch_trend
from quayside.schema import OUTCOME, SHORT_NAMES
from tests.comparing import assert_same_rows
from tests.datasets import shipment, update, write_tables

COLUMN_BY_SHORT_NAME = {short_name: name for name, short_name in SHORT_NAMES.items()}
SQRT_HALF = math.sqrt(0.5)


def make_shipments(**columns):
    """Build default shipments with IDs starting at 1, overriding columns by short name."""
    names = [COLUMN_BY_SHORT_NAME.get(short_name, short_name) for short_name in columns]
    rows = zip(*columns.values(), strict=True)
    return [
        shipment(row_id, **dict(zip(names, row)))
        for row_id, row in enumerate(rows, start=1)
    ]


def make_score_records(*rows):
    return [
        dict(zip(("id", "model_name", "probability", OUTCOME), row)) for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, where="true", **tables):
        return job(spark, write_tables(tmp_path, **tables)).filter(where).collect()

    return run_job


def test_profile_counts_only_nulls_as_missing_and_raw_values_as_distinct(run):
    rows = make_shipments(
        gender=[None, "", " ", "NaN", "F", "F", "f", "f "], cost=[None] * 8
    )
    actual = run(quality.column_quality_profile, "missing > 0", shipments=rows)
    expected = [
        ("gender", "string", 8, 1, 12.5, 6),
        ("cost_of_product", "int", 8, 8, 100.0, 0),
    ]
    assert_same_rows(actual, expected)


def test_category_normalization_trims_spaces_but_not_tabs(run):
    rows = make_shipments(
        warehouse=[" é1", "  ", None],
        mode=["AIR ", "AIR ", "ship\t"],
        importance=["High", "x", "x"],
    )
    expected = [
        ("warehouse_block", " é1", "É1", True, 1),
        ("warehouse_block", "  ", "", False, 1),
        ("warehouse_block", None, None, False, 1),
        ("mode_of_shipment", "AIR ", "Flight", True, 2),
        ("mode_of_shipment", "ship\t", "SHIP\t", False, 1),
        ("product_importance", "High", "high", True, 1),
        ("product_importance", "x", "x", False, 2),
    ]
    assert_same_rows(run(cleaning.category_spelling_map, shipments=rows), expected)


def test_range_rules_apply_to_imputed_values_with_inclusive_bounds(run):
    rows = make_shipments(rating=[None, 5, 6, 9, 9], discount=[None, 0, 100, 101, -1])
    actual = run(cleaning.repair_shipments, shipments=rows)
    repaired = [(row.id, row.customer_rating, row.discount_offered) for row in actual]
    assert_same_rows(
        repaired, [(1, 3, 0), (2, 5, 0), (3, 3, 100), (4, 3, 0), (5, 3, 0)]
    )


OUTLIER_SHIPMENTS = make_shipments(
    calls=[0, 1, 4, 4, 5, 6, 6, 9, 10, None],
    rating=[None] * 10,
    cost=[900, 100, 100, 100, 100, 100, 100, 101, 900, 900],
)


def test_outlier_cascade_computes_each_step_on_remaining_rows(run):
    expected = [
        (1, "customer_care_calls", 10, 4, 6, 1.0, 9.0, 1, 1, 1, 7),
        (2, "customer_rating", 7, None, None, None, None, 0, 0, 0, 7),
        (3, "cost_of_product", 7, 100, 100, 100.0, 100.0, 0, 0, 1, 6),
        (4, "weight_in_gms", 6, 3000, 3000, 3000.0, 3000.0, 0, 0, 0, 6),
    ]
    assert_same_rows(
        run(cleaning.outlier_cascade_report, shipments=OUTLIER_SHIPMENTS), expected
    )


def test_one_pass_outlier_detection_uses_all_rows_for_each_column(run):
    rows = [OUTLIER_SHIPMENTS[0] | {"weight_in_gms": 2999}, *OUTLIER_SHIPMENTS[1:]]
    expected = [
        (1, 0, None, 900, 2999, "customer_care_calls,weight_in_gms"),
        (9, 10, None, 900, 3000, "customer_care_calls"),
    ]
    assert_same_rows(run(cleaning.flag_outliers_one_pass, shipments=rows), expected)


RATED_SHIPMENTS = make_shipments(
    rating=[1, 3, None, 5], late=[0, 1, None, 1], weight=[1000, 1000, 1000, 1001]
)


def test_cleaning_impact_reflects_imputation_and_outlier_removal(run):
    expected = [
        ("raw", "customer_rating", 4, 1, 3.0, 2.0, 1, 5, math.sqrt(3) / 2),
        ("cleaned", "customer_rating", 3, 0, 7 / 3, math.sqrt(4 / 3), 1, 3, 1.0),
    ]
    actual = run(
        cleaning.cleaning_impact,
        "variable = 'customer_rating'",
        shipments=RATED_SHIPMENTS,
    )
    assert_same_rows(actual, expected)


def test_medians_interpolate_and_undefined_statistics_are_null(run):
    rows = make_shipments(
        calls=[-1, 1],
        rating=[None, 5],
        cost=[None] * 2,
        discount=[1, 4],
        weight=[10, 10],
    )
    expected = [
        ("customer_care_calls", "median", 0.0, 0.0, 0.0),
        ("customer_rating", "median", 5.0, 0.5, 0.5),
        ("cost_of_product", "median", None, None, None),
        ("prior_purchases", "median", 4.0, 0.4, 0.4),
        ("discount_offered", "median", 2.5, 0.25, 0.25),
        ("weight_in_gms", "median", 10.0, 1.0, 1.0),
        ("customer_care_calls", "cv", None, None, None),
        ("customer_rating", "cv", None, None, None),
        ("cost_of_product", "cv", None, None, None),
        ("prior_purchases", "cv", 0.0, 0.0, 0.0),
        ("discount_offered", "cv", 1.2 * SQRT_HALF, 1.0, 1.0),
        ("weight_in_gms", "cv", 0.0, 0.0, 0.0),
    ]
    actual = run(
        exploration.describe_numerics, "statistic IN ('median', 'cv')", shipments=rows
    )
    assert_same_rows(actual, expected)


def test_box_plot_whiskers_include_values_on_iqr_bounds(run):
    expected = [
        ("customer_care_calls", 9, 0, 1, 4, 5, 6, 9, 10, 1, 1),
        ("customer_rating", 0, *[None] * 7, 0, 0),
    ]
    assert_same_rows(
        run(exploration.box_plot_statistics, "n < 10", shipments=OUTLIER_SHIPMENTS),
        expected,
    )


CORRELATED_SHIPMENTS = make_shipments(
    late=[0, 0, 1, 1],
    calls=[2, 2, 1, 1],
    rating=[1, None, 5, 5],
    cost=[0, 8, 6, 14],
    purchases=[0, 24, 10, 34],
    discount=[0, 1, 0, 1],
    mode=["Road", "Ship", "Road", "Flight"],
    gender=[None, "F", "F", "M"],
)


def test_correlation_ranking_labels_strength_and_breaks_ties_by_name(run):
    expected = [
        ("customer_care_calls", 4, -1.0, "Very Strong", "High", 1),
        ("customer_rating", 3, 1.0, "Very Strong", "High", 2),
        ("cost_of_product", 4, 3 / 5, "Strong", "High", 3),
        ("prior_purchases", 4, 5 / 13, "Moderate", "Medium", 4),
        ("discount_offered", 4, 0.0, "Very Weak", "Low", 5),
        ("weight_in_gms", 4, None, None, None, 6),
    ]
    assert_same_rows(
        run(correlation.target_correlation_strength, shipments=CORRELATED_SHIPMENTS),
        expected,
    )


def test_strongest_correlations_exclude_undefined_and_negligible_values(run):
    ranking = [
        ("customer_rating", 1.0, 1),
        ("gender", 0.71, 2),
        ("cost_of_product", 0.6, 3),
        ("prior_purchases", 0.38, 4),
        ("mode_of_shipment", -0.71, 5),
        ("customer_care_calls", -1.0, 6),
    ]
    expected = [("top", *row) for row in ranking[:5]] + [
        ("bottom", *row) for row in ranking[1:]
    ]
    actual = run(
        correlation.strongest_target_correlations, train_shipments=CORRELATED_SHIPMENTS
    )
    assert_same_rows(actual, expected)


def test_feature_bins_include_upper_bounds_and_assign_nulls_to_last_bin(run):
    rows = make_shipments(
        weight=[1000, 5000, 5500, 0, None],
        cost=[100, 300, 330, 101, None],
        discount=[7, 8, 20, 21, None],
        calls=[4, 3, 4, 9, None],
        importance=["high", "high", "High", None, "high"],
        warehouse=["A1", " a", None, "A1", None],
        mode=["Ship", "air", "Road", None, None],
        rating=[2**31 - 1, 1, 0, -1, None],
    )
    expected = [
        (1, 0.1, "Light", "Light", "Low", "Low", 1, "A1_Ship", 2**33 - 4),
        (2, 0.06, "Medium", "Medium", "Medium", "Medium", 0, " a_air", 4),
        (3, 0.06, "Heavy", "Medium", "High", "Medium", 0, "Road", 0),
        (4, None, "Light", "Light", "Medium", "High", 0, "A1", -4),
        (5, None, "Heavy", "Heavy", "High", "High", 0, "", None),
    ]
    assert_same_rows(run(features.derive_shipment_features, shipments=rows), expected)


def test_trailing_week_uses_calendar_days_and_weights_by_update_count(run):
    outcomes = [(0, 1), (0, 1), (0, 0), (3, None), (6, 0), (7, 1), (30, 0)]
    updates = [
        update(n, 1, 0, day, reached_on_time=flag)
        for n, (day, flag) in enumerate(outcomes)
    ]
    expected = [
        ("A1", date(2025, 1, 1), 3, 2 / 3, None, None, 3, 2 / 3),
        ("A1", date(2025, 1, 7), 1, 0.0, date(2025, 1, 1), 2 / 3, 4, 0.5),
        ("A1", date(2025, 1, 8), 1, 1.0, date(2025, 1, 7), 0.0, 2, 0.5),
        ("A1", date(2025, 1, 31), 1, 0.0, date(2025, 1, 8), 1.0, 1, 0.0),
    ]
    assert_same_rows(
        run(warehouse_batch_trend, shipment_updates=[*updates, updates[0]]), expected
    )
