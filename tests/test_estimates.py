"""Test that sketch-based estimates stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from quayside.operators.quality import estimated_column_profile
from quayside.operators.quantiles import QUARTILES, quantiles
from quayside.plans import cleaning, exploration, quality
from quayside.schema import NUMERICS, SHIPMENT_COLUMNS, WAREHOUSE
from tests.comparing import is_near_quantile
from tests.datasets import read_records, non_null_values


@pytest.fixture(params=["sample", "odd", "sparse", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_quartiles_are_within_rank_error_per_group(spark, data_dir):
    groups = defaultdict(list, {("all", None): read_records(data_dir, "shipments")})
    for row in groups["all", None]:
        groups[
            "warehouse", row[WAREHOUSE] and row[WAREHOUSE].strip(" ").upper()
        ].append(row)

    actual = exploration.approx_quartiles(spark, data_dir).collect()
    assert (
        len(actual) == len({row[:3] for row in actual}) == len(groups) * len(NUMERICS)
    )
    for scope, warehouse, variable, n, *estimates in actual:
        values = non_null_values(groups[scope, warehouse], variable)
        assert n == len(values)
        assert not values or estimates == sorted(estimates)
        for estimate, p in zip(estimates, (0.25, 0.5, 0.75), strict=True):
            assert is_near_quantile(estimate, values, p, 0.01)


def test_distinct_counts_are_within_tolerance_and_missing_counts_are_exact(
    spark, data_dir
):
    rows = read_records(data_dir, "shipments")
    profile = quality.approx_distinct_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(SHIPMENT_COLUMNS)
    for name, total, missing, estimate in profile:
        values = non_null_values(rows, name)
        assert (total, total - missing) == (len(rows), len(values))
        assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))
        assert 0 <= estimate <= len(values)


def test_merged_sketches_meet_error_bounds_on_sorted_distinct_values(spark):
    row_count = 2_000_000
    df = spark.range(0, row_count, numPartitions=50)
    actual = quantiles(df, ["id"], QUARTILES, rank_error=0.01)["id"]
    assert actual.values == pytest.approx(
        [p * row_count for p in QUARTILES], abs=0.01 * row_count
    )
    assert estimated_column_profile(df).first().distinct_estimate == pytest.approx(
        row_count, 0.05
    )


@pytest.mark.parametrize("rank_error", [0, 0.0001, 1])
def test_approx_quartiles_rejects_unsupported_rank_error(spark, sparse_dir, rank_error):
    with pytest.raises(ValueError, match="rank error must lie between 0.00016 and 1"):
        exploration.approx_quartiles(spark, sparse_dir, rank_error=rank_error)


@pytest.mark.parametrize("rank_error", [0.0001, 0.00016])
def test_approximate_cleaning_supports_very_small_rank_error(
    spark, sparse_dir, rank_error
):
    estimates_df = cleaning.clean_shipments_approximate(
        spark, sparse_dir, rank_error=rank_error
    )
    assert (
        estimates_df.filter("variable = 'weight_in_gms'").first().fill_value == 80_000
    )
