"""Tests for cross-validation on scores aggregated into counts before ranking."""

import numpy as np
import pytest
from quayside.operators.curves import curve_points
from quayside.schema import OUTCOME


def test_weighted_scores_produce_same_curve_as_expanded_rows(spark):
    rows = [
        (0.2, 0, 3),
        (0.2, 1, 1),
        (0.2, 0, 2),
        (0.7, 1, 4),
        (0.9, 0, 1),
        (0.5, None, 2),
    ]
    schema = f"fold int, probability double, {OUTCOME} int, copies long"
    weighted_df = spark.createDataFrame([(1, *row) for row in rows], schema)
    expanded_df = spark.createDataFrame(
        [(1, *row) for row in rows for _ in range(row[-1])], schema
    )
    actual = curve_points(weighted_df, ["fold"], "copies").collect()
    assert len(actual) == 3 and sorted(actual) == sorted(
        curve_points(expanded_df, ["fold"]).collect()
    )
