"""Check calibration and significance tests against their mathematical definitions."""

import math

import numpy as np
import pytest
from quayside.operators.significance import chi_square_p_value
from quayside.plans.common_sql import DISCOUNT_LEVEL, WEIGHT_BAND
from quayside.sources.tables import load_table

SCORE_LEVELS_SQL = """SELECT model_name, probability, count(*), sum(reached_on_time)::BIGINT FROM model_scores
            WHERE probability BETWEEN 0 AND 1 AND reached_on_time IN (0, 1)
            GROUP BY ALL ORDER BY ALL"""


def reference_isotonic_regression(row_counts, late_counts):
    """Fit isotonic regression to the late rate per score level using the max-min formula."""
    fitted = np.zeros(len(row_counts))
    for start in range(len(row_counts)):
        late_rates = np.cumsum(late_counts[start:]) / np.cumsum(row_counts[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(late_rates[::-1])[::-1]
        )
    return fitted.tolist()


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    [
        (0, 3, 1),
        (3.841459, 1, 0.05),
        (9.210340, 2, 0.01),
        (11.070498, 5, 0.05),
        (124.342113, 100, 0.05),
        (5, 1001, 1),
        (1e9, 7, 0),
        (1e8 - 2 / 3, 10**8, 0.5),
    ],
)
def test_chi_square_p_value_matches_reference_values(statistic, degrees, tail):
    assert chi_square_p_value(statistic, degrees) == pytest.approx(tail, abs=2e-7)
