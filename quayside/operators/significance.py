"""Pearson's chi-square test for differences in late rate between the levels of a factor."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from quayside.functions.outcomes import has_outcome
from quayside.operators.columns import create_local_dataframe, value_counts
from quayside.operators.ordering import rank_small_table
from quayside.schema import OUTCOME
from quayside.workspace import checkpoint

_TEST_SCHEMA = "factor string, n long, levels long, chi_square double, p_value double, cramers_v double"
_DECIMALS = 6


def independence_tests(shipments: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Test each factor against the known outcomes in one scan, and rank the factors by Cramer's V.

    Null counts as a level, and levels are not pooled. A test is undefined, and its statistics are
    null, unless there are at least two levels and both outcomes occur.
    """
    labelled_df = shipments.filter(has_outcome())
    factors_df = labelled_df.select(
        OUTCOME, *[col(name).cast("string") for name in factors]
    )
    level_counts = checkpoint(value_counts(factors_df, factors, late=F.sum(OUTCOME)))
    totals = [zeroifnull(F.sum(name)) for name in ("n", "late")]
    n, late_count = (
        level_counts.filter(col("column_name") == factors[0]).select(*totals).first()
    )

    # Observed minus expected count, times n. Its magnitude is the same for both cells of a level.
    residual = col("late") * float(n - late_count) - (col("n") - col("late")) * float(
        late_count
    )
    factor_totals = level_counts.groupBy("column_name").agg(
        count("*"), F.sum(residual * residual / col("n"))
    )
    stats_by_factor = {factor: stats for factor, *stats in factor_totals.collect()}

    def run_test(factor: str) -> tuple:
        num_levels, sum_of_squares = stats_by_factor.get(factor, (0, None))
        if num_levels < 2 or late_count in (0, n):
            return factor, n, num_levels, None, None, None
        statistic = sum_of_squares / (late_count * (n - late_count))
        p_value = round(chi_square_p_value(statistic, num_levels - 1), _DECIMALS)
        return factor, n, num_levels, statistic, p_value, math.sqrt(statistic / n)

    results = create_local_dataframe(
        shipments.sparkSession, map(run_test, factors), _TEST_SCHEMA
    )
    return rank_small_table(
        results, F.round("cramers_v", _DECIMALS).desc_nulls_last(), "factor"
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail probability of a chi-square statistic with ``dof`` degrees of freedom.

    For integer ``dof`` this is a finite sum of Poisson terms, plus a normal tail if ``dof`` is odd.
    Terms more than ten standard deviations from the largest are negligible.
    """
    rate, shift = statistic / 2, dof % 2 / 2
    if rate == 0:
        return 1.0
    radius = 10 * math.sqrt(rate) + 50
    term_indices = range(max(0, int(rate - radius)), min(dof // 2, int(rate + radius)))
    log_terms = (
        (k + shift) * math.log(rate) - rate - math.lgamma(k + shift + 1)
        for k in term_indices
    )
    return min(
        1.0,
        math.fsum(map(math.exp, log_terms))
        + (math.erfc(math.sqrt(rate)) if shift else 0),
    )
