"""Statistics that return null when undefined, instead of returning NaN or raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)


def missing(column: str) -> Column:
    """Count the null values in a column."""
    return count("*") - count(column)


def stddev(column: str) -> Column:
    """Return the sample standard deviation; exactly 0 for a constant column in any merge order."""
    return when(_is_non_constant(column), stddev_samp(column)).when(
        count(column) > 1, 0.0
    )


def pearson(x: str, y: str) -> Column:
    """Return Pearson's r over rows where both columns are non-null; null if either is constant.

    Spark's built-in ``corr`` raises a divide-by-zero error on a constant column in ANSI mode.
    """
    paired_x = when(isnotnull(y), col(x))
    paired_y = when(isnotnull(x), col(y))
    r = correlation_from_covariance(
        covar_pop(x, y), var_pop(paired_x), var_pop(paired_y)
    )
    return when(_is_non_constant(paired_x) & _is_non_constant(paired_y), r)


def correlation_from_covariance(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Return Pearson's r given positive variances, clamped to [-1, 1] to absorb rounding error."""
    r = covariance / sqrt(variance_x * variance_y)
    return greatest(lit(-1.0), least(lit(1.0), r))


def summary_stats(column: str) -> dict[str, Column]:
    """Return the mean, sample standard deviation, min and max, keyed by output column name."""
    return {
        "mean": avg(column),
        "stddev": stddev(column),
        "min_value": F.min(column),
        "max_value": F.max(column),
    }


def partial_mean_aggregates(*columns: str) -> dict[str, Column]:
    """Return each column's sum and count, which are additive across groups, unlike the mean."""
    sums = {f"{name}_sum": F.sum(col(name).cast("double")) for name in columns}
    return sums | {f"{name}_n": count(name) for name in columns}


def mean_from_partials(column: str) -> Column:
    """Compute a column's mean from its ``partial_mean_aggregates``."""
    return try_divide(f"{column}_sum", f"{column}_n")


def means_from_partials(*columns: str) -> dict[str, Column]:
    """Return ``mean_from_partials`` for each column, keyed by ``avg_<column>``."""
    return {f"avg_{name}": mean_from_partials(name) for name in columns}


def first_by(
    order: Sequence[Column | str], *columns: str, among: Column | None = None
) -> Column:
    """Aggregate to a struct of ``columns`` from the row that sorts first by ``order``."""
    sort_key = struct(*order)
    return min_by(
        struct(*columns), sort_key if among is None else when(among, sort_key)
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(100.0 * numerator, denominator)


def share_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _is_non_constant(column: Column | str) -> Column:
    return F.min(column) < F.max(column)
