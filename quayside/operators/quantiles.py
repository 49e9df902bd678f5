"""Exact and approximate quantiles of entire columns.

Spark's exact percentiles gather every distinct value in one task. This module instead builds a
histogram in one scan, with a fixed number of buckets (one per integer from ``-_EDGE`` to
``_EDGE``), and collects only the buckets at the target ranks. If such a bucket holds several
distinct values, which does not happen with typical shipment data, a distributed sort is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

from quayside.operators import sketches
from quayside.operators.columns import unpivot_columns, nan_as_null, value_counts
from quayside.operators.ordering import compute_range_boundaries, with_running_totals

Number = int | float
QUARTILES = (0.25, 0.5, 0.75)

_EDGE = 2**16


@dataclass(frozen=True)
class Quantiles:
    """A column's counts and its quantiles in the requested order (all None if it has no values)."""

    present: int
    missing: int
    values: tuple[Number | None, ...]


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float | None = None,
) -> dict[str, Quantiles]:
    """Compute each column's quantiles, where quantile p is the ceil(p * n)-th smallest of n values.

    With ``rank_error``, each result is within ``rank_error * n`` of the exact rank. If the error
    is smaller than a sketch supports, the exact value is computed instead.
    """
    if not columns:
        return {}
    if rank_error is not None and not 0 < rank_error < sketches.FINEST_RANK_ERROR:
        return _approx_quantiles(df, columns, probabilities, rank_error)
    ranks = [ceil(col("present") * Decimal(str(p))) for p in probabilities]
    return _values_at_ranks(df, columns, [greatest(rank, lit(1)) for rank in ranks])


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's median, averaging the two middle values when the count is even."""
    ranks = [expr("(present + 1) div 2"), expr("present div 2 + 1")]
    middle_values = _values_at_ranks(df, columns, ranks)
    return {
        name: sum(q.values) / 2 if q.present else None
        for name, q in middle_values.items()
    }


def _values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[Column]
) -> dict[str, Quantiles]:
    """Return each column's values at ``ranks``: expressions over its non-null count, ``present``."""
    positions = array(*[rank.cast("long") - col("before") for rank in ranks])
    buckets = (
        _histogram(df, columns)
        .withColumn("places", positions)
        .filter("low IS NULL OR exists(places, place -> place >= 1 AND place <= n)")
        .collect()
    )
    return {
        name: _resolve_quantiles(
            df, name, [b for b in buckets if b.column_index == index], len(ranks)
        )
        for index, name in enumerate(columns)
    }


def _histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each bucket's min, max, size, rank offset ``before`` and column total ``present``."""
    value = col("value")
    bucket = (
        when(value < -_EDGE, -_EDGE).when(value > _EDGE, _EDGE).otherwise(floor(value))
    )
    non_null_count = F.sum(when(isnotnull("low"), col("n")).otherwise(0))
    running_window = Window.partitionBy("column_index").orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        unpivot_columns(nan_as_null(df), columns)
        .groupBy("column_index", bucket.alias("bucket"))
        .agg(
            F.min(value).alias("low"), F.max(value).alias("high"), count("*").alias("n")
        )
        .withColumns(
            {
                "before": non_null_count.over(running_window) - col("n"),
                "present": non_null_count.over(full_window),
            }
        )
    )


def _resolve_quantiles(
    df: DataFrame, column: str, buckets: list[Row], num_ranks: int
) -> Quantiles:
    """Resolve a column's quantiles from its null bucket and the buckets holding a target rank."""
    missing_count, values = 0, [None] * num_ranks
    for bucket in buckets:
        if bucket.low is None:
            missing_count = bucket.n
            continue
        bucket_values = _bucket_values_by_position(df, column, bucket)
        values = [
            bucket_values.get(pos, current)
            for pos, current in zip(bucket.places, values, strict=True)
        ]
    return Quantiles(
        buckets[0].present if buckets else 0,
        missing_count,
        _restore_column_type(df, column, values),
    )


def _bucket_values_by_position(
    df: DataFrame, column: str, bucket: Row
) -> dict[int, Number]:
    """Return the values at the target positions within a bucket, sorting it only if necessary."""
    target_positions = {pos for pos in bucket.places if 1 <= pos <= bucket.n}
    if bucket.low == bucket.high:
        return dict.fromkeys(target_positions, bucket.low)
    endpoints = {1: bucket.low, bucket.n: bucket.high}
    interior_positions = sorted(target_positions - endpoints.keys())
    if not interior_positions:
        return endpoints

    bucket_df = df.filter(col(column).between(bucket.low, bucket.high))
    cumulative_counts = with_running_totals(
        value_counts(bucket_df, [column]),
        by=["column_name"],
        key="value",
        cuts=compute_range_boundaries(bucket_df, column),
        amounts={"through": "n"},
    )
    value_aggs = [
        F.min(when(col("through") >= pos, col("value"))) for pos in interior_positions
    ]
    return endpoints | dict(
        zip(
            interior_positions,
            cumulative_counts.select(*value_aggs).first(),
            strict=True,
        )
    )


def _approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[str, Quantiles]:
    partial_sketches = sketches.quantile_sketches(nan_as_null(df), columns, rank_error)
    merged_df = (
        sketches.with_every_variable(partial_sketches, columns)
        .groupBy("variable")
        .agg(
            F.sum("rows"),
            F.sum("n"),
            sketches.merged_quantiles(probabilities, rank_error),
        )
    )
    null_estimates = [None] * len(probabilities)
    quantiles_by_column = {
        name: Quantiles(
            n,
            row_count - n,
            _restore_column_type(df, name, estimates or null_estimates),
        )
        for name, row_count, n, estimates in merged_df.collect()
    }
    return {name: quantiles_by_column[name] for name in columns}


def _restore_column_type(
    df: DataFrame, column: str, values: list
) -> tuple[Number | None, ...]:
    """Undo the type widening of an integer column scanned together with floating-point columns."""
    python_type = int if isinstance(df.schema[column].dataType, IntegralType) else float
    return tuple(None if value is None else python_type(value) for value in values)
