"""Approximate quantiles and distinct counts from fixed-size KLL and HyperLogLog sketches.

Every input task builds its own sketches, and with a million tasks there are too many for a single
task to merge. They are therefore merged in two stages: into a few per group, and then into one.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    spark_partition_id,
    when,
    xxhash64,
)

from quayside.operators.columns import (
    aggregate_per_column,
    create_local_dataframe,
    union_all,
)
from quayside.workspace import shuffle_tasks

# Quantile sketches are randomised, so they are sized for a much smaller rank error than requested.
_QUANTILE_MARGIN = 10
# With that margin, a smaller error would exceed Spark's maximum sketch size of 65,535.
FINEST_RANK_ERROR = 0.00016
# A sketch with 2**14 registers has a standard error below 1%.
_DISTINCT_BITS = 14


def quantile_sketches(
    df: DataFrame, columns: Sequence[str], rank_error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Build partial sketches for ``merged_quantiles``, a few per group and numeric column.

    Each row has the column name in ``variable``, a ``sketch``, the row count in ``rows`` and the
    non-null count in ``n``.
    """
    size = _sketch_size(rank_error)
    return _partial_sketches(
        df,
        columns,
        by,
        lambda name: kll_sketch_agg_double(col(name).cast("double"), size),
    )


def merged_quantiles(probabilities: Sequence[float], rank_error: float) -> Column:
    """Aggregate sketches into an array of quantile estimates, each an input value; null if empty."""
    merged_sketch = kll_merge_agg_double("sketch", _sketch_size(rank_error))
    probability_array = expr(f"array({', '.join(f'{p}D' for p in probabilities)})")
    return when(
        F.sum("n") > 0, kll_sketch_get_quantile_double(merged_sketch, probability_array)
    )


def distinct_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build partial sketches for ``merged_distinct_count``, in the ``quantile_sketches`` schema."""

    def build_sketch(name: str) -> Column:
        # Hash first to support every data type, and empty strings, which the sketch would skip.
        return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _DISTINCT_BITS)

    return _partial_sketches(df, columns, (), build_sketch)


def merged_distinct_count() -> Column:
    """Aggregate sketches into an approximate distinct count, capped at the non-null count."""
    return least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n"))


def with_every_variable(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a placeholder row per column so that each has a result even if the input is empty."""
    placeholder_rows = [(name, 0, 0) for name in columns]
    schema = "variable string, rows long, n long"
    return union_all(
        [
            sketches,
            create_local_dataframe(sketches.sparkSession, placeholder_rows, schema),
        ]
    )


def _partial_sketches(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_sketch: Callable[[str], Column],
) -> DataFrame:
    def build_aggs(name: str) -> dict[str, Column]:
        return {"rows": count("*"), "n": count(name), "sketch": build_sketch(name)}

    salt = (spark_partition_id() % shuffle_tasks(df.sparkSession)).alias("_share")
    salted_df = df.select(*by, *columns, salt)
    return aggregate_per_column(
        salted_df, columns, build_aggs, by=[*by, "_share"]
    ).drop("_share")


def _sketch_size(rank_error: float) -> int:
    if not FINEST_RANK_ERROR <= rank_error < 1:
        raise ValueError(
            f"a sketch's rank error must lie between {FINEST_RANK_ERROR} and 1, not {rank_error}"
        )
    return math.ceil(_QUANTILE_MARGIN / rank_error)
