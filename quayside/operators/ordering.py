"""Row numbers and running totals that scale to groups of any size.

A plain window shuffles a whole group to one task. These operators range-partition the rows by
sort order instead, process each range independently, and offset it by the preceding ranges' totals.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quayside.operators.lookup import join_lookup
from quayside.workspace import checkpoint, shuffle_tasks, stage

Order = Sequence[Column | str]

# Maximum row count for which a plain window is used.
WINDOW_ROWS = 200_000

# Ranges are hash-partitioned across tasks, so several per task are needed to avoid skew.
_RANGES_PER_TASK = 8


def compute_range_boundaries(df: DataFrame, key: str) -> list[float]:
    """Return boundaries that split a numeric column into roughly equal, task-sized ranges."""
    num_ranges = _RANGES_PER_TASK * shuffle_tasks(df.sparkSession)
    cuts = df.approxQuantile(
        key, [index / num_ranges for index in range(1, num_ranges)], 0.5 / num_ranges
    )
    return sorted(set(filter(math.isfinite, cuts))) or [0.0]


def with_range_index(
    df: DataFrame, key: str, cuts: Sequence[float], output_col: str
) -> DataFrame:
    """Add each row's range index: the number of boundaries in ``cuts`` at or below its key."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol=key, outputCol=output_col
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    cuts: Sequence[float],
    amounts: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_total`` per amount.

    Both are computed within the row's group. ``key`` must be numeric and non-null, and ties are
    summed in arbitrary order. The boundaries in ``cuts`` (see ``compute_range_boundaries``) only
    partition the work and do not affect the sums.
    """
    ranged_df = with_range_index(df, key, cuts, "_range")
    ranged_df = ranged_df.withColumn("_cell", struct(*by, "_range")).drop("_range")
    direction = desc if descending else asc

    group_window = Window.partitionBy(*[f"_cell.{name}" for name in by])
    preceding_window = group_window.orderBy(direction("_cell._range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranged_df.groupBy("_cell")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            "_cell",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )

    range_window = Window.partitionBy("_cell").orderBy(direction(key))
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranged_df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(offsets, "_cell")
        .withColumns(
            {name: col(name) + zeroifnull(f"_before_{name}") for name in amounts}
        )
        .drop("_cell", *[f"_before_{name}" for name in amounts])
    )


def with_positions(
    df: DataFrame, by: Sequence[str], rows: int, **orders: Order
) -> DataFrame:
    """Add 1-based row numbers per group for each named sort order; ``rows`` is the row count."""
    for name, order in orders.items():
        if rows <= WINDOW_ROWS:
            group_window = Window.partitionBy(*by).orderBy(*order)
            df = df.withColumn(name, row_number().over(group_window))
        else:
            sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(
                *by, *order
            )
            ranged_df = sorted_df.withColumn("_range", spark_partition_id())
            numbered_df = with_row_numbers(ranged_df, by, "_range", name).drop("_range")
            df = numbered_df.withColumn(name, col(name).cast("int"))
    return df


def with_row_numbers(
    df: DataFrame, by: Sequence[str], piece: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group in the existing row order, without shuffling the rows.

    Each group consists of chunks ordered by the ``piece`` column, and each chunk must be in order
    within a single partition. A chunk's rows get consecutive IDs, which are staged to keep them
    stable and then offset by the row counts of the preceding chunks.
    """
    staged_df = stage(df.withColumn(output_col, monotonically_increasing_id()))
    return _apply_row_number_offsets(staged_df, by, piece, output_col, count("*"))


def select_numbered_rows(
    df: DataFrame, by: Sequence[str], piece: str, output_col: str, chosen: Column
) -> DataFrame:
    """Return the ``with_row_numbers`` rows matching ``chosen``. Others are counted, not staged."""
    selected_row = when(chosen, struct(*df.columns, output_col)).alias("_row")
    indexed_df = df.withColumn(output_col, monotonically_increasing_id())
    grouped_df = indexed_df.groupBy(*by, piece, selected_row).agg(
        F.max(output_col).alias(output_col), count("*").alias("_n")
    )
    numbered_df = _apply_row_number_offsets(
        stage(grouped_df), by, piece, output_col, F.sum("_n")
    ).filter("_row IS NOT NULL")
    return numbered_df.select(*[f"_row.{column}" for column in df.columns], output_col)


def rank_small_table(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a global ``position`` to a small table with one row per schema column or column pair."""
    return df.withColumn("position", row_number().over(Window.orderBy(*order)))


def _apply_row_number_offsets(
    rows: DataFrame, by: Sequence[str], piece: str, id_col: str, size: Column
) -> DataFrame:
    """Convert each chunk's staged, consecutive IDs to group row numbers; ``size`` counts its rows."""
    chunk_stats = rows.groupBy(*by, piece).agg(
        F.max(id_col).alias("last"), size.alias("rows")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(*by).orderBy(piece))
    offsets = checkpoint(
        chunk_stats.select(*by, piece, (cumulative_rows - col("last")).alias("_shift"))
    )
    joined_df = join_lookup(rows, offsets, [*by, piece])
    return joined_df.withColumn(id_col, col(id_col) + col("_shift")).drop("_shift")
