"""Descriptive statistics of numeric and categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.expressions import explode_records, alias_columns
from quayside.functions.measures import pearson, percentage, summary_stats
from quayside.operators import sketches
from quayside.operators.columns import (
    column_name,
    unpivot_columns,
    nan_as_null,
    aggregate_per_column,
    create_local_dataframe,
    union_all,
    value_counts,
)
from quayside.operators.ordering import with_positions
from quayside.operators.outliers import Fence, within_fences
from quayside.operators.quantiles import QUARTILES, medians, quantiles
from quayside.workspace import checkpoint


def summarise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per variable with its median, mean, sample standard deviation, min and max."""
    median_by_column = medians(df, columns)

    def build_stats(name: str) -> dict[str, Column]:
        return {
            "median": lit(median_by_column[name]).cast("double"),
            **summary_stats(name),
        }

    return aggregate_per_column(nan_as_null(df), columns, build_stats)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per variable and statistic, with values also normalised across variables."""
    min_value = col("min_value").cast("double")
    max_value = col("max_value").cast("double")
    statistics = {
        "mean": col("mean"),
        "median": col("median"),
        "stddev": col("stddev"),
        "min": min_value,
        "max": max_value,
        "range": max_value - min_value,
        "cv": try_divide("stddev", "mean"),
    }
    stat_rows = explode_records(
        {"statistic": lit(name), "value": value} for name, value in statistics.items()
    )
    stat_window = Window.partitionBy("statistic")
    stat_min = F.min("value").over(stat_window)
    stat_max = F.max("value").over(stat_window)
    normalised_columns = {
        "minmax_norm": try_divide(col("value") - stat_min, stat_max - stat_min),
        "max_norm": try_divide("value", stat_max),
    }
    return (
        summarise(df, columns)
        .select("variable", stat_rows)
        .withColumns(normalised_columns)
    )


def profile_against_target(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute each variable's missing count, summary stats and target correlation in one scan."""
    unpivoted_df = unpivot_columns(nan_as_null(df), columns).withColumn(
        "is_row", lit(True)
    )
    placeholder_df = create_local_dataframe(
        df.sparkSession, zip(range(len(columns))), "column_index int"
    )
    aggs = {
        "total": count("is_row"),
        "missing": count("is_row") - count("value"),
        **summary_stats("value"),
        "correlation": pearson("value", target),
    }
    profiles = (
        union_all([unpivoted_df, placeholder_df])
        .groupBy("column_index")
        .agg(*alias_columns(aggs))
    )
    return profiles.select(column_name(columns).alias("variable"), *aggs)


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute counts and densities in equal-width bins between each variable's min and max.

    Empty bins are included. A constant variable has one bin, and a variable with no values has none.
    """

    def build_range_aggs(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        return {"low": F.min(value), "high": F.max(value), "total": count(value)}

    def assign_bin(value: Column, low: float | None, high: float | None) -> Column:
        if low == high:
            return when(value.isNotNull(), 0)
        bin_index = (num_bins * (value - low) / (high - low)).cast("int")
        return when(bin_index >= num_bins, num_bins - 1).otherwise(bin_index)

    df = nan_as_null(df)
    value_ranges = aggregate_per_column(df, columns, build_range_aggs).collect()
    binned_df = df.withColumns(
        {name: assign_bin(col(name), *bounds) for name, *bounds, _ in value_ranges}
    )
    counts = value_counts(binned_df, columns).toDF("variable", "bin", "n")

    low = col("low")
    high = col("high")
    n = zeroifnull("n")
    bin_width = (high - low) / num_bins
    schema = "variable string, low double, high double, total long"
    bin_indices = explode(sequence(lit(0), when(low < high, num_bins - 1).otherwise(0)))
    all_bins = (
        create_local_dataframe(df.sparkSession, value_ranges, schema)
        .dropna()
        .withColumn("bin", bin_indices)
    )
    return all_bins.join(counts, ["variable", "bin"], "left").select(
        "variable",
        "bin",
        (low + col("bin") * bin_width).alias("bin_start"),
        (low + (col("bin") + 1) * bin_width).alias("bin_end"),
        n.alias("n"),
        try_divide(n, col("total") * bin_width).alias("density"),
    )


def box_plots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each variable's exact quartiles, whiskers, min, max and outlier counts."""
    quartiles = quantiles(df, columns, QUARTILES)

    def build_box_stats(name: str) -> dict[str, Column]:
        data_type, (q1, median, q3) = df.schema[name].dataType, quartiles[name].values
        fence = Fence(name, quartiles[name].present, q1, q3)
        inlier_value = when(within_fences([fence]), col(name))
        return {
            "n": count(name),
            "min_value": F.min(name),
            "whisker_low": F.min(inlier_value),
            "q1": lit(q1).cast(data_type),
            "median": lit(median).cast(data_type),
            "q3": lit(q3).cast(data_type),
            "whisker_high": F.max(inlier_value),
            "max_value": F.max(name),
            "outliers_low": count_if(fence.below()),
            "outliers_high": count_if(fence.above()),
        }

    return aggregate_per_column(nan_as_null(df), columns, build_box_stats)


def estimated_quartiles(
    df: DataFrame, columns: Sequence[str], group_col: str, rank_error: float
) -> DataFrame:
    """Estimate the quartiles of integer columns, overall and for each value of ``group_col``.

    The input is scanned once: the overall sketch is merged from the per-group sketches.
    """
    scopes = explode_records(
        [
            {"scope": lit("all"), group_col: lit(None)},
            {"scope": lit(group_col), group_col: col(group_col)},
        ]
    )
    partial_sketches = sketches.quantile_sketches(
        df, columns, rank_error, by=[group_col]
    )
    scoped_sketches = partial_sketches.select(scopes, "variable", "n", "sketch")
    quartiles = sketches.merged_quantiles(QUARTILES, rank_error).cast("array<int>")
    estimates = [
        quartiles[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    return (
        sketches.with_every_variable(scoped_sketches, columns)
        .fillna({"scope": "all"})
        .groupBy("scope", group_col, "variable")
        .agg(F.sum("n").alias("n"), *estimates)
    )


def category_profile(
    df: DataFrame, columns: Sequence[str], on_time: Column
) -> DataFrame:
    """Compute the count, share, on-time percentage and frequency rank of each value per column.

    ``on_time`` is an expression whose mean is the on-time rate.
    """
    counts = checkpoint(value_counts(df, columns, on_time_pct=100 * avg(on_time)))
    num_categories, total_count = counts.select(
        count("*"), zeroifnull(F.sum("n"))
    ).first()
    share_pct = percentage(col("n"), lit(total_count // len(columns)))
    profile_df = counts.select(
        "column_name", "value", "n", share_pct.alias("share_pct"), "on_time_pct"
    )
    frequency_order = [desc("n"), asc_nulls_last("value")]
    return with_positions(
        profile_df, ["column_name"], num_categories, position=frequency_order
    )
