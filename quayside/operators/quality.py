"""Data quality metrics: missing and distinct counts, threshold checks and duplicate keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from quayside.functions.expressions import explode_records, lookup_value
from quayside.functions.measures import missing, percentage
from quayside.functions.spelling import unified_warehouse
from quayside.operators import sketches
from quayside.operators.columns import (
    with_positional_names,
    nan_as_null,
    create_local_dataframe,
    union_all,
    value_counts,
)
from quayside.operators.grouping import cell_totals, roll_up
from quayside.operators.lookup import with_match_flag
from quayside.rules import QUALITY_LIMITS, QualityLimits
from quayside.schema import ID, OUTCOME, WAREHOUSE
from quayside.workspace import checkpoint


def missing_counts(frame: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the null or NaN values in each of the given columns."""
    renamed_df, original_names = with_positional_names(frame)
    counts = [
        missing(field).alias(name)
        for field, name in original_names.items()
        if name in columns
    ]
    return nan_as_null(renamed_df).select(*counts).first().asDict() if counts else {}


def column_profile(frame: DataFrame) -> DataFrame:
    """Profile the data type, missing values and exact distinct count of every column."""
    columns_by_type = defaultdict(list)
    for name, data_type in frame.dtypes:
        columns_by_type[data_type].append(name)
    is_missing = isnull("value").alias("is_gap")
    count_dfs = [
        value_counts(nan_as_null(frame), columns).select("column_name", is_missing, "n")
        for columns in columns_by_type.values()
    ]
    placeholder_df = create_local_dataframe(
        frame.sparkSession, zip(frame.columns), "column_name string"
    )
    missing_count = F.sum(when(col("is_gap"), col("n")).otherwise(0))
    return (
        union_all([placeholder_df, *count_dfs])
        .groupBy("column_name")
        .agg(
            lookup_value("column_name", dict(frame.dtypes)).alias("data_type"),
            zeroifnull(F.sum("n")).alias("total"),
            missing_count.alias("missing"),
            percentage(missing_count, F.sum("n")).alias("missing_pct"),
            count_if(~col("is_gap")).alias("distinct_values"),
        )
    )


def estimated_column_profile(frame: DataFrame) -> DataFrame:
    """Compute exact missing and approximate distinct counts in one scan, shuffling no values."""
    partial_sketches = sketches.distinct_sketches(nan_as_null(frame), frame.columns)
    return (
        sketches.with_every_variable(partial_sketches, frame.columns)
        .groupBy(col("variable").alias("column_name"))
        .agg(
            F.sum("rows").alias("total"),
            (F.sum("rows") - F.sum("n")).alias("missing"),
            sketches.merged_distinct_count().alias("distinct_estimate"),
        )
    )


def limit_checks(
    shipments: DataFrame, limits: QualityLimits = QUALITY_LIMITS
) -> DataFrame:
    """Check the record count and each column's missing percentage, overall and per warehouse."""
    missing_aggs = {f"{name}_missing": missing(name) for name in shipments.columns}
    warehouse_totals = cell_totals(nan_as_null(shipments), [WAREHOUSE], missing_aggs)
    scopes = {"all": (), "warehouse": ("warehouse",)}
    counts = roll_up(
        warehouse_totals.withColumn("warehouse", unified_warehouse()),
        scopes,
        missing_aggs,
        "scope",
    )

    total = col("total")
    record_count_check = {
        "check_name": lit("min_records"),
        "observed": total.cast("double"),
        "threshold": lit(float(limits.min_records)),
        "passed": has_enough_records(total, limits),
    }
    column_checks = [
        {
            "check_name": lit(name),
            "observed": zeroifnull(percentage(col(count_col), total)),
            "threshold": lit(float(limits.max_missing_pct)),
            "passed": is_within_missing_limit(col(count_col), total, limits),
        }
        for name, count_col in zip(shipments.columns, missing_aggs, strict=True)
    ]
    return counts.select(
        "scope", "warehouse", explode_records([record_count_check, *column_checks])
    )


def failed_export_checks(checks: DataFrame) -> list[str]:
    """Return the names of the ``limit_checks`` that fail for the export as a whole."""
    return sorted(
        row.check_name
        for row in checks.filter("scope = 'all' AND NOT passed").collect()
    )


def has_enough_records(record_count: Column, limits: QualityLimits) -> Column:
    """Check whether a record count meets the minimum."""
    return record_count >= limits.min_records


def is_within_missing_limit(
    missing_count: Column, record_count: Column, limits: QualityLimits
) -> Column:
    """Check whether a column's missing percentage is within the limit, without rounding."""
    return missing_count * 100 <= record_count * limits.max_missing_pct


def find_duplicate_ids(shipments: DataFrame) -> DataFrame:
    """Return duplicate IDs and whether their rows, or their outcomes, conflict.

    IDs are counted first so that only the few rows with duplicate IDs are compared. Those rows
    are grouped by all columns so that no single task has to hold every version of an ID.
    """
    duplicate_ids = checkpoint(
        shipments.groupBy(ID).count().filter("count > 1").select(ID)
    )
    duplicate_rows = with_match_flag(shipments, duplicate_ids, "is_repeated").filter(
        "is_repeated"
    )
    versions = duplicate_rows.groupBy(*shipments.columns).agg(
        count("*").alias("copies")
    )
    return versions.groupBy(ID).agg(
        F.sum("copies").alias("n"),
        count("*").alias("versions"),
        (count("*") > 1).alias("conflicting"),
        (~F.min(OUTCOME).eqNullSafe(F.max(OUTCOME))).alias("outcome_conflict"),
    )
