"""Cleaning steps for raw shipment exports. Each step skips columns that are absent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from quayside import rules
from quayside.functions.derived import build_attributes
from quayside.functions.expressions import any_of, explode_records, first_match
from quayside.functions.measures import first_by
from quayside.functions.spelling import NORMALIZERS
from quayside.operators.columns import (
    nan_as_null,
    present,
    value_counts,
    with_attributes,
)
from quayside.operators.outliers import Fence, compute_cascade_fences, within_fences
from quayside.operators.quantiles import Number, quantiles
from quayside.schema import IMPORTANCE, MODE, NUMERICS
from quayside.workspace import run_concurrently

CLEANED_ATTRIBUTES = (
    "cost_per_gram",
    "weight_category",
    "cost_category",
    "high_maintenance",
)


@dataclass(frozen=True)
class Imputation:
    """A column's missing-value count and fill value; a fill value of None skips imputation."""

    missing: int
    fill_value: Number | str | None


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned rows, with the fitted imputations and outlier fences."""

    rows: DataFrame
    gaps: dict[str, Imputation]
    fences: list[Fence]


def clean(
    raw_df: DataFrame,
    cleaning_rules: rules.CleaningRules = rules.CleaningRules(),
    rank_error: float | None = None,
) -> CleaningResult:
    """Impute missing values, normalize spellings, repair ranges, derive attributes, drop outliers.

    Medians and quartiles are exact unless a ``rank_error`` is allowed. Computing them takes one
    scan of the imputed columns and a narrow scan per outlier column. The rows are never shuffled.
    """
    imputations = fit_imputations(raw_df, rank_error)
    repaired_df = repair(raw_df, imputations, cleaning_rules.ranges)
    fences = compute_cascade_fences(
        repaired_df, width=cleaning_rules.outlier_factor, rank_error=rank_error
    )
    inliers_df = repaired_df.filter(within_fences(fences))
    return CleaningResult(
        with_attributes(
            inliers_df, CLEANED_ATTRIBUTES, build_attributes(cleaning_rules)
        ),
        imputations,
        fences,
    )


def repair(
    raw_df: DataFrame,
    imputations: Mapping[str, Imputation],
    range_rules: Sequence[rules.RangeRule] = rules.RANGE_RULES,
) -> DataFrame:
    """Impute, normalize spellings and repair ranges. Row-wise, so it also works on streams."""
    return repair_ranges(
        normalize_spellings(impute_missing(raw_df, imputations)), range_rules
    )


def fit_imputations(
    df: DataFrame, rank_error: float | None = None
) -> dict[str, Imputation]:
    """Compute medians for numeric columns and the most frequent raw values for categorical ones."""
    medians, category_imputations = run_concurrently(
        df.sparkSession,
        lambda: quantiles(df, present(df, NUMERICS), [0.5], rank_error),
        lambda: _fit_category_imputations(df, present(df, rules.IMPUTED_CATEGORICALS)),
    )
    return {
        name: Imputation(q.missing, *q.values) for name, q in medians.items()
    } | category_imputations


def impute_missing(df: DataFrame, imputations: Mapping[str, Imputation]) -> DataFrame:
    """Replace missing values with the fitted fill values."""
    fill_values = _fill_values(df, imputations)
    return df.fillna(fill_values) if fill_values else df


def impute_with_counts(
    df: DataFrame, imputations: Mapping[str, Imputation]
) -> DataFrame:
    """Impute missing values and record the number imputed per row in ``filled_cells``."""
    null_flags = [isnull(name).cast("int") for name in _fill_values(df, imputations)]
    return impute_missing(
        nan_as_null(df).withColumn("filled_cells", sum(null_flags, lit(0))), imputations
    )


def normalize_spellings(df: DataFrame) -> DataFrame:
    """Map warehouse, mode and importance values to their canonical spellings."""
    return df.withColumns(
        {name: NORMALIZERS[name]() for name in present(df, NORMALIZERS)}
    )


def spelling_map(df: DataFrame) -> DataFrame:
    """Return each raw spelling with its count, normalized value and whether that is recognised."""
    columns = present(df, NORMALIZERS)
    column = col("column_name")
    clean_value = col("clean_value")
    normalized = first_match(
        (column == name, NORMALIZERS[name]("value")) for name in columns
    )
    is_recognised = (
        when(clean_value.isNull(), False)
        .when(column == MODE, clean_value.isin(*rules.MODE_SPELLINGS))
        .when(column == IMPORTANCE, clean_value.isin(*rules.IMPORTANCE_LEVELS))
        .otherwise(clean_value != "")
    )
    spellings = value_counts(df, columns).withColumn("clean_value", normalized)
    return spellings.select(
        column,
        col("value").alias("raw_value"),
        clean_value,
        is_recognised.alias("recognised"),
        "n",
    )


def repair_ranges(
    df: DataFrame, range_rules: Sequence[rules.RangeRule] = rules.RANGE_RULES
) -> DataFrame:
    """Replace out-of-range values with the column's default, preserving nulls."""
    repairs = {
        rule.column: when(_violates_rule(rule), rule.default).otherwise(
            col(rule.column)
        )
        for rule in range_rules
        if rule.column in df.columns
    }
    return df.withColumns(repairs)


def repair_counts(
    df: DataFrame, range_rules: Sequence[rules.RangeRule]
) -> dict[str, int]:
    """Count the values that ``repair_ranges`` replaces in each numeric or range-checked column."""
    violations = dict.fromkeys(NUMERICS, lit(False)) | {
        r.column: _violates_rule(r) for r in range_rules
    }
    counts = [
        count_if(violations[name]).alias(name) for name in present(df, violations)
    ]
    return df.select(*counts).first().asDict() if counts else {}


def range_violations(
    df: DataFrame, key: str, range_rules: Sequence[rules.RangeRule] = rules.RANGE_RULES
) -> DataFrame:
    """Return one row per value that ``repair_ranges`` replaces, with its source row's ``key``."""
    applicable_rules = [rule for rule in range_rules if rule.column in df.columns]
    if not applicable_rules:
        raise ValueError("no range rule applies to these columns")
    check_results = explode_records(
        {
            "column_name": lit(rule.column),
            "found": col(rule.column),
            "violation": first_match(_violation_conditions(rule)),
            "replacement": lit(rule.default),
        }
        for rule in applicable_rules
    )
    invalid_df = df.filter(any_of(map(_violates_rule, applicable_rules)))
    return invalid_df.select(key, check_results).filter("violation IS NOT NULL")


def _violation_conditions(rule: rules.RangeRule) -> list[tuple[Column, str]]:
    value, violations = col(rule.column), []
    if rule.minimum is not None:
        violations.append((value < rule.minimum, "below_min"))
    if rule.maximum is not None:
        violations.append((value > rule.maximum, "above_max"))
    return violations


def _violates_rule(rule: rules.RangeRule) -> Column:
    return any_of(condition for condition, _ in _violation_conditions(rule))


def _fill_values(
    df: DataFrame, imputations: Mapping[str, Imputation]
) -> dict[str, Number | str]:
    values = {name: imputations[name].fill_value for name in present(df, imputations)}
    return {name: value for name, value in values.items() if value is not None}


def _fit_category_imputations(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Imputation]:
    defaults = {name: Imputation(0, rules.UNKNOWN_CATEGORY) for name in columns}
    if not columns:
        return defaults
    most_frequent = first_by([-col("n"), "value"], "value", among=isnotnull("value"))[
        "value"
    ]
    stats_df = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(when(isnull("value"), col("n")).otherwise(0)).alias("missing"),
            coalesce(most_frequent, lit(rules.UNKNOWN_CATEGORY)).alias("fill_value"),
        )
    )
    return defaults | {
        row.column_name: Imputation(row.missing, row.fill_value)
        for row in stats_df.collect()
    }
