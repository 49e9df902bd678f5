"""Helpers for selecting, renaming and reshaping columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from quayside.functions.derived import ATTRIBUTES, DerivedAttribute
from quayside.functions.expressions import alias_columns
from quayside.schema import EXPORT_HEADERS, SHORT_NAMES


def with_clean_names(df: DataFrame) -> DataFrame:
    """Rename export headers to clean column names, leaving other columns unchanged."""
    return _rename_columns(df, EXPORT_HEADERS)


def with_export_headers(df: DataFrame) -> DataFrame:
    """Rename shipment columns back to their CSV export headers."""
    return _rename_columns(
        df, {name: header for header, name in EXPORT_HEADERS.items()}
    )


def with_short_names(df: DataFrame) -> DataFrame:
    """Rename shipment columns to the short names used in published tables."""
    return _rename_columns(df, SHORT_NAMES)


def with_positional_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame with positional column names and a mapping to the original names.

    The original headers may contain dots or other special characters.
    """
    original_names = {f"field{index}": name for index, name in enumerate(df.columns)}
    return df.toDF(*original_names), original_names


def with_attributes(
    df: DataFrame,
    names: Iterable[str] = tuple(ATTRIBUTES),
    definitions: Mapping[str, DerivedAttribute] = ATTRIBUTES,
) -> DataFrame:
    """Add the named derived attributes, skipping any whose input columns are absent."""
    available = set(df.columns)
    derivable = [
        name for name in names if available.issuperset(definitions[name].inputs)
    ]
    return df.withColumns({name: definitions[name].column() for name in derivable})


def present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given columns that exist in the DataFrame, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so that both count as missing."""
    float_names = [
        f.name for f in df.schema if isinstance(f.dataType, FloatType | DoubleType)
    ]
    columns = {name: col(f"`{name.replace('`', '``')}`") for name in float_names}
    replacements = {
        name: when(~isnan(column), column) for name, column in columns.items()
    }
    return df.withColumns(replacements) if replacements else df


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot same-typed columns into ``column_index`` and ``value``, keeping all input columns."""
    return df.select("*", posexplode(array(*columns)).alias("column_index", "value"))


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_index``, which is cheaper to group by, back to the column name."""
    return get(lit(list(columns)), "column_index")


def value_counts(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Count occurrences of each value, including null, in same-typed columns in one scan.

    Returns ``column_name``, ``value``, ``n`` and any additional named aggregates.
    """
    counts = (
        unpivot_columns(df, columns)
        .groupBy("column_index", "value")
        .agg(count("*").alias("n"), *alias_columns(aggregates))
    )
    return counts.select(
        column_name(columns).alias("column_name"), "value", "n", *aggregates
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Mapping[str, Column]],
    label: str = "variable",
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to each column in one scan, returning a row per column and group.

    ``agg_fn`` returns the named aggregates for a column name. Without ``by``, the result has a row
    for every column even if the input is empty.
    """
    structs = [
        struct(lit(name).alias(label), *alias_columns(agg_fn(name))) for name in columns
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("_rows")).select(*by, inline("_rows"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in the ``label`` column."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver without running any Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    new_names = [mapping.get(name, name) for name in df.columns]
    return df if new_names == df.columns else df.toDF(*new_names)
