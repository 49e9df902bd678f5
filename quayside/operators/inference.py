"""Type inference and profiling for string columns with no declared schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from quayside.functions.csv_fields import FIELD_TYPES, infer_type_index
from quayside.functions.measures import missing, percentage
from quayside.operators.columns import (
    with_positional_names,
    numeric_columns,
    aggregate_per_column,
)


def with_inferred_types(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast each given string column to the narrowest of ``FIELD_TYPES`` that fits all its values.

    Empty strings are compatible with every type and become null in numeric columns. A column with
    no other values remains a string column.
    """
    if not columns:
        return df
    renamed, headers = with_positional_names(df)
    selected = [name for name, header in headers.items() if header in columns]
    type_indices = renamed.select(
        *[F.max(infer_type_index(col(name))) for name in selected]
    ).first()
    casts = {
        name: col(name).try_cast(FIELD_TYPES[index])
        for name, index in zip(selected, type_indices, strict=True)
        if index is not None
    }
    return renamed.select(*[casts.get(name, name) for name in headers]).toDF(
        *df.columns
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: position, type, missing values and, if numeric, min, max and mean."""
    renamed, headers = with_positional_names(df)
    dtypes = dict(renamed.dtypes)
    numeric_cols = numeric_columns(renamed)

    def build_aggregates(name: str) -> dict[str, Column]:
        numeric_value = (col(name) if name in numeric_cols else lit(None)).cast(
            "double"
        )
        return {
            "column_name": lit(headers[name]),
            "position": lit(renamed.columns.index(name) + 1),
            "data_type": lit(dtypes[name]),
            "total": count("*"),
            "missing": missing(name),
            "missing_pct": percentage(missing(name), count("*")),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "mean": avg(numeric_value),
        }

    return aggregate_per_column(renamed, renamed.columns, build_aggregates).drop(
        "variable"
    )
