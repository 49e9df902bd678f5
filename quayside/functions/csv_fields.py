"""Strict parsing and validation of lines in a CSV export.

Spark's CSV reader silently repairs unclosed quotes and trims numbers. The loader must report
exactly which lines are malformed and why, so it splits lines with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegerType, LongType, StructType

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?+)'
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"

# Patterns for field values, quoted or unquoted, that are guaranteed to fit their type.
_SIMPLE_NUMBER_PATTERNS = {IntegerType(): "[0-9]{0,9}+", LongType(): "[0-9]{0,18}+"}
_UNQUOTED_TEXT = '[^,"]*+'

# From narrowest to widest: every value of one type also fits the next.
FIELD_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into string fields, or return null if a quote is misplaced or unclosed.

    A line with quotes also yields null unless it has ``num_fields`` fields. Lines without quotes,
    by far the most common case, skip regex parsing and may have any number of fields.
    """
    well_formed = _matches(line, f"(?:{_FIELD},){{{num_fields - 1}}}{_FIELD}")
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        well_formed, transform(fields, _unquote)
    )


def parse_strict_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits; return null if malformed or out of range."""
    return when(_matches(text, _INTEGER), text.try_cast(data_type))


def infer_type_index(text: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest matching type; null if null or empty."""
    return (
        when(text.isNull() | (text == ""), None)
        .when(~_matches(text, _DECIMAL), FIELD_TYPES.index("string"))
        .when(text.contains("."), FIELD_TYPES.index("double"))
        .when(
            text.try_cast("long").between(-(2**31), 2**31 - 1), FIELD_TYPES.index("int")
        )
        .when(text.try_cast("long").isNotNull(), FIELD_TYPES.index("bigint"))
        .otherwise(FIELD_TYPES.index("double"))
    )


def passes_fast_validation(line: Column, schema: StructType) -> Column:
    """Return a fast-path check that accepts most valid lines and never an invalid one."""
    patterns = [
        _SIMPLE_NUMBER_PATTERNS.get(field.dataType, _UNQUOTED_TEXT) for field in schema
    ]
    return _matches(
        line, ",".join(f'(?>"{pattern}"|{pattern})' for pattern in patterns)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
