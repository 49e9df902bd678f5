"""Helpers for building column expressions from declarative rules."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)


def first_match(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, result) pairs."""
    expr = None
    for condition, result in branches:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(default) if expr is None else expr.otherwise(default)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    combined = lit(True)
    for condition in conditions:
        combined &= condition
    return combined


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    combined = lit(False)
    for condition in conditions:
        combined |= condition
    return combined


def lookup_value(key: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Look up a key in a small literal map, returning null if it is absent."""
    literal_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return try_element_at(literal_map, key)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record. Records must share the same column names."""
    return inline(array(*[struct(*alias_columns(record)) for record in records]))
