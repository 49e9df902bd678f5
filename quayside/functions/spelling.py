"""Normalize warehouse, mode and importance values. Only spaces (U+0020) are trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lower, trim, upper

from quayside.functions.expressions import lookup_value
from quayside.rules import MODE_SPELLINGS
from quayside.schema import IMPORTANCE, MODE, WAREHOUSE


def unified_warehouse(text: str = WAREHOUSE) -> Column:
    """Trim and uppercase the warehouse block."""
    return upper(trim(text))


def unified_mode(text: str = MODE) -> Column:
    """Map a shipment mode to its canonical name, falling back to the trimmed, uppercased value."""
    modes = {
        spelling: mode
        for mode, spellings in MODE_SPELLINGS.items()
        for spelling in spellings
    }
    trimmed = trim(text)
    return coalesce(lookup_value(lower(trimmed), modes), upper(trimmed))


def unified_importance(text: str = IMPORTANCE) -> Column:
    """Trim and lowercase the product importance."""
    return lower(trim(text))


def route(warehouse: Column, mode: Column) -> Column:
    """Concatenate warehouse and mode with an underscore, skipping nulls."""
    return concat_ws("_", warehouse, mode)


def normalized_route() -> Column:
    """Build a raw shipment's route from its normalized warehouse and mode."""
    return route(unified_warehouse(), unified_mode())


NORMALIZERS = {
    WAREHOUSE: unified_warehouse,
    MODE: unified_mode,
    IMPORTANCE: unified_importance,
}
