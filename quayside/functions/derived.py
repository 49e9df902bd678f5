"""Attributes derived from the columns of a single shipment or update."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    try_divide,
    unix_seconds,
    when,
)

from quayside import rules
from quayside.functions.expressions import first_match
from quayside.functions.spelling import route
from quayside.schema import (
    CALLS,
    COST,
    DISCOUNT,
    IMPORTANCE,
    MODE,
    PURCHASES,
    RATING,
    WAREHOUSE,
    WEIGHT,
)

_SECONDS_PER_DAY = 86_400


class DerivedAttribute(NamedTuple):
    """A derived column, defined by a formula and its input columns."""

    formula: Callable[..., Column]
    inputs: tuple[str, ...]

    def column(self) -> Column:
        """Apply the formula to its input columns."""
        return self.formula(*map(col, self.inputs))


def band(bands: rules.Bands, value: Column) -> Column:
    """Return the label of the first band whose upper bound is at least ``value``."""
    return first_match(
        ((value <= limit, label) for label, limit in bands.limits), bands.rest
    )


def high_maintenance(least_calls: int, calls: Column, importance: Column) -> Column:
    """Return 1 for an important product with at least ``least_calls`` calls, otherwise 0."""
    is_important = importance == rules.HIGH_MAINTENANCE_IMPORTANCE
    return when(is_important & (calls >= least_calls), 1).otherwise(0)


def loyalty_score(rating: Column, purchases: Column) -> Column:
    """Multiply the rating by prior purchases, casting to long to avoid overflow."""
    return rating.cast("long") * purchases


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def build_attributes(config: rules.CleaningRules) -> dict[str, DerivedAttribute]:
    """Build all derived attributes for the given cleaning rules, keyed by name."""
    is_high_maintenance = partial(high_maintenance, config.high_maintenance_calls)
    return {
        "cost_per_gram": DerivedAttribute(try_divide, (COST, WEIGHT)),
        "weight_category": DerivedAttribute(
            partial(band, config.weight_category), (WEIGHT,)
        ),
        "weight_band": DerivedAttribute(partial(band, rules.WEIGHT_BANDS), (WEIGHT,)),
        "cost_category": DerivedAttribute(partial(band, config.cost_category), (COST,)),
        "discount_level": DerivedAttribute(
            partial(band, rules.DISCOUNT_LEVELS), (DISCOUNT,)
        ),
        "high_maintenance": DerivedAttribute(is_high_maintenance, (CALLS, IMPORTANCE)),
        "route": DerivedAttribute(route, (WAREHOUSE, MODE)),
        "loyalty_score": DerivedAttribute(loyalty_score, (RATING, PURCHASES)),
    }


ATTRIBUTES = build_attributes(rules.CleaningRules())
