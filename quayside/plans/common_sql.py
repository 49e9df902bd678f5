"""Shared DuckDB SQL for the reference queries. Rules are duplicated here rather than imported."""

from collections.abc import Iterable

NUMERIC_COLUMNS = (
    "customer_care_calls",
    "customer_rating",
    "cost_of_product",
    "prior_purchases",
    "discount_offered",
    "weight_in_gms",
)
CATEGORICAL_COLUMNS = (
    "warehouse_block",
    "mode_of_shipment",
    "product_importance",
    "gender",
)
OUTCOME_COLUMN = "reached_on_time"
ALL_COLUMNS = ("id", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, OUTCOME_COLUMN)

WAREHOUSE = "upper(trim(warehouse_block, ' '))"
IMPORTANCE = "lower(trim(product_importance, ' '))"
MODE = """CASE WHEN lower(trim(mode_of_shipment, ' ')) IN ('ship', 'shipping') THEN 'Ship'
               WHEN lower(trim(mode_of_shipment, ' ')) IN ('flight', 'air') THEN 'Flight'
               WHEN lower(trim(mode_of_shipment, ' ')) IN ('road', 'truck') THEN 'Road'
               ELSE upper(trim(mode_of_shipment, ' ')) END"""
ROUTE = f"concat_ws('_', {WAREHOUSE}, {MODE})"

WEIGHT_CATEGORY = """CASE WHEN weight_in_gms <= 1000 THEN 'Light'
                          WHEN weight_in_gms <= 5000 THEN 'Medium' ELSE 'Heavy' END"""
WEIGHT_BAND = """CASE WHEN weight_in_gms <= 3000 THEN 'Light'
                      WHEN weight_in_gms <= 5500 THEN 'Medium' ELSE 'Heavy' END"""
COST_CATEGORY = """CASE WHEN cost_of_product <= 100 THEN 'Low'
                        WHEN cost_of_product <= 300 THEN 'Medium' ELSE 'High' END"""
DISCOUNT_LEVEL = """CASE WHEN discount_offered <= 7 THEN 'Low'
                         WHEN discount_offered <= 20.5 THEN 'Medium' ELSE 'High' END"""
HIGH_MAINTENANCE = "if(customer_care_calls >= 4 AND product_importance = 'high', 1, 0)"


def union(queries: Iterable[str]) -> str:
    """Combine the queries into a ``UNION ALL`` subquery."""
    return "(" + " UNION ALL ".join(f"({query})" for query in queries) + ")"


def unpivot_sql(
    table: str, columns: Iterable[str], cast_type: str | None = None
) -> str:
    """Build a subquery that unpivots ``columns`` into ``name`` and ``v``, keeping the originals."""
    cast = f"::{cast_type}" if cast_type else ""
    return union(
        f"SELECT *, '{name}' AS name, {name}{cast} AS v FROM {table}"
        for name in columns
    )


def names(columns: Iterable[str]) -> str:
    """Build a subquery listing each column's ``name`` and zero-based index (``place``)."""
    return union(
        f"SELECT '{name}' AS name, {i} AS place" for i, name in enumerate(columns)
    )


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that returns null when undefined."""
    return f"if(isfinite(corr({x}, {y})), corr({x}, {y}), NULL)"


def utc_date(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"
