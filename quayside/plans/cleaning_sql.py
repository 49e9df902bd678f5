"""DuckDB reference queries for the cleaning jobs."""

from quayside.plans import common_sql as common
from quayside.plans.common_sql import OUTCOME_COLUMN, NUMERIC_COLUMNS, pearson, union

_IMPUTED_CATEGORICALS = ("warehouse_block", "mode_of_shipment", "product_importance")
_OUTLIER_COLUMNS = (
    "customer_care_calls",
    "customer_rating",
    "cost_of_product",
    "weight_in_gms",
)

# Each rule is (column, minimum valid value, maximum valid value, default).
_RANGE_RULES = (
    ("customer_rating", 1, 5, 3),
    ("discount_offered", 0, 100, 0),
    ("weight_in_gms", 1, 2**31 - 1, 1000),
    ("cost_of_product", 1, 2**31 - 1, 100),
    ("customer_care_calls", 0, 20, 2),
)


def _fill_values(table: str) -> dict[str, str]:
    medians = {
        name: f"(SELECT quantile_disc({name}, 0.5) FROM {table})"
        for name in NUMERIC_COLUMNS
    }
    return medians | {
        name: f"""coalesce((SELECT {name} FROM {table} WHERE {name} IS NOT NULL
                            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown')"""
        for name in _IMPUTED_CATEGORICALS
    }


def _imputed_columns(table: str) -> str:
    exprs = [
        f"coalesce({name}, {value}) AS {name}"
        for name, value in _fill_values(table).items()
    ]
    return f"* REPLACE ({', '.join(exprs)})"


def _fence(table: str, column: str) -> str:
    return f"""SELECT quantile_disc({column}, 0.25) AS q1, quantile_disc({column}, 0.75) AS q3,
                      q1 - 1.5 * (q3::DOUBLE - q1) AS low, q3 + 1.5 * (q3::DOUBLE - q1) AS high
               FROM {table}"""


# CTEs for each step's IQR fence and the rows within it, starting from the kept0 input.
_CASCADE_STEPS = ", ".join(
    f"""fence{step} AS MATERIALIZED ({_fence(f"kept{step - 1}", name)}),
        kept{step} AS MATERIALIZED (
            SELECT k.* FROM kept{step - 1} k
            JOIN fence{step} ON low IS NULL OR {name} BETWEEN low AND high)"""
    for step, name in enumerate(_OUTLIER_COLUMNS, start=1)
)


def repair_sql(table: str, reference_table: str) -> str:
    """Build SQL to impute nulls from ``reference_table``, normalise categories and repair ranges."""
    range_exprs = ", ".join(
        f"if({name} NOT BETWEEN {low} AND {high}, {default}, {name}) AS {name}"
        for name, low, high, default in _RANGE_RULES
    )
    return f"""
    SELECT * REPLACE ({common.WAREHOUSE} AS warehouse_block, {common.MODE} AS mode_of_shipment,
                      {common.IMPORTANCE} AS product_importance, {range_exprs})
    FROM (SELECT {_imputed_columns(reference_table)} FROM {table})
    """


def cleaned(table: str) -> str:
    """Build SQL to apply the full cleaning pipeline to a table of raw shipments."""
    return f"""
    WITH kept0 AS MATERIALIZED ({repair_sql(table, table)}), {_CASCADE_STEPS}
    SELECT *, cost_of_product / weight_in_gms AS cost_per_gram,
           {common.WEIGHT_CATEGORY} AS weight_category, {common.COST_CATEGORY} AS cost_category,
           {common.HIGH_MAINTENANCE} AS high_maintenance
    FROM kept4
    """


CLEANED_SHIPMENTS = cleaned("shipments")

REPAIRED_SHIPMENTS = repair_sql("shipments", "shipments")

_IMPUTED_CELL_COUNT = " + ".join(
    f"({name} IS NULL AND {value} IS NOT NULL)::INT"
    for name, value in _fill_values("shipments").items()
)

IMPUTED_SHIPMENTS = f"""
SELECT {_imputed_columns("shipments")}, {_IMPUTED_CELL_COUNT} AS filled_cells FROM shipments
"""

SPELLING_MAP = "SELECT * FROM " + union(
    f"""SELECT '{name}' AS column_name, {name} AS raw_value, {clean_expr} AS clean_value,
               coalesce(clean_value {valid_condition}, false) AS recognised, count(*) AS n
        FROM shipments GROUP BY {name}"""
    for name, clean_expr, valid_condition in (
        ("warehouse_block", common.WAREHOUSE, "<> ''"),
        ("mode_of_shipment", common.MODE, "IN ('Ship', 'Flight', 'Road')"),
        ("product_importance", common.IMPORTANCE, "IN ('low', 'medium', 'high')"),
    )
)

RANGE_VIOLATIONS = "SELECT * FROM " + union(
    f"""SELECT id, '{name}' AS column_name, {name} AS found,
               if({name} < {low}, 'below_min', 'above_max') AS violation, {default} AS replacement
        FROM shipments WHERE {name} NOT BETWEEN {low} AND {high}"""
    for name, low, high, default in _RANGE_RULES
)

OUTLIER_CASCADE = f"WITH kept0 AS (FROM shipments), {_CASCADE_STEPS} SELECT * FROM " + union(
    f"""SELECT {step} AS step, '{name}' AS column_name,
               (SELECT count(*) FROM kept{step - 1}) AS rows_in,
               q1, q3, low AS lower_bound, high AS upper_bound,
               if(q1 IS NULL, 0, (SELECT count(*) - count({name}) FROM kept{step - 1}))
                   AS removed_null,
               (SELECT count(*) FROM kept{step - 1} WHERE {name} < low) AS removed_low,
               (SELECT count(*) FROM kept{step - 1} WHERE {name} > high) AS removed_high,
               (SELECT count(*) FROM kept{step}) AS rows_out
        FROM fence{step}""" for step, name in enumerate(_OUTLIER_COLUMNS, start=1)
)

_OUTLIER_NAME_EXPRS = ", ".join(
    f"""if({name} < (SELECT low FROM ({_fence("shipments", name)}))
           OR {name} > (SELECT high FROM ({_fence("shipments", name)})), '{name}', NULL)"""
    for name in _OUTLIER_COLUMNS
)

FLAGGED_OUTLIERS = f"""
SELECT * FROM (
    SELECT id, {", ".join(_OUTLIER_COLUMNS)}, concat_ws(',', {_OUTLIER_NAME_EXPRS}) AS outlier_columns
    FROM shipments
) WHERE outlier_columns <> ''
"""

CLEANING_IMPACT = f"WITH cleaned AS MATERIALIZED ({CLEANED_SHIPMENTS}) SELECT * FROM " + union(
    f"""SELECT '{stage}' AS stage, '{name}' AS variable, count(*) AS total,
               count(*) - count({name}) AS missing, avg({name}) AS mean,
               stddev_samp({name}) AS stddev, min({name}) AS min_value, max({name}) AS max_value,
               {pearson(name, OUTCOME_COLUMN)} AS correlation
        FROM {table}"""
    for stage, table in (("raw", "shipments"), ("cleaned", "cleaned"))
    for name in (*NUMERIC_COLUMNS, OUTCOME_COLUMN)
)
