"""DuckDB SQL for the results of the feature jobs."""

from collections.abc import Sequence

from quayside.plans import common_sql as common
from quayside.plans.cleaning_sql import CLEANED_SHIPMENTS
from quayside.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    OUTCOME_COLUMN,
    NUMERIC_COLUMNS,
    unpivot_sql,
    names,
    union,
)

_NUMERIC_SHORT_NAMES = ("calls", "rating", "cost", "purchases", "discount", "weight")


def coded(
    table: str, fit_table: str, by_frequency: bool, columns: Sequence[str]
) -> str:
    """Build a subquery adding each column's label index (``_code``) and cardinality (``_known``)."""
    select_exprs = []
    for name in columns:
        cardinality = f"(SELECT count(DISTINCT {name}) FROM {fit_table})"
        order_by, fallback_code = (
            ("n DESC, v", cardinality) if by_frequency else ("v", "-1")
        )
        categories = f"""(SELECT list(v ORDER BY {order_by}) FROM (
                          SELECT {name}::VARCHAR AS v, count(*) AS n FROM {fit_table}
                          WHERE v IS NOT NULL GROUP BY v))"""
        code = f"coalesce(list_position({categories}, {name}::VARCHAR) - 1, {fallback_code})"
        select_exprs.append(
            f"{code}::INT AS {name}_code, {cardinality}::INT AS {name}_known"
        )
    return f"(SELECT *, {', '.join(select_exprs)} FROM {table})"


def _standardised(name: str, fit_table: str) -> str:
    mean = f"(SELECT avg({name}) FROM {fit_table})"
    stddev = f"(SELECT stddev_samp({name}) FROM {fit_table})"
    return f"if({name} IS NULL, NULL, coalesce(({name} - {mean}) / nullif({stddev}, 0), 0))"


DERIVED_ATTRIBUTES = f"""
SELECT id, cost_of_product / nullif(weight_in_gms, 0) AS cost_per_gram,
       {common.WEIGHT_CATEGORY} AS weight_category, {common.WEIGHT_BAND} AS weight_band,
       {common.COST_CATEGORY} AS cost_category, {common.DISCOUNT_LEVEL} AS discount_level,
       {common.HIGH_MAINTENANCE} AS high_maintenance,
       concat_ws('_', warehouse_block, mode_of_shipment) AS route,
       customer_rating::BIGINT * prior_purchases AS loyalty_score
FROM shipments
"""

CATEGORY_ENCODINGS = f"""
SELECT name AS column_name, v AS value, count(*) AS n,
       (row_number() OVER (PARTITION BY name ORDER BY v IS NULL, n DESC, v) - 1)::INT
           AS frequency_code,
       if(v IS NULL, -1, row_number() OVER (PARTITION BY name ORDER BY v NULLS LAST) - 1)::INT
           AS alphabetical_code
FROM {unpivot_sql("shipments", CATEGORICAL_COLUMNS)} GROUP BY name, v
"""

_CLEANED_Z_SCORES = ", ".join(
    f"{_standardised(name, 'cleaned')} AS z_{short_name}"
    for name, short_name in zip(NUMERIC_COLUMNS, _NUMERIC_SHORT_NAMES, strict=True)
)

SHORT_VECTORS = f"""
WITH cleaned AS MATERIALIZED ({CLEANED_SHIPMENTS})
SELECT id, reached_on_time_code::DOUBLE AS label,
       {" + ".join(f"{name}_known" for name in CATEGORICAL_COLUMNS)} + 4 + 6 AS vector_size,
       warehouse_block_code AS warehouse_slot,
       warehouse_block_known + 1 + mode_of_shipment_code AS mode_slot,
       warehouse_block_known + mode_of_shipment_known + 2 + product_importance_code
           AS importance_slot,
       warehouse_block_known + mode_of_shipment_known + product_importance_known + 3 + gender_code
           AS gender_slot,
       {_CLEANED_Z_SCORES}
FROM {coded("cleaned", "cleaned", by_frequency=True, columns=(*CATEGORICAL_COLUMNS, OUTCOME_COLUMN))}
"""

_ONE_HOT_BLOCKS = " || ".join(
    f"[(slot = {name}_code)::DOUBLE FOR slot IN range({name}_known + 1)]"
    for name in CATEGORICAL_COLUMNS
)
_UNSEEN_CATEGORY_COUNT = " + ".join(
    f"({name} IS NOT NULL AND {name}_code = {name}_known)::INT"
    for name in CATEGORICAL_COLUMNS
)

PENDING_VECTORS = f"""
SELECT id,
       {_ONE_HOT_BLOCKS}
           || [{", ".join(_standardised(name, "train_shipments") for name in NUMERIC_COLUMNS)}] AS features,
       {_UNSEEN_CATEGORY_COUNT} AS unseen
FROM {coded("pending_shipments", "train_shipments", by_frequency=True, columns=CATEGORICAL_COLUMNS)}
"""

DISTRIBUTION_DISTANCES = "SELECT * FROM " + union(
    f"""
    WITH counts AS (
        SELECT name, v, count(*) FILTER (is_train) AS a, count(*) FILTER (NOT is_train) AS b
        FROM (SELECT name, v, true AS is_train FROM {unpivot_sql("train_shipments", columns)}
              UNION ALL SELECT name, v, false FROM {unpivot_sql("test_shipments", columns)})
        WHERE v IS NOT NULL GROUP BY ALL
    ), gaps AS (
        SELECT *, a / nullif(sum(a) OVER whole, 0) - b / nullif(sum(b) OVER whole, 0) AS gap
        FROM counts WINDOW whole AS (PARTITION BY name)
    ), running AS (SELECT *, sum(gap) OVER (PARTITION BY name ORDER BY v) AS so_far FROM gaps)
    SELECT name AS column_name, '{measure}' AS measure, coalesce(sum(a), 0)::BIGINT AS train_n,
           coalesce(sum(b), 0)::BIGINT AS test_n, {distance_expr} AS distance,
           count(*) FILTER (a = 0) AS unseen_values
    FROM {names(columns)} LEFT JOIN running USING (name) GROUP BY name
    """
    for columns, measure, distance_expr in (
        (CATEGORICAL_COLUMNS, "total_variation", "sum(abs(gap)) / 2"),
        ((*NUMERIC_COLUMNS, OUTCOME_COLUMN), "max_cdf_gap", "max(abs(so_far))"),
    )
)
