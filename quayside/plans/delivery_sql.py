"""DuckDB reference queries for the delivery jobs."""

from quayside.plans import common_sql as common
from quayside.plans.cleaning_sql import CLEANED_SHIPMENTS
from quayside.plans.common_sql import union

_ON_TIME_MEASURES = """count(*) AS total, count(*) FILTER (reached_on_time = 0) AS on_time,
              if(total = 0, 0, on_time / total) AS on_time_rate"""
_MEANS = """avg(reached_on_time) AS avg_late, avg(customer_rating) AS avg_rating,
            avg(customer_care_calls) AS avg_calls, avg(cost_of_product) AS avg_cost,
            avg(weight_in_gms) AS avg_weight, avg(discount_offered) AS avg_discount"""

SUMMARY_MEASURES = f"""
{_ON_TIME_MEASURES}, {_MEANS}, stddev_samp(customer_rating) AS rating_stddev,
min(customer_rating) AS min_rating, max(customer_rating) AS max_rating,
avg(cost_per_gram) AS avg_cost_per_gram, min(cost_per_gram) AS min_cost_per_gram,
max(cost_per_gram) AS max_cost_per_gram, stddev_samp(cost_per_gram) AS stddev_cost_per_gram
"""


def _analyses(table: str, measures: str, **keys_by_name: tuple[str, ...]) -> str:
    def build_query(name: str, key1: str = "NULL", key2: str = "NULL") -> str:
        group_by = "" if key1 == "NULL" else "GROUP BY key1, key2"
        return f"""SELECT '{name}' AS analysis, ({key1})::VARCHAR AS key1,
                          ({key2})::VARCHAR AS key2, {measures} FROM {table} {group_by}"""

    return union(build_query(name, *keys) for name, keys in keys_by_name.items())


_CLEANED_ANALYSES = _analyses(
    "cleaned",
    f"{_ON_TIME_MEASURES}, {_MEANS}",
    summary=(),
    route=("warehouse_block || '_' || mode_of_shipment",),
    warehouse=("warehouse_block",),
    mode=("mode_of_shipment",),
    importance=("product_importance",),
    late=("reached_on_time",),
    weight_category=("weight_category",),
    cost_category=("cost_category",),
    high_maintenance=("high_maintenance",),
    mode_importance=("mode_of_shipment", "product_importance"),
    warehouse_mode=("warehouse_block", "mode_of_shipment"),
)

CLEANED_ANALYSES = f"""
WITH cleaned AS MATERIALIZED ({CLEANED_SHIPMENTS})
SELECT *, '2025-03-01T06:00:00' AS batch_time FROM {_CLEANED_ANALYSES}
"""

CLEANED_SUMMARY = f"SELECT {SUMMARY_MEASURES} FROM ({CLEANED_SHIPMENTS})"

_PERFORMANCE = _analyses(
    "shipments",
    "count(*) AS total, avg(reached_on_time) AS on_time_rate, 1 - on_time_rate AS late_rate",
    overall=(),
    warehouse=("warehouse_block",),
    mode=("mode_of_shipment",),
    importance=("product_importance",),
    discount_level=(common.DISCOUNT_LEVEL,),
    weight_band=(common.WEIGHT_BAND,),
    mode_weight=("mode_of_shipment", common.WEIGHT_BAND),
    rating=("customer_rating",),
    care_calls=("customer_care_calls",),
    prior_purchases=("prior_purchases",),
)

RANKED_PERFORMANCE = f"""
SELECT *, if(
    analysis IN ('rating', 'care_calls', 'prior_purchases'),
    row_number() OVER (PARTITION BY analysis ORDER BY try_cast(key1 AS INT) NULLS FIRST),
    row_number() OVER (
        PARTITION BY analysis ORDER BY late_rate DESC NULLS LAST, key1 NULLS LAST, key2 NULLS LAST)
)::INT AS position
FROM {_PERFORMANCE}
"""

LATENESS_TABLES = """
SELECT 'summary' AS table_name, '2025-03-02T06:00:00' AS batch_time, NULL AS warehouse_block,
       count(*) AS total, avg(reached_on_time) AS avg_late
FROM shipments
UNION ALL
SELECT 'warehouse', unnest(['2025-03-01T06:00:00', '2025-03-02T06:00:00']), warehouse_block,
       count(*), avg(reached_on_time)
FROM shipments GROUP BY warehouse_block
"""

PERFORMANCE_CUBE = f"""
SELECT concat_ws(',', if(grouping(warehouse) = 0, 'warehouse', NULL),
                      if(grouping(mode) = 0, 'mode', NULL),
                      if(grouping(importance) = 0, 'importance', NULL),
                      if(grouping(weight_category) = 0, 'weight_category', NULL)) AS grouped_by,
       warehouse, mode, importance, weight_category, {_ON_TIME_MEASURES},
       avg(customer_rating) AS avg_rating, avg(cost_of_product) AS avg_cost,
       avg(customer_care_calls) AS avg_calls
FROM (SELECT *, {common.WAREHOUSE} AS warehouse, {common.MODE} AS mode,
             {common.IMPORTANCE} AS importance, {common.WEIGHT_CATEGORY} AS weight_category
      FROM shipments)
GROUP BY CUBE (warehouse, mode, importance, weight_category) HAVING count(*) > 0
"""

WAREHOUSE_EXTREMES = f"""
WITH rates AS (
    SELECT {common.MODE} AS mode, {common.WAREHOUSE} AS warehouse,
           count(*) AS n, avg(reached_on_time) AS rate
    FROM shipments
    WHERE reached_on_time IN (0, 1) AND warehouse_block IS NOT NULL AND mode_of_shipment IS NOT NULL
    GROUP BY ALL HAVING n >= 100
)
SELECT mode, count(*) AS candidates,
       first(warehouse ORDER BY rate DESC, warehouse) AS best_warehouse, max(rate) AS best_rate,
       first(n ORDER BY rate DESC, warehouse) AS best_n,
       first(warehouse ORDER BY rate, warehouse) AS worst_warehouse, min(rate) AS worst_rate,
       first(n ORDER BY rate, warehouse) AS worst_n
FROM rates GROUP BY mode
"""
