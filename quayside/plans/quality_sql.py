"""DuckDB SQL for the results of the data-quality jobs."""

from quayside.plans.common_sql import ALL_COLUMNS, WAREHOUSE, union
from quayside.schema import SHIPMENT_SCHEMA

COLUMN_QUALITY = "SELECT * FROM " + union(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count(*) AS total, total - count({field.name}) AS missing,
               100 * missing / nullif(total, 0) AS missing_pct,
               count(DISTINCT {field.name}) AS distinct_values
        FROM shipments"""
    for field in SHIPMENT_SCHEMA
)

_MIN_RECORDS_CHECK = """'min_records' AS check_name, count(*)::DOUBLE AS observed,
                 100::DOUBLE AS threshold, count(*) >= 100 AS passed"""
_MISSING_VALUE_CHECKS = [
    f"""'{name}', coalesce(100 * avg(({name} IS NULL)::INT), 0), 30,
        (count(*) - count({name})) * 100 <= count(*) * 30""" for name in ALL_COLUMNS
]

QUALITY_CHECKS = "SELECT * FROM " + union(
    f"SELECT '{scope}' AS scope, {warehouse} AS warehouse, {check} FROM shipments {group_by}"
    for scope, warehouse, group_by in (
        ("all", "NULL", ""),
        ("warehouse", WAREHOUSE, "GROUP BY 2"),
    )
    for check in (_MIN_RECORDS_CHECK, *_MISSING_VALUE_CHECKS)
)

DUPLICATE_IDS = """
SELECT id, count(*) AS n, count(DISTINCT shipments) AS versions, versions > 1 AS conflicting,
       count(DISTINCT reached_on_time) > 1 AS outcome_conflict
FROM shipments GROUP BY id HAVING n > 1
"""
