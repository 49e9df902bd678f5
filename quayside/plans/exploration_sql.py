"""DuckDB reference queries for the exploration jobs."""

from quayside.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    unpivot_sql,
    names,
    union,
)


def _extreme(alias: str, column: str, direction: str) -> str:
    top_row_sql = f"""(SELECT {column} AS v, 100 * avg(reached_on_time) AS pct FROM shipments
                  WHERE v IS NOT NULL AND reached_on_time IS NOT NULL
                  GROUP BY v ORDER BY pct {direction}, v LIMIT 1)"""
    return f"(SELECT v FROM {top_row_sql}) AS {alias}, (SELECT pct FROM {top_row_sql}) AS {alias}_pct"


REPORT_HEADLINE = f"""
SELECT count(*) AS total_records, 12 AS total_columns,
       100 * avg(reached_on_time) AS on_time_pct, 100 - on_time_pct AS late_pct,
       {_extreme("best_warehouse", "warehouse_block", "DESC")},
       {_extreme("worst_warehouse", "warehouse_block", "ASC")},
       {_extreme("best_mode", "mode_of_shipment", "DESC")}
FROM shipments
"""

_FROM_NUMERIC_VALUES = f"FROM {names(NUMERIC_COLUMNS)} LEFT JOIN {unpivot_sql('shipments', NUMERIC_COLUMNS)} USING (name)"
_STATISTICS = union(
    f"SELECT name AS variable, '{name}' AS statistic, {agg_expr} AS value FROM numbers GROUP BY 1"
    for name, agg_expr in {
        "mean": "avg(v)",
        "median": "median(v)",
        "stddev": "stddev_samp(v)",
        "min": "min(v)",
        "max": "max(v)",
        "range": "max(v) - min(v)",
        "cv": "stddev_samp(v) / nullif(avg(v), 0)",
    }.items()
)

NUMERIC_STATISTICS = f"""
WITH numbers AS MATERIALIZED (SELECT name, v::DOUBLE AS v {_FROM_NUMERIC_VALUES})
SELECT *, (value - min(value) OVER alike) / nullif(max(value) OVER alike - min(value) OVER alike, 0)
              AS minmax_norm,
       value / nullif(max(value) OVER alike, 0) AS max_norm
FROM {_STATISTICS} WINDOW alike AS (PARTITION BY statistic)
"""

HISTOGRAMS = f"""
WITH numbers AS (SELECT name, v::BIGINT AS v {_FROM_NUMERIC_VALUES} WHERE v IS NOT NULL),
extents AS (
    SELECT name, min(v) AS low, max(v) AS high, count(*) AS total, (high - low) / 30 AS width
    FROM numbers GROUP BY name
), counts AS (
    SELECT name, if(low = high, 0, least(29, 30 * (v - low) // nullif(high - low, 0))) AS bin,
           count(*) AS found
    FROM numbers JOIN extents USING (name) GROUP BY ALL
), bins AS (SELECT *, unnest(range(if(low = high, 1, 30))) AS bin FROM extents)
SELECT name AS variable, bin::INT AS bin, low + bin * width AS bin_start,
       low + (bin + 1) * width AS bin_end, coalesce(found, 0) AS n,
       n / nullif(total * width, 0) AS density
FROM bins LEFT JOIN counts USING (name, bin)
"""

BOX_PLOTS = f"""
WITH numbers AS (SELECT name, v {_FROM_NUMERIC_VALUES}),
quartiles AS (
    SELECT name, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.5) AS median,
           quantile_disc(v, 0.75) AS q3,
           q1 - 1.5 * (q3::DOUBLE - q1) AS low, q3 + 1.5 * (q3::DOUBLE - q1) AS high
    FROM numbers GROUP BY name
)
SELECT name AS variable, count(v) AS n, min(v) AS min_value,
       min(v) FILTER (v >= low) AS whisker_low, q1, median, q3,
       max(v) FILTER (v <= high) AS whisker_high, max(v) AS max_value,
       count(*) FILTER (v < low) AS outliers_low, count(*) FILTER (v > high) AS outliers_high
FROM numbers JOIN quartiles USING (name) GROUP BY ALL
"""

CATEGORY_PROFILE = f"""
SELECT name AS column_name, v AS value, count(*) AS n,
       100 * count(*) / (SELECT count(*) FROM shipments) AS share_pct,
       100 * avg(reached_on_time) AS on_time_pct,
       (row_number() OVER (PARTITION BY name ORDER BY n DESC, v NULLS LAST))::INT AS position
FROM {unpivot_sql("shipments", CATEGORICAL_COLUMNS)} GROUP BY name, v
"""
