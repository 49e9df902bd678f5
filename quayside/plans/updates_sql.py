"""DuckDB SQL for the results of the jobs that apply updates."""

from quayside.plans.common_sql import ROUTE, WAREHOUSE, utc_date

MESSAGES = (
    f"SELECT DISTINCT *, {utc_date('received_at')} AS batch_date FROM shipment_updates"
)

LATEST_UPDATES = """
SELECT * EXCLUDE (update_id, event_time, received_at), update_id FROM shipment_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC NULLS LAST, update_id DESC) = 1
"""

MERGED_SHIPMENTS = f"""
SELECT *, NULL::BIGINT AS update_id, 'kept' AS action
FROM shipments WHERE id NOT IN (SELECT id FROM shipment_updates)
UNION ALL BY NAME
SELECT *, if(id IN (SELECT id FROM shipments), 'updated', 'inserted') AS action
FROM ({LATEST_UPDATES})
"""

ROUTE_TOTALS = f"""
SELECT {ROUTE} AS route,
       count(*) FILTER (action IS NULL) AS total_before, count(action) AS total_after,
       count(*) FILTER (action IS NULL AND reached_on_time = 1) AS late_before,
       count(action) FILTER (reached_on_time = 1) AS late_after,
       avg(reached_on_time) FILTER (action IS NOT NULL) AS avg_late,
       avg(cost_of_product) FILTER (action IS NOT NULL) AS avg_cost
FROM (FROM shipments UNION ALL BY NAME ({MERGED_SHIPMENTS})) GROUP BY route
"""

ROUTE_HISTORY = f"""
SELECT batch_date, {ROUTE} AS route, count(*) AS total,
       count(*) FILTER (reached_on_time = 0) AS on_time,
       avg(reached_on_time) AS avg_late, avg(cost_of_product) AS avg_cost
FROM ({MESSAGES}) GROUP BY ALL
"""

WAREHOUSE_TREND = f"""
WITH days AS (
    SELECT {WAREHOUSE} AS warehouse, batch_date, count(*) AS n, sum(reached_on_time) AS late
    FROM ({MESSAGES}) WHERE reached_on_time IN (0, 1) GROUP BY ALL
)
SELECT a.warehouse, a.batch_date, a.n, a.late / a.n AS late_rate,
       max(b.batch_date) FILTER (b.batch_date < a.batch_date) AS previous_date,
       arg_max(b.late / b.n, b.batch_date) FILTER (b.batch_date < a.batch_date)
           AS previous_late_rate,
       (sum(b.n) FILTER (b.batch_date >= a.batch_date - 6))::BIGINT AS n_7d,
       sum(b.late) FILTER (b.batch_date >= a.batch_date - 6) / n_7d AS late_rate_7d
FROM days a
JOIN days b ON a.warehouse IS NOT DISTINCT FROM b.warehouse AND b.batch_date <= a.batch_date
GROUP BY a.warehouse, a.batch_date, a.n, a.late
"""
