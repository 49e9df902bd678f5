"""DuckDB SQL for the final results of the streaming jobs that consume the update feed."""

from quayside.plans.cleaning_sql import repair_sql
from quayside.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    OUTCOME_COLUMN,
    MODE,
    NUMERIC_COLUMNS,
    ROUTE,
    unpivot_sql,
    names,
    pearson,
    utc_date,
)
from quayside.plans.updates_sql import MESSAGES, LATEST_UPDATES

CLEANED_UPDATES = f"""
WITH messages AS ({MESSAGES})
SELECT * EXCLUDE (event_time, received_at, batch_date) FROM ({repair_sql("messages", "shipments")})
"""

LIVE_ROUTE_FIGURES = f"""
SELECT {ROUTE} AS route, count(*) AS total, count(*) FILTER ({OUTCOME_COLUMN} = 0) AS on_time,
       count(*) FILTER ({OUTCOME_COLUMN} = 1) AS late, count(*) FILTER ({OUTCOME_COLUMN} IS NULL) AS pending,
       avg({OUTCOME_COLUMN}) AS avg_late, avg(cost_of_product) AS avg_cost
FROM ({LATEST_UPDATES}) GROUP BY route
"""

DAILY_DELIVERIES = f"""
SELECT event_date, {MODE} AS mode, count(*) AS reports, count(*) FILTER ({OUTCOME_COLUMN} = 1) AS late,
       late / reports AS late_rate, count(*) FILTER (batch_date > event_date) AS reported_later
FROM (SELECT *, {utc_date("event_time")} AS event_date FROM ({MESSAGES}))
WHERE event_time IS NOT NULL AND {OUTCOME_COLUMN} IN (0, 1) GROUP BY event_date, mode
"""

DAILY_QUALITY = f"""
WITH messages AS ({MESSAGES})
SELECT batch_date, name AS column_name, count(*) AS records, records - count(v) AS missing,
       100 * missing / records AS missing_pct,
       records >= 100 AND missing * 100 <= records * 30 AS passed
FROM {unpivot_sql("messages", (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS), "VARCHAR")} GROUP BY batch_date, name
"""

RUNNING_STATISTICS = f"""
WITH messages AS ({MESSAGES})
SELECT name AS variable, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value, regr_count(v, {OUTCOME_COLUMN})::BIGINT AS n_pairs,
       {pearson("v", OUTCOME_COLUMN)} AS correlation
FROM {names(NUMERIC_COLUMNS)} LEFT JOIN {unpivot_sql("messages", NUMERIC_COLUMNS)} USING (name) GROUP BY name
"""
