"""DuckDB SQL for the results of the multi-stage jobs."""

from quayside.plans.cleaning_sql import CLEANED_SHIPMENTS, cleaned
from quayside.plans.delivery_sql import CLEANED_ANALYSES, SUMMARY_MEASURES
from quayside.plans.ingestion_sql import LOADED_SHIPMENTS

STAGE_ROW_COUNTS = f"""
WITH sizes AS MATERIALIZED (
    SELECT (SELECT count(*) FROM shipments) AS raw_rows,
           (SELECT count(*) FROM ({CLEANED_SHIPMENTS})) AS cleaned_rows,
           (SELECT count(*) FROM ({CLEANED_ANALYSES})) AS figures
)
SELECT 'ml' AS run_mode, 'clean' AS stage, raw_rows AS rows_read, cleaned_rows AS rows_out
FROM sizes
UNION ALL SELECT 'ml', 'ml', cleaned_rows, cleaned_rows FROM sizes
UNION ALL SELECT 'processing', 'analytics', cleaned_rows, figures FROM sizes
"""

EXPORT_SUMMARY = f"""
WITH records AS MATERIALIZED ({LOADED_SHIPMENTS})
SELECT '2025-03-01T06:00:00' AS batch_time, (SELECT count(*) FROM records) AS loaded,
       * EXCLUDE (avg_late)
FROM (SELECT {SUMMARY_MEASURES} FROM ({cleaned("records")}))
"""
