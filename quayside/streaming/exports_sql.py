"""DuckDB SQL for the final result of the streaming ingestion job."""

from quayside.plans.ingestion_sql import CLASSIFIED_LINES

LOAD_LOG = f"""
SELECT file_name, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'loaded') AS loaded,
       count(*) FILTER (status IN ('shape', 'type')) AS rejected,
       count(*) FILTER (status = 'loaded' AND try_cast(f[12] AS INT) = 1) AS late
FROM ({CLASSIFIED_LINES}) GROUP BY file_name
"""
