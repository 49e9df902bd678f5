"""DuckDB SQL for the final result of the model monitor."""

MONITORED_METRICS = """
WITH classified AS (
    SELECT model_name, if(reached_on_time = 1, probability, 1 - probability) AS chance,
           CASE WHEN probability IS NULL OR probability NOT BETWEEN 0 AND 1 THEN NULL
                WHEN reached_on_time = 1 THEN if(probability > 0.5, 'tp', 'fn')
                WHEN reached_on_time = 0 THEN if(probability > 0.5, 'fp', 'tn') END AS cell
    FROM model_scores
)
SELECT model_name, count(*) - count(cell) AS skipped,
       count(*) FILTER (cell = 'tp') AS tp, count(*) FILTER (cell = 'fp') AS fp,
       count(*) FILTER (cell = 'fn') AS fn, count(*) FILTER (cell = 'tn') AS tn,
       avg((cell LIKE 't%')::INT) AS accuracy,
       avg(-ln(greatest(chance, 1e-15))) FILTER (cell IS NOT NULL) AS log_loss
FROM classified GROUP BY model_name
"""
