"""DuckDB reference queries for the correlation jobs."""

from quayside.plans.cleaning_sql import CLEANED_SHIPMENTS
from quayside.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    OUTCOME_COLUMN,
    NUMERIC_COLUMNS,
    WAREHOUSE,
    unpivot_sql,
    names,
    pearson,
)
from quayside.plans.features_sql import coded

_VARIABLES = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, OUTCOME_COLUMN)


def _matrix(table: str, complete_rows: bool) -> str:
    """Build the correlation matrix query.

    Categories are indexed by frequency for complete rows, and alphabetically for pairwise deletion.
    """
    code_exprs = ", ".join(f"{name}_code AS {name}" for name in CATEGORICAL_COLUMNS)
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in (*NUMERIC_COLUMNS, OUTCOME_COLUMN)
    )
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT * REPLACE ({code_exprs}), row_number() OVER () AS row_no
        FROM {coded(table, table, by_frequency=complete_rows, columns=CATEGORICAL_COLUMNS)}
        WHERE {not_null_filter if complete_rows else "true"}
    ), long AS MATERIALIZED (
        SELECT name, place, v, coalesce(row_no, 0) AS row_no
        FROM {names(_VARIABLES)} LEFT JOIN {unpivot_sql("numbered", _VARIABLES)} USING (name)
    )
    SELECT a.name AS feature1, b.name AS feature2, a.place AS place1, b.place AS place2,
           regr_count(a.v, b.v)::BIGINT AS n, {pearson("a.v", "b.v")} AS correlation
    FROM long a JOIN long b USING (row_no) GROUP BY ALL
    """


CLEANED_MATRIX = f"""
WITH cleaned AS MATERIALIZED ({CLEANED_SHIPMENTS})
SELECT feature1, feature2, n, correlation FROM ({_matrix("cleaned", complete_rows=True)})
"""

TRAINING_MATRIX = f"""
WITH matrix AS MATERIALIZED ({_matrix("train_shipments", complete_rows=False)}),
dropped AS (SELECT feature1 FROM matrix WHERE feature2 = '{OUTCOME_COLUMN}' AND abs(correlation) <= 0.01)
SELECT *, if(kept, round_even(correlation, 2), NULL) AS rounded
FROM (SELECT feature1, feature2, n, correlation,
             feature1 NOT IN (FROM dropped) AND feature2 NOT IN (FROM dropped) AS kept
      FROM matrix)
"""

GRADED_CORRELATIONS = f"""
WITH correlations AS (
    SELECT name AS variable, regr_count(v, {OUTCOME_COLUMN})::BIGINT AS n, {pearson("v", OUTCOME_COLUMN)} AS correlation
    FROM {names(NUMERIC_COLUMNS)} LEFT JOIN {unpivot_sql("shipments", NUMERIC_COLUMNS)} USING (name) GROUP BY name
)
SELECT * EXCLUDE (size),
       CASE WHEN size >= 0.7 THEN 'Very Strong' WHEN size >= 0.5 THEN 'Strong'
            WHEN size >= 0.3 THEN 'Moderate' WHEN size >= 0.1 THEN 'Weak'
            WHEN size >= 0 THEN 'Very Weak' END AS strength,
       CASE WHEN size > 0.5 THEN 'High' WHEN size > 0.3 THEN 'Medium' WHEN size >= 0 THEN 'Low' END
           AS importance_level,
       (row_number() OVER (ORDER BY size DESC NULLS LAST, variable))::INT AS position
FROM (SELECT *, round(abs(correlation), 12) AS size FROM correlations)
"""

STRONGEST_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, place1, place2))::INT
           AS position,
       feature1, feature2, correlation
FROM ({_matrix("shipments", complete_rows=True)})
WHERE place1 < place2 AND correlation IS NOT NULL QUALIFY position <= 10
"""

TOP_SIGNED_CORRELATIONS = f"""
WITH ranking AS MATERIALIZED (
    SELECT *, (row_number() OVER (ORDER BY correlation DESC, feature))::INT AS position
    FROM (SELECT feature1 AS feature, rounded AS correlation FROM ({TRAINING_MATRIX})
          WHERE feature2 = '{OUTCOME_COLUMN}' AND feature1 <> '{OUTCOME_COLUMN}' AND rounded IS NOT NULL)
)
(SELECT 'top' AS side, * FROM ranking ORDER BY position LIMIT 5)
UNION ALL (SELECT 'bottom', * FROM ranking ORDER BY position DESC LIMIT 5)
"""

CORRELATIONS_BY_WAREHOUSE = f"""
SELECT *, (row_number() OVER (
              PARTITION BY warehouse
              ORDER BY round(abs(correlation), 6) DESC NULLS LAST, variable))::INT AS position
FROM (SELECT {WAREHOUSE} AS warehouse, name AS variable, regr_count(v, {OUTCOME_COLUMN})::BIGINT AS n,
             {pearson("v", OUTCOME_COLUMN)} AS correlation
      FROM {unpivot_sql("shipments", NUMERIC_COLUMNS)} GROUP BY warehouse, name HAVING count(*) >= 100)
"""
