"""DuckDB SQL for the results of the jobs that evaluate logged predictions."""

from quayside.plans.common_sql import MODE, WAREHOUSE

_VALID_SCORES = """(
    SELECT *, reached_on_time AS actual, (probability > 0.5)::INT AS predicted FROM model_scores
    WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1 AND reached_on_time IN (0, 1)
)"""

CONFUSION_MATRIX = f"""
WITH grid AS (
    SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM {_VALID_SCORES} GROUP BY model_name
)
SELECT model_name, actual, predicted, count(id) AS n
FROM grid LEFT JOIN {_VALID_SCORES} USING (model_name, actual, predicted) GROUP BY ALL
"""

CLASS_SCORES = f"""
WITH classes AS (
    SELECT model_name, if(class = 1, 'late', 'on_time') AS label,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_VALID_SCORES}) GROUP BY model_name, class
)
FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

THRESHOLD_METRICS = f"""
WITH scores AS ({CLASS_SCORES})
SELECT model_name, coalesce(usable, 0) AS n, logged - coalesce(usable, 0) AS skipped, accuracy,
       late."precision" AS late_precision, late.recall AS late_recall, late.f1 AS late_f1,
       weighted."precision" AS weighted_precision, weighted.recall AS weighted_recall,
       weighted.f1 AS weighted_f1
FROM (SELECT model_name, count(*) AS logged FROM model_scores GROUP BY model_name)
LEFT JOIN (SELECT model_name, count(*) AS usable, avg((actual = predicted)::INT) AS accuracy
           FROM {_VALID_SCORES} GROUP BY model_name) USING (model_name)
LEFT JOIN (FROM scores WHERE label = 'late') late USING (model_name)
LEFT JOIN (FROM scores WHERE label = 'weighted_avg') weighted USING (model_name)
"""

_CURVE_POINTS = f"""(
    SELECT DISTINCT model_name, probability AS threshold,
           (sum(actual) OVER down)::BIGINT AS tp, (sum(1 - actual) OVER down)::BIGINT AS fp,
           (sum(actual) OVER model)::BIGINT AS positives,
           (sum(1 - actual) OVER model)::BIGINT AS negatives
    FROM {_VALID_SCORES}
    WINDOW model AS (PARTITION BY model_name),
           down AS (PARTITION BY model_name ORDER BY probability DESC)
)"""

ROC_POINTS = f"""
SELECT model_name, threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
       fp / nullif(negatives, 0) AS fpr, tp / nullif(tp + fp, 0) AS "precision"
FROM (FROM {_CURVE_POINTS}
      UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, positives, negatives FROM {_CURVE_POINTS})
"""

CURVE_AREAS = f"""
WITH steps AS (
    SELECT *, lag(tpr) OVER down AS tpr_before, lag(fpr) OVER down AS fpr_before,
           coalesce(lag("precision") OVER down, "precision") AS precision_before
    FROM ({ROC_POINTS}) WINDOW down AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
)
SELECT model_name, max(tp) AS positives, max(fp) AS negatives,
       sum((fpr - fpr_before) * (tpr + tpr_before) / 2) AS roc_auc,
       sum((tpr - tpr_before) * ("precision" + precision_before) / 2) AS pr_auc
FROM steps GROUP BY model_name
"""

BEST_THRESHOLDS = f"""
SELECT model_name, threshold, tp, fp, positives - tp AS fn, tp / (tp + fp) AS "precision",
       tp / positives AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
FROM {_CURVE_POINTS} WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

ERRORS_BY_ROUTE = f"""
SELECT model_name, warehouse, mode, count(*) AS n,
       count(*) FILTER (actual = 0 AND predicted = 1) AS false_alarms,
       count(*) FILTER (actual = 1 AND predicted = 0) AS missed,
       avg((actual = predicted)::INT) AS accuracy, avg(actual) AS late_rate,
       avg(probability) AS avg_probability
FROM {_VALID_SCORES}
LEFT JOIN (SELECT DISTINCT id, {WAREHOUSE} AS warehouse, {MODE} AS mode FROM shipments) USING (id)
GROUP BY ALL
"""

MODEL_AGREEMENT = """
WITH best AS (
    SELECT id, model_name, max(probability) AS score, score > 0.5 AS late FROM model_scores
    WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1 GROUP BY id, model_name
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared,
       count(*) FILTER (a.late AND b.late) AS both_late,
       count(*) FILTER (a.late > b.late) AS only_a_late,
       count(*) FILTER (a.late < b.late) AS only_b_late,
       count(*) FILTER (NOT (a.late OR b.late)) AS neither_late,
       (both_late + neither_late) / shared AS agreement,
       avg(abs(a.score - b.score)) AS mean_abs_difference
FROM best a JOIN best b ON a.id = b.id AND a.model_name < b.model_name GROUP BY model_a, model_b
"""
