"""Scalable ROC and precision-recall curves, and metrics derived from them.

The input format is the same as for ``classification``. Equal scores are aggregated before sorting,
and the sort is range-partitioned, so neither ties nor a large group can overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from quayside.functions.expressions import alias_columns
from quayside.functions.measures import first_by
from quayside.operators import sketches
from quayside.operators.classification import usable_scores
from quayside.operators.ordering import compute_range_boundaries, with_running_totals
from quayside.schema import LATE, ON_TIME, OUTCOME

_SKETCH_POINTS = 1000
_SKETCH_ERROR = 0.001


def curve_points(
    scores: DataFrame, by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return class counts for each group and distinct ``threshold``.

    ``late`` and ``on_time`` count the rows at the threshold, ``tp`` and ``fp`` those at or above
    it, and ``tp_total`` and ``fp_total`` those in the whole group. For pre-aggregated scores,
    ``weight_col`` names the column that holds the row counts.
    """
    valid_scores = usable_scores(scores)
    return with_running_totals(
        _counts_by_threshold(valid_scores, by, weight_col),
        by,
        key="threshold",
        cuts=compute_range_boundaries(valid_scores, "probability"),
        amounts={"tp": "late", "fp": "on_time"},
        descending=True,
    )


def roc_points(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute TPR, FPR and precision at each of the ``curve_points``, prepending the origin."""
    tp, fp = col("tp"), col("fp")
    point = struct("threshold", tp, fp)
    origin = struct(
        *alias_columns({"threshold": lit(None), "tp": lit(0), "fp": lit(0)})
    )
    is_first = tp + fp == col("late") + col("on_time")
    exploded = inline(when(is_first, array(origin, point)).otherwise(array(point)))
    rates = {
        "tpr": try_divide(tp, "tp_total"),
        "fpr": try_divide(fp, "fp_total"),
        "precision": try_divide(tp, tp + fp),
    }
    curve = points.select(*by, exploded, "tp_total", "fp_total").withColumns(rates)
    return curve.drop("tp_total", "fp_total")


def curve_areas(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and the exact ROC AUC and PR AUC using the trapezoidal rule."""
    tp, fp, late, on_time = map(col, ("tp", "fp", "late", "on_time"))
    precision = tp / (tp + fp)
    prev_precision = coalesce(
        try_divide(tp - late, tp - late + fp - on_time), precision
    )
    positives, negatives = F.sum(late), F.sum(on_time)
    return points.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(_concordant_pairs(), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        try_divide(F.sum(late * (precision + prev_precision) / 2), positives).alias(
            "pr_auc"
        ),
    )


def best_thresholds(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes late-class F1 per group, taking the highest on ties."""
    tp = col("tp")
    fp = col("fp")
    positives = col("tp_total")
    metrics = {
        "fn": positives - tp,
        "precision": tp / (tp + fp),
        "recall": tp / positives,
        "f1": 2 * tp / (tp + fp + positives),
    }
    best = first_by(
        [-metrics["f1"], -col("threshold")], "threshold", "tp", "fp", "tp_total"
    )
    # A threshold that adds no true positives cannot improve on the previous one.
    best_points = points.filter("late > 0").groupBy(*by).agg(best.alias("best"))
    return best_points.select(*by, "best.*").withColumns(metrics).drop("tp_total")


def estimated_roc(
    scores: DataFrame, by: Sequence[str], num_steps: int = 100
) -> DataFrame:
    """Approximate the ROC curve at evenly spaced FPR steps, and its AUC, without sorting the input.

    A single scan sketches 1,000 evenly spaced score quantiles per class. The resulting curve is
    within about 0.001 of the exact one in both TPR and FPR. Single-class groups are omitted.
    """
    num_points = _SKETCH_POINTS
    window = Window.partitionBy(*by)
    tp, fp, late, on_time, step = map(col, ("tp", "fp", "late", "on_time", "step"))
    counts = _counts_by_threshold(
        _class_score_quantiles(scores, by), by, rows=F.sum("rows")
    )
    curve = _with_cumulative_counts(counts, by).withColumns(
        {
            "auc": _concordant_pairs().over(window) / num_points**2,
            "n": F.sum("rows").over(window),
            "both_classes": F.sum(late + on_time).over(window) == 2 * num_points,
        }
    )

    # Each curve segment covers the steps up to its endpoint; the first also covers step 0.
    start = when(fp == on_time, 0).otherwise(
        floor((fp - on_time) * num_steps / num_points) + 1
    )
    end = floor(fp * num_steps / num_points)
    interpolated_tpr = (
        tp - late * (fp - step * num_points / num_steps) / on_time
    ) / num_points
    tpr = when(step == num_steps, 1.0).otherwise(interpolated_tpr)
    return (
        curve.filter(col("both_classes") & (on_time > 0) & (start <= end))
        .withColumn("step", explode(sequence(start.cast("int"), end.cast("int"))))
        .select(
            *by, step, (step / num_steps).alias("fpr"), tpr.alias("tpr"), "auc", "n"
        )
    )


def _class_score_quantiles(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate score quantiles per class; the first holds the class count in ``rows``."""
    midpoints = [(index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)]
    quantiles = sketches.merged_quantiles(midpoints, _SKETCH_ERROR)
    group_cols = [*by, OUTCOME]
    return (
        sketches.quantile_sketches(
            usable_scores(scores), ["probability"], _SKETCH_ERROR, group_cols
        )
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("rows"), quantiles.alias("points"))
        .select(*group_cols, "rows", posexplode("points").alias("index", "probability"))
        .withColumn("rows", when(col("index") == 0, col("rows")))
    )


def _counts_by_threshold(
    scores: DataFrame,
    by: Sequence[str],
    weight_col: str | None = None,
    **aggregates: Column
) -> DataFrame:
    def count_outcome(outcome: int) -> Column:
        matches = col(OUTCOME) == outcome
        return (
            F.sum(when(matches, col(weight_col)).otherwise(0))
            if weight_col
            else count_if(matches)
        )

    return scores.groupBy(*by, col("probability").alias("threshold")).agg(
        count_outcome(LATE).alias("late"),
        count_outcome(ON_TIME).alias("on_time"),
        *alias_columns(aggregates),
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    # Intended for small inputs: each group is sorted in a single task.
    window = Window.partitionBy(*by).orderBy(desc("threshold"))
    running_totals = {
        "tp": F.sum("late").over(window),
        "fp": F.sum("on_time").over(window),
    }
    return counts.withColumns(running_totals)


def _concordant_pairs() -> Column:
    """Count the (late, on-time) pairs in which the late row scores higher; ties count as 0.5."""
    return F.sum(col("on_time") * (col("tp") - col("late") / 2))
