"""Classification metrics for late-delivery predictions at the decision threshold.

The input has the predicted ``probability`` of a late delivery and the actual outcome. A row is
usable if the probability is in [0, 1] and the outcome is 0 or 1. Late is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    try_divide,
    when,
)

from quayside.functions.expressions import explode_records, alias_columns
from quayside.functions.measures import share_or_zero
from quayside.functions.outcomes import (
    has_outcome,
    has_score,
    predicts_late,
    prediction,
)
from quayside.schema import ID, LATE, ON_TIME, OUTCOME

METRICS = (
    "accuracy",
    "late_precision",
    "late_recall",
    "late_f1",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)

# The (actual, predicted) outcome of each confusion matrix cell.
CONFUSION_CELLS = {
    "tp": (LATE, LATE),
    "fp": (ON_TIME, LATE),
    "fn": (LATE, ON_TIME),
    "tn": (ON_TIME, ON_TIME),
}

_CLASS_METRICS = ("precision", "recall", "f1")
# Clip probabilities to this minimum so one confidently wrong prediction cannot make log loss infinite.
_MIN_PROBABILITY = 1e-15


def usable_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a valid probability and a known outcome."""
    return scores.filter(has_score() & has_outcome())


def confusion_counts(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return ``n`` (usable rows), ``skipped``, confusion counts, accuracy and log loss by group."""
    outcome = col(OUTCOME)
    probability = col("probability")
    is_usable = has_score() & has_outcome()
    cells = {
        name: count_if(is_usable & (outcome == actual) & (prediction() == predicted))
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    n = count_if(is_usable)
    true_class_probability = when(outcome == LATE, probability).otherwise(
        1 - probability
    )
    loss = -ln(greatest(true_class_probability, lit(_MIN_PROBABILITY)))
    return scores.groupBy(*group_keys).agg(
        n.alias("n"),
        (count("*") - n).alias("skipped"),
        *alias_columns(cells),
        try_divide(cells["tp"] + cells["tn"], n).alias("accuracy"),
        avg(when(is_usable, loss)).alias("log_loss"),
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add late-class and weighted precision, recall and F1 to ``confusion_counts`` output."""
    class_metrics = _class_metric_columns()
    has_rows = col("n") > 0
    return counts.withColumns(
        {
            f"{prefix}_{metric}": when(has_rows, class_metrics[label][metric])
            for prefix, label in (("late", "late"), ("weighted", "weighted_avg"))
            for metric in _CLASS_METRICS
        }
    )


def confusion_cells(counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot counts to four (``actual``, ``predicted``, ``n``) rows per group with usable rows."""
    cells = explode_records(
        {"actual": lit(actual), "predicted": lit(predicted), "n": col(name)}
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts.filter("n > 0").select(*group_keys, cells)


def classification_report(
    counts: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with macro and weighted averages."""
    report_rows = explode_records(
        {"label": lit(label), **metrics}
        for label, metrics in _class_metric_columns().items()
    )
    return counts.filter("n > 0").select(*group_keys, report_rows)


def errors_by_segment(scores: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate errors by model and segment; ``segments`` holds ids and the grouping columns.

    A score counts once in each distinct segment of its id, or under null keys if there is none.
    Scores are pre-aggregated and segments deduplicated, so duplicate ids cannot explode the join.
    An inner join lets adaptive query execution split a skewed id that has very many segments.
    """
    segment_keys = [name for name in segments.columns if name != ID]
    per_shipment = (
        usable_scores(scores)
        .groupBy(ID, "model_name")
        .agg(
            count("*").alias("n"),
            count_if(prediction() > col(OUTCOME)).alias("false_alarms"),
            count_if(prediction() < col(OUTCOME)).alias("missed"),
            F.sum(OUTCOME).alias("late"),
            F.sum("probability").alias("probability"),
        )
    )
    matched_df = per_shipment.join(segments.distinct(), ID)
    unmatched_df = per_shipment.join(segments.select(ID).distinct(), ID, "anti")
    n = F.sum("n")
    false_positives = F.sum("false_alarms")
    false_negatives = F.sum("missed")
    return (
        matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy("model_name", *segment_keys)
        .agg(
            n.alias("n"),
            false_positives.alias("false_alarms"),
            false_negatives.alias("missed"),
            ((n - false_positives - false_negatives) / n).alias("accuracy"),
            (F.sum("late") / n).alias("late_rate"),
            (F.sum("probability") / n).alias("avg_probability"),
        )
    )


def pairwise_agreement(scores: DataFrame) -> DataFrame:
    """Compare each pair of models on the shipments both scored, using their maximum scores.

    Scores are aggregated to one row per id and model before the self-join, so the fan-out depends
    only on the number of models, not on how often an id was scored.
    """
    max_scores = scores.filter(has_score()).groupBy(ID, "model_name").max("probability")
    scores_a, scores_b = (max_scores.toDF(ID, f"model_{side}", side) for side in "ab")
    a_late = predicts_late("a")
    b_late = predicts_late("b")
    return (
        scores_a.join(scores_b, ID)
        .filter("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("shared"),
            count_if(a_late & b_late).alias("both_late"),
            count_if(a_late & ~b_late).alias("only_a_late"),
            count_if(~a_late & b_late).alias("only_b_late"),
            count_if(~a_late & ~b_late).alias("neither_late"),
            (count_if(a_late == b_late) / count("*")).alias("agreement"),
            avg(F.abs(col("a") - col("b"))).alias("mean_abs_difference"),
        )
    )


def _class_metric_columns() -> dict[str, dict[str, Column]]:
    """Build metric and support expressions for each class and average from confusion counts."""
    tp, fp, fn, tn, n = map(col, (*CONFUSION_CELLS, "n"))

    def build_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision": share_or_zero(true_pos, true_pos + false_pos),
            "recall": share_or_zero(true_pos, true_pos + false_neg),
            "f1": share_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
            "support": true_pos + false_neg,
        }

    on_time = build_class_metrics(tn, fn, fp)
    late = build_class_metrics(tp, fp, fn)
    macro = {metric: (on_time[metric] + late[metric]) / 2 for metric in _CLASS_METRICS}
    weighted = {
        metric: try_divide(
            on_time[metric] * on_time["support"] + late[metric] * late["support"], n
        )
        for metric in _CLASS_METRICS
    }
    return {
        "on_time": on_time,
        "late": late,
        "macro_avg": {**macro, "support": n},
        "weighted_avg": {**weighted, "support": n},
    }
