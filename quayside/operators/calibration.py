"""Isotonic calibration: a monotonic step function from scores to observed late-delivery rates.

The pool adjacent violators algorithm (PAVA) merges adjacent scores until their late rates strictly
increase. Merge order does not matter, so each score range is pooled in its own task and adjacent
ranges are then merged. Each round leaves few steps, as no two can have the same rate.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    last,
    lead,
    row_number,
    sequence,
    when,
)

from quayside.operators.classification import usable_scores
from quayside.operators.columns import union_all
from quayside.operators.ordering import compute_range_boundaries, with_range_index
from quayside.schema import OUTCOME

RANGES_PER_MERGE = 64

_STEP_SCHEMA = "model_name string, probability double, n long, n_late long, range int"


def count_by_score(scores: DataFrame) -> DataFrame:
    """Count usable rows (``n``) and late rows (``n_late``) per model and ``probability``."""
    grouped = usable_scores(scores).groupBy("model_name", "probability")
    return grouped.agg(count("*").alias("n"), F.sum(OUTCOME).alias("n_late"))


def fit_calibration(score_counts: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression per model on materialised ``count_by_score`` output.

    Each output row is a step that maps scores in [``lower``, ``upper``) to the ``calibrated``
    probability. The first and last steps extend to infinity, so unseen scores are covered too.
    """

    def pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("probability")
        pools = []
        for start, (n, n_late) in enumerate(
            zip(steps["n"].tolist(), steps["n_late"].tolist())
        ):
            while pools and pools[-1][2] * n >= n_late * pools[-1][1]:
                start, prev_n, prev_n_late = pools.pop()
                n, n_late = n + prev_n, n_late + prev_n_late
            pools.append((start, n, n_late))
        starts, row_counts, late_counts = np.array(pools).T
        return steps.iloc[starts].assign(n=row_counts, n_late=late_counts)

    boundaries = compute_range_boundaries(score_counts, "probability")
    steps, last_range = with_range_index(
        score_counts, "probability", boundaries, "range"
    ), len(boundaries)
    while True:
        steps = steps.groupBy("model_name", "range").applyInPandas(
            pool_adjacent_violators, _STEP_SCHEMA
        )
        if not last_range:
            break
        steps = steps.withColumn("range", (col("range") / RANGES_PER_MERGE).cast("int"))
        last_range //= RANGES_PER_MERGE

    model_window = Window.partitionBy("model_name").orderBy("probability")
    is_first = row_number().over(model_window) == 1
    return steps.select(
        "model_name",
        when(is_first, -math.inf).otherwise(col("probability")).alias("lower"),
        lead("probability", default=math.inf).over(model_window).alias("upper"),
        (col("n_late") / col("n")).alias("calibrated"),
    )


def apply_calibration(distinct_scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated`` to materialised distinct scores; null for models with no calibration.

    This is an as-of join: scores and steps are sorted together within each range, and each score
    takes the last step that starts at or before it.
    """
    boundaries = compute_range_boundaries(distinct_scores, "probability")
    step_ranges = with_range_index(
        with_range_index(steps, "lower", boundaries, "first"),
        "upper",
        boundaries,
        "last",
    )
    step_starts = step_ranges.select(
        "model_name",
        col("lower").alias("probability"),
        "calibrated",
        explode(sequence("first", "last")).alias("_range"),
    )
    range_window = Window.partitionBy("model_name", "_range").orderBy(
        "probability", asc_nulls_last("calibrated")
    )
    return (
        union_all(
            [
                with_range_index(distinct_scores, "probability", boundaries, "_range"),
                step_starts,
            ]
        )
        .withColumn("_step", last("calibrated", ignorenulls=True).over(range_window))
        .filter("calibrated IS NULL")
        .select(*distinct_scores.columns, col("_step").alias("calibrated"))
    )
