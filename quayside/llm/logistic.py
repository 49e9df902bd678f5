"""Logistic regression on sparse vectors with soft labels, in a single Spark job.

Each task fits a random shard of the rows, and the resulting weights are averaged. MLlib's estimator
is unsuitable here: it scales every feature by its standard deviation, which overweights rare hashed
words.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, pmod

from quayside.llm.batches import sizes_to_offsets

ROWS_PER_LEARNER = 2500

_STEPS = 200
_L2_PENALTY = 1e-5


def fit_logistic(
    examples: DataFrame, num_features: int, intercept: float
) -> np.ndarray:
    """Fit the feature weights for a fixed ``intercept``, the log-odds of a row with no features.

    ``examples`` must be materialized, with a unique random ``key``, a ``label`` in [0, 1], and the
    ``indices`` and ``values`` of a non-empty sparse vector. The result does not depend on row order
    or partitioning.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        batch = shard.sort_by("key").combine_chunks().to_batches()[0]
        weights = _run_gradient_descent(batch, num_features, intercept)
        return pa.table({"index": np.arange(num_features), "weight": weights})

    num_learners = max(1, math.ceil(examples.count() / ROWS_PER_LEARNER))
    averages = (
        examples.withColumn("learner", pmod("key", lit(num_learners)))
        .groupBy("learner")
        .applyInArrow(fit_shard, "index long, weight double")
        .groupBy("index")
        .agg(avg("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(num_features)
    weights[averages["index"].to_numpy()] = averages["weight"].to_numpy()
    return weights


def _run_gradient_descent(
    batch: pa.RecordBatch, num_features: int, intercept: float
) -> np.ndarray:
    """Minimize the L2-regularized cross-entropy with Nesterov's accelerated gradient descent."""
    labels = batch["label"].to_numpy()
    sizes = batch["indices"].value_lengths().to_numpy()
    indices = batch["indices"].flatten().to_numpy().astype(np.int64)
    values = batch["values"].flatten().to_numpy()
    starts = sizes_to_offsets(sizes)[:-1]
    # The curvature of the loss is bounded by a quarter of the vectors' mean squared norm.
    learning_rate = 4 * len(batch) / np.square(values).sum()

    weights = lookahead = np.zeros(num_features)
    for step in range(_STEPS):
        margins = np.add.reduceat(lookahead[indices] * values, starts) + intercept
        errors = ((1 + np.tanh(margins / 2)) / 2 - labels) / len(batch)
        gradient = np.bincount(indices, np.repeat(errors, sizes) * values, num_features)
        prev_weights = weights
        weights = lookahead - learning_rate * (gradient + _L2_PENALTY * lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
