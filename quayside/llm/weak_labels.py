"""Estimate the accuracies of noisy labelling functions without ground-truth labels.

A labelling function votes 1 for good, -1 for bad, or 0 to abstain. Each has its own accuracy, and
their errors are assumed to be independent. Expectation-maximisation alternates between computing
posterior labels from the accuracies and re-estimating the accuracies from those labels.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

MAX_LABELLING_FUNCTIONS = 12

# Each labelling function has a better-than-chance prior, with ``_PRIOR_VOTES`` as its pseudo-count.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good rows) and the accuracy of each labelling function."""

    good_share: float
    accuracies: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a row is good."""
        return float(_log_odds(self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        weights = _log_odds(self.accuracies).tolist()
        log_likelihood_ratio = sum(
            votes[index] * weight for index, weight in enumerate(weights)
        )
        return 1 / (1 + exp(-log_likelihood_ratio - self.prior_log_odds))


def fit_label_model(votes_df: DataFrame, n_functions: int) -> LabelModel:
    """Fit the label model to the ``votes`` array column. Empty input returns the priors.

    Rows are grouped by their votes, so at most 3^``n_functions`` patterns reach the driver.
    """
    if n_functions > MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"at most {MAX_LABELLING_FUNCTIONS} labellers are supported")
    patterns = votes_df.groupBy("votes").count().toArrow()
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_functions)
    )
    order = np.lexsort(votes.T)
    votes = votes[order]
    counts = patterns["count"].to_numpy()[order]

    class_prior = 0.5
    accuracies = np.full(n_functions, _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts / (
            1 + np.exp(-votes @ _log_odds(accuracies) - _log_odds(class_prior))
        )
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        previous_accuracies = accuracies
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        class_prior = (expected_good.sum() + 1) / (counts.sum() + 2)
        if np.abs(accuracies - previous_accuracies).max() < _TOLERANCE:
            break
    return LabelModel(float(class_prior), accuracies)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
