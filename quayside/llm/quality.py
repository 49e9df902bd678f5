"""Score and filter documents by text quality using weak supervision.

Heuristic labelling functions vote on every document, and a label model estimates their accuracies
from their agreement. Its posterior probabilities serve as soft labels for training a linear scorer
on hashed features. The scorer also generalises to texts where the heuristics abstain or disagree.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    expr,
    xxhash64,
)

from quayside.llm.batches import to_list_array, map_slices, slice_batches
from quayside.llm.documents import text_or_empty
from quayside.llm.logistic import fit_logistic
from quayside.llm.weak_labels import LabelModel, fit_label_model
from quayside.llm.word_shapes import (
    NUM_FEATURES,
    MEASURES,
    extract_features,
    compute_measures,
)
from quayside.workspace import stage

log = logging.getLogger(__name__)

MAX_TRAINING_TEXTS = 20_000
THRESHOLD = 0.5

# Name -> (condition to vote good, condition to vote bad), as SQL over a text's ``MEASURES``.
LABELLING_FUNCTIONS = {
    "plain_words": ("plain > 0.85 AND fresh_pairs > 0.5", "plain < 0.6"),
    "fluency": ("fluent > 0.7", "fluent < 0.4"),
    "sentences": ("sentences > 0.025", "sentences < 0.01 AND n_words >= 20"),
    "function_words": (
        "function_words > 0.15",
        "function_words < 0.06 AND n_words >= 20",
    ),
    "variety": ("fresh_pairs > 0.7 AND plain > 0.6", "fresh_pairs < 0.35"),
    "symbols": ("false", "symbolic > 0.25"),
    "shouting": ("false", "shouted > 0.4"),
    "stutter": ("false", "stutter > 0.3"),
    "letters": ("false", "letterless > 0.35"),
}


@dataclass(frozen=True)
class QualityScorer:
    """Logistic model over hashed features, with the label model's prior as its intercept."""

    weights: np.ndarray
    label_model: LabelModel

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a text is good, or 0 if it is null or has no words."""
        weights = self.weights
        intercept = self.label_model.prior_log_odds

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_indices, features, scale = extract_features(texts)
            margins = scale * np.bincount(
                text_indices, weights[features].sum(axis=0), len(texts)
            )
            has_words = np.bincount(text_indices, minlength=len(texts)) > 0
            return pa.array(has_words * (1 + np.tanh((margins + intercept) / 2)) / 2)

        return _sliced_arrow_udf(predict_proba, "double")(text_or_empty(text_col))


def train_quality_scorer(
    docs: DataFrame,
    labelling_functions: Mapping[str, tuple[str, str]] = LABELLING_FUNCTIONS,
    training_texts: int = MAX_TRAINING_TEXTS,
) -> QualityScorer:
    """Fit the label model on all rows, and the scorer on at most ``training_texts`` distinct texts.

    Texts are sampled by hash, so the sample does not depend on ids or partitioning. Texts that
    are null or have no words are excluded. If none remain, every text with words scores 0.5.
    """
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    votes_df = stage(_with_votes(texts, labelling_functions).select("draw", "votes"))
    label_model = fit_label_model(votes_df, len(labelling_functions))
    log.info(
        "labeller accuracies: %s",
        dict(zip(labelling_functions, label_model.accuracies.round(3))),
    )
    if (cutoff := _find_sample_cutoff(votes_df, training_texts)) is None:
        return QualityScorer(np.zeros(NUM_FEATURES), label_model)

    sample = _with_votes(
        texts.where(col("draw") <= cutoff).distinct(), labelling_functions
    )
    labelled = sample.select(
        "draw", "text", label_model.posterior(col("votes")).alias("label")
    )
    weights = fit_logistic(
        _hash_features(stage(labelled)), NUM_FEATURES, label_model.prior_log_odds
    )
    return QualityScorer(weights, label_model)


def score_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` for every row, including null or duplicate ids.

    The threshold is inclusive.
    """
    scored = docs.select("doc_id", scorer.score().alias("score"))
    return scored.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the input rows that ``score_quality`` marks as kept, unchanged."""
    return docs.where(scorer.score() >= threshold)


def _with_votes(
    texts: DataFrame, labelling_functions: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Drop blank texts and add a ``votes`` array with one entry per labelling function."""

    def compute_measure_structs(batch: pa.Array) -> pa.Array:
        return (
            pa.record_batch(compute_measures(batch))
            .select(list(MEASURES))
            .to_struct_array()
        )

    measures_udf = _sliced_arrow_udf(
        compute_measure_structs, ", ".join(f"{name} double" for name in MEASURES)
    )
    votes = [
        expr(f"int({good}) - int({bad})") for good, bad in labelling_functions.values()
    ]
    return (
        texts.where(col("text").rlike(r"\S"))
        .withColumn("measures", measures_udf("text"))
        .select(*texts.columns, "measures.*")
        .select(*texts.columns, array(*votes).alias("votes"))
    )


def _find_sample_cutoff(votes_df: DataFrame, sample_size: int) -> int | None:
    """Return the largest of the ``sample_size`` smallest distinct hashes, or None if empty."""
    hashes = votes_df.select("draw")
    # Hashes are uniform, so prefilter to about twice the sample size before sorting.
    n_distinct = hashes.select(approx_count_distinct("draw")).first()[0]
    upper_bound = -(2**63) + 2**64 * (2 * sample_size + 100) // max(n_distinct, 1)
    candidates = (
        hashes.where(col("draw") <= min(upper_bound, 2**63 - 1))
        .distinct()
        .orderBy("draw")
    )
    return candidates.limit(sample_size).select(F.max("draw")).first()[0]


def _hash_features(labelled: DataFrame) -> DataFrame:
    """Replace each text with its sparse vector of hashed features."""

    def vectorize(batch: pa.RecordBatch) -> dict:
        text_indices, features, scale = extract_features(batch["text"])
        flat_indices, counts = np.unique(
            text_indices * NUM_FEATURES + features, return_counts=True
        )
        rows, indices = np.divmod(flat_indices, NUM_FEATURES)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        return {
            "key": batch["draw"],
            "label": batch["label"],
            "indices": to_list_array(indices.astype(np.int32), offsets),
            "values": to_list_array((counts * scale[rows]).astype(np.float32), offsets),
        }

    schema = "key long, label double, indices array<int>, values array<float>"
    return stage(map_slices(labelled, vectorize, schema))


def _sliced_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays([func(batch["text"]) for batch in slices])

    return arrow_udf(apply_in_slices, return_type)
