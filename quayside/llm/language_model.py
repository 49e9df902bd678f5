"""Score document likelihood with language models trained on a full corpus.

Training aggregates the corpus into distinct n-gram counts, which are sufficient statistics for the
model. The trained model is therefore independent of how the corpus is partitioned.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, pmod, xxhash64, zeroifnull

from quayside.llm.batches import map_slices
from quayside.llm.context_mixing import HashedContexts, MixingModel, extract_ngrams
from quayside.llm.documents import KEY, select_keyed_texts, select_texts
from quayside.llm.vocabulary import count_words, sum_word_values
from quayside.llm.words import split_lowered_words
from quayside.workspace import stage

NGRAMS_PER_LEARNER = 2**17

_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``MixingModel``. Its size is set by its ``HashedContexts``, 32 MB by default."""

    contexts: HashedContexts
    counts: Broadcast
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``KEY``, its total ``bits`` and its ``bits_per_byte``.

        The end-of-text marker counts as a byte, so null and empty texts also get a score. Each row
        is scored independently, regardless of its id.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            model = MixingModel.of(self.contexts, self.counts.value, self.parameters)
            bits = model.code_lengths(*_lowercase_ngrams(batch, self.contexts))
            bits_per_byte = bits / (pc.binary_length(batch["text"]).to_numpy() + 1)
            return {name: batch[name] for name in KEY} | {
                "bits": bits,
                "bits_per_byte": bits_per_byte,
            }

        schema = "doc_id long, text_hash int, bits double, bits_per_byte double"
        return map_slices(select_keyed_texts(docs), score_batch, schema, _SLICE_BYTES)


def train_language_model(
    docs: DataFrame,
    contexts: HashedContexts = HashedContexts(),
    ngrams_per_learner: int = NGRAMS_PER_LEARNER,
) -> LanguageModel:
    """Train on the UTF-8 bytes of every row, lowercasing ASCII letters and treating null as empty.

    Duplicate rows count each time. With no training rows, the model assigns 8 bits to every byte.
    """

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        value_counts = pc.value_counts(_lowercase_ngrams(batch, contexts)[0])
        return {
            "gram": value_counts.field("values"),
            "count": value_counts.field("counts"),
        }

    texts = select_texts(docs).select("text")
    partial_counts = map_slices(
        texts, count_ngrams, "gram long, count long", _SLICE_BYTES
    )
    ngrams = stage(partial_counts.groupBy("gram").agg(F.sum("count").alias("count")))
    counts = docs.sparkSession.sparkContext.broadcast(_bit_counts(ngrams, contexts))
    return LanguageModel(
        contexts, counts, _train_mixer(ngrams, contexts, counts, ngrams_per_learner)
    )


def unigram_scores(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Compute baseline log10 probabilities under a unigram model with add-one smoothing.

    Tokens are the ASCII-lowercased words plus one end-of-text token, which is a null text's only
    token. Returns each distinct ``KEY`` with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``. Duplicate training rows count each time.
    """
    vocabulary = stage(count_words(select_texts(train_docs), split_lowered_words))
    num_words, vocab_size = vocabulary.select(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    num_eos = train_docs.count()
    eos_in_vocab = min(num_eos, 1)

    word_weights = vocabulary.withColumns(
        {"weight": log10(col("count") + 1), "known": lit(1)}
    )
    doc_totals = sum_word_values(
        select_keyed_texts(docs), split_lowered_words, word_weights
    )
    n_tokens = col("n_words") + 1
    log_total = math.log10(num_words + num_eos + vocab_size + eos_in_vocab + 1)
    return doc_totals.select(
        *KEY,
        n_tokens.alias("n_tokens"),
        (F.round("known").cast("long") + eos_in_vocab).alias("n_known"),
        lit(num_words + num_eos).cast("long").alias("train_tokens"),
        (col("weight") + math.log10(num_eos + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
    )


def _lowercase_ngrams(
    batch: pa.RecordBatch, contexts: HashedContexts
) -> tuple[np.ndarray, np.ndarray]:
    return extract_ngrams(pc.ascii_lower(batch["text"]), contexts.longest)


def _bit_counts(ngrams: DataFrame, contexts: HashedContexts) -> np.ndarray:
    """Count the 0 and 1 bits in each slot. The driver collects at most two counts per slot."""

    def count_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, _, slots = contexts.locate(batch["gram"].to_numpy())
            cells, inverse = np.unique(
                (2 * slots + bits[:, None]).ravel(), return_inverse=True
            )
            weights = np.repeat(batch["count"].to_numpy(), len(inverse) // len(batch))
            yield pa.record_batch(
                {"cell": cells, "count": np.bincount(inverse, weights)}
            )

    by_cell = ngrams.mapInArrow(count_bits, "cell int, count double").groupBy("cell")
    cell_totals = by_cell.agg(F.sum("count").cast("float").alias("count")).toArrow()
    counts = np.zeros(2 << contexts.slot_bits, np.float32)
    counts[cell_totals["cell"].to_numpy()] = cell_totals["count"].to_numpy()
    return counts.reshape(-1, 2)


def _train_mixer(
    ngrams: DataFrame,
    contexts: HashedContexts,
    counts: Broadcast,
    ngrams_per_learner: int,
) -> np.ndarray:
    """Train an online learner per n-gram shard and average the parameters, weighted by count."""
    initial_params = MixingModel.initial_parameters(contexts)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_params = initial_params.copy()
        occurrences = shard["count"].to_numpy()
        MixingModel.of(contexts, counts.value, shard_params).learn(
            shard["gram"].to_numpy(), occurrences
        )
        weights = np.full(len(shard_params), occurrences.sum())
        return pa.table(
            {
                "index": np.arange(len(shard_params)),
                "value": shard_params,
                "seen": weights,
            }
        )

    num_learners = max(1, math.ceil(ngrams.count() / ngrams_per_learner))
    averages = (
        ngrams.withColumn("learner", pmod(xxhash64("gram"), lit(num_learners)))
        .groupBy("learner")
        .applyInArrow(fit_shard, "index long, value float, seen long")
        .groupBy("index")
        .agg(
            (F.sum(col("value").cast("double") * col("seen")) / F.sum("seen")).alias(
                "value"
            )
        )
        .toArrow()
    )
    parameters = initial_params.copy()
    parameters[averages["index"].to_numpy()] = averages["value"].to_numpy()
    return parameters
