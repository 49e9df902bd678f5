"""Count the words in a corpus, and sum per-word values for each document.

The join between documents and vocabulary is split by word frequency to avoid skew. The most common
words (the hot keys) are broadcast, up to a size limit, and summed map-side. Only rare words are
shuffled, once per document with their frequency. The split does not affect the results.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    log2,
    octet_length,
    xxhash64,
)

from quayside.llm.batches import map_slices, slice_batches
from quayside.llm.documents import KEY
from quayside.llm.words import Words

Splitter = Callable[[pa.Array], Words]

COMMON_WORD_BYTES = 32 * 2**20

# Rarer or longer words are cheaper to shuffle than to broadcast.
_MIN_COMMON_WORD_COUNT = 4
_MAX_COMMON_WORD_LENGTH = 256
_SLICE_BYTES = 4 * 2**20


def count_words(texts: DataFrame, splitter: Splitter) -> DataFrame:
    """Return each distinct ``word`` in the non-null ``text`` column with its ``count``."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = splitter(batch["text"])
        return {"word": words.distinct, "count": np.bincount(words.codes)}

    partial_counts = map_slices(
        texts.select("text"), count_batch, "word string, count long", _SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def sum_word_values(
    texts: DataFrame,
    splitter: Splitter,
    vocabulary: DataFrame,
    max_broadcast_bytes: int = COMMON_WORD_BYTES,
) -> DataFrame:
    """Return ``n_bytes``, ``n_words`` and the sum of each value column per distinct ``KEY``.

    The value columns are the numeric columns of the materialized ``vocabulary`` other than
    ``word`` and ``count``. Out-of-vocabulary words contribute nothing to the sums.
    """
    value_cols = vocabulary.drop("word", "count").columns
    common_vocab, rare_vocab = _split_by_count(vocabulary, max_broadcast_bytes)
    partial_sums = _partial_word_sums(
        texts, splitter, common_vocab.toArrow(), value_cols
    )

    # Document-level rows have no word or frequency, so salt their null join key to avoid skew.
    join_key = coalesce("rare_word", xxhash64(*KEY).cast("string"))
    n_copies = count("n_words")
    sums = {
        name: F.sum(coalesce(f"common_{name}", col("frequency") * col(name))) / n_copies
        for name in value_cols
    }
    return (
        partial_sums.join(rare_vocab, join_key == col("word"), "left")
        .groupBy(*KEY)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.max("n_words").alias("n_words"),
            *[total.alias(name) for name, total in sums.items()],
        )
    )


def _split_by_count(
    vocabulary: DataFrame, max_broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split into common and rare words, taking the top log2 count buckets that fit the limit."""
    bucket = floor(log2("count"))
    length = octet_length("word")
    is_eligible = (col("count") >= _MIN_COMMON_WORD_COUNT) & (
        length <= _MAX_COMMON_WORD_LENGTH
    )
    row_bytes = length + 8 * (len(vocabulary.columns) - 1)
    sizes = dict(
        vocabulary.where(is_eligible).groupBy(bucket).agg(F.sum(row_bytes)).collect()
    )
    common_buckets = [
        cutoff
        for cutoff in sizes
        if sum(sizes[b] for b in sizes if b >= cutoff) <= max_broadcast_bytes
    ]
    is_common = is_eligible & bucket.isin(common_buckets)
    return vocabulary.where(is_common).drop("count"), vocabulary.where(~is_common).drop(
        "count"
    )


def _partial_word_sums(
    texts: DataFrame, splitter: Splitter, common_vocab: pa.Table, value_cols: list[str]
) -> DataFrame:
    """For each document, emit one row of common-word sums and one row per distinct rare word."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        common_vocab.combine_chunks()
    )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_vocab.value
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = splitter(batch["text"])
            text_indices, codes, frequencies = words.frequencies()
            positions = pc.index_in(lookup["word"], words.distinct)
            matched = lookup.filter(positions.is_valid())
            common_codes = positions.drop_null().to_numpy()

            totals = {name: batch[name] for name in KEY}
            totals["n_bytes"] = pc.binary_length(batch["text"]).cast(pa.int64())
            totals["n_words"] = words.sizes
            for name in value_cols:
                value_by_code = np.zeros(len(words.distinct))
                value_by_code[common_codes] = matched[name].to_numpy()
                sums = np.bincount(
                    text_indices, frequencies * value_by_code[codes], len(batch)
                )
                totals[f"common_{name}"] = sums.astype(np.float64)

            is_rare = np.ones(len(words.distinct), bool)
            is_rare[common_codes] = False
            rare_indices = np.flatnonzero(is_rare[codes])
            rare_rows = {
                name: batch[name].take(text_indices[rare_indices]) for name in KEY
            }
            rare_rows["rare_word"] = words.distinct.take(codes[rare_indices])
            rare_rows["frequency"] = frequencies[rare_indices]
            tables = [pa.table(totals), pa.table(rare_rows)]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    sums_ddl = "".join(f"common_{name} double, " for name in value_cols)
    return texts.mapInArrow(
        aggregate_partition,
        f"doc_id long, text_hash int, n_bytes long, n_words long, {sums_ddl}"
        "rare_word string, frequency long",
    )
