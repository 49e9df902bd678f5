"""Count each document's tokens without encoding the full document."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quayside.llm.documents import select_keyed_texts
from quayside.llm.tokenizer import Tokenizer
from quayside.llm.vocabulary import COMMON_WORD_BYTES, count_words, sum_word_values
from quayside.workspace import stage


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_bytes: int = COMMON_WORD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Each distinct pre-token in the corpus is encoded once. Its token count is multiplied by its
    frequency in each document, and the products are summed. Null text is treated as empty and has
    no tokens. Exact duplicates are deduplicated; otherwise, rows with a shared or null id are
    counted separately.
    """

    def count_word_tokens(words: pa.Array) -> pa.Array:
        return tokenizer.encode(words.to_pylist()).value_lengths()

    texts = select_keyed_texts(docs)
    token_count = arrow_udf(count_word_tokens, "int")("word")
    vocabulary = stage(
        count_words(texts, tokenizer.split).withColumn("pieces", token_count)
    )
    totals = sum_word_values(texts, tokenizer.split, vocabulary, max_broadcast_bytes)
    return totals.select(
        "doc_id", "n_bytes", F.round("pieces").cast("long").alias("n_tokens")
    )
