"""Jobs that run each corpus operator on the tables in a data directory, with production settings."""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from quayside.llm.batches import configure_arrow_batch_size
from quayside.llm.decontamination import find_contamination
from quayside.llm.documents import KEY, repartition_if_few_splits
from quayside.llm.language_model import train_language_model, unigram_scores
from quayside.llm.main_text import extract_main_text
from quayside.llm.minhash import SimilarityConfig
from quayside.llm.near_duplicates import near_duplicate_groups
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.piece_lattice import PieceModel
from quayside.llm.piece_sampling import ALPHA, sample_pieces
from quayside.llm.quality import score_quality, train_quality_scorer
from quayside.llm.secret_scan import RULES, find_secrets
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.llm.tokenizer import load_tokenizer, tokenizer_path
from quayside.sources.tables import Folders, load_table
from quayside.workspace import output_folder

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def secret_scan(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Scan each document for credentials.

    Returns the span count per rule, a digest of those spans, and all spans, including high-entropy
    ones, formatted as kind:start:end. An assignment's span covers both its name and its value.
    """
    findings = find_secrets(_load_documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    return findings.select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: Folders, query_every: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = _load_input_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % query_every == 0))


def token_id_files(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents to ``tokens`` as binary token ids, then read them back for verification.

    Returns each document's location in the files and the CRC-32 of its ids as 32-bit integers.
    """

    def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        documents = np.split(token_ids.astype("<u4"), offsets[1:-1])
        return pa.array(list(map(zlib.crc32, documents)), pa.int64())

    tokens_dir = f"{output_folder(spark, output_dir)}/tokens"
    tokenizer = load_tokenizer(tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    write_token_files(
        _load_input_table(spark, data_dir, "documents"), tokenizer, tokens_dir, end_id
    )
    return read_token_files(spark, tokens_dir, compute_checksums, "ids_crc32 long")


def html_extraction(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract the article text of each web page, removing menus, ads, comments and markup."""
    pages = _load_input_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = extract_main_text(repartition_if_few_splits(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def sampled_pieces(
    spark: SparkSession,
    data_dir: Folders,
    tokenizer_dir: str | None = None,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it round-trips."""
    model = PieceModel(tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    encoded = sample_pieces(_load_documents(spark, data_dir), model, alpha, seed)
    return encoded.select("doc_id", "encoding.*").withColumn(
        "n_tokens", size("ids").cast("long")
    )


def token_counts(
    spark: SparkSession,
    data_dir: Folders,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those over the token limit."""
    tokenizer = load_tokenizer(tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    counts = count_tokens(_load_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the words in each document that are covered by 13-word benchmark passages.

    A document is contaminated if at least 5% of its words are covered.
    """
    benchmark = _load_input_table(spark, data_dir, "benchmark")
    overlap_stats = find_contamination(_load_documents(spark, data_dir), benchmark)
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap_stats.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(
    spark: SparkSession, data_dir: Folders, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``percent``%."""
    return near_duplicate_groups(
        _load_documents(spark, data_dir), SimilarityConfig(shingle_words, percent)
    )


def language_model_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline.

    One seventh of the documents is held out by the CRC-32 of the id, and both models are trained on
    the rest. Scores are log10 probabilities.
    """
    docs = _load_documents(spark, data_dir)
    is_held_out = equal_null(crc32(col("doc_id").cast("string")) % 7, lit(2))
    train_docs = docs.where(~is_held_out)
    join_key = struct(*KEY).alias("key")
    model_scores = (
        train_language_model(train_docs)
        .score(docs)
        .select(join_key, "bits", "bits_per_byte")
    )
    return (
        unigram_scores(docs, train_docs)
        .select(join_key, "*")
        .join(model_scores, "key")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            (-math.log10(2) * col("bits")).alias("score"),
            "bits_per_byte",
        )
    )


def quality_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Score each document's quality with a classifier trained only on weak labels."""
    docs = _load_documents(spark, data_dir)
    return score_quality(docs, train_quality_scorer(docs))


def _load_documents(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return repartition_if_few_splits(
        _load_input_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _load_input_table(
    spark: SparkSession, data_dir: Folders, table_name: str
) -> DataFrame:
    configure_arrow_batch_size(spark)
    return load_table(spark, data_dir, table_name)
