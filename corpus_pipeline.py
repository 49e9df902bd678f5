"""Turn raw documents into training token IDs: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from quayside.llm.batches import configure_arrow_batch_size
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.documents import repartition_if_few_splits
from quayside.llm.jobs import PIECE_VOCABULARY
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.piece_lattice import PieceModel
from quayside.llm.piece_sampling import sample_pieces
from quayside.llm.quality import drop_low_quality, train_quality_scorer
from quayside.llm.secret_scan import redact_secrets
from quayside.llm.tokenizer import tokenizer_path
from quayside.sources.tables import load_table
from quayside.workspace import scratch_space


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on these documents and drop the ones it rejects."""
    configure_arrow_batch_size(spark)
    return drop_low_quality(docs, train_quality_scorer(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 0.8 similarity), keeping each cluster's lowest ID."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with benchmark passages reaches 5%."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, preserving the surrounding text."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece ``ids`` from a sampled segmentation."""
    configure_arrow_batch_size(spark)
    encoded_df = sample_pieces(docs, PieceModel(tokenizer_path(PIECE_VOCABULARY)))
    ids = col("encoding.ids")
    lossless = col("encoding.lossless")
    columns = {"ids": ids, "n_tokens": size(ids).cast("long"), "lossless": lossless}
    return encoded_df.withColumns(columns).drop("encoding", "text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet.

    After each write, the previous checkpoint and the stage's intermediate tables are deleted.
    """
    docs = repartition_if_few_splits(load_table(spark, sf_dir, "documents"))
    with scratch_space() as checkpoint:
        for _, stage_func in STAGES:
            docs = checkpoint(stage_func(spark, docs, sf_dir))
    return docs
