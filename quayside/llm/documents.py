"""Helpers for the shared corpus schema: an integer ``doc_id``, a ``text`` and any extra columns.

Operators read only those two columns, so extra columns never collide with the ones they add.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    translate,
)

from quayside.operators.lookup import with_match_flag

# Composite key that identifies rows even with null or reused ids; only exact duplicates share it.
KEY = ("doc_id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and ``text``, treating null text as empty."""
    return select_texts(docs).select(
        "doc_id", F.hash("text").alias("text_hash"), "text"
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame that has too few non-empty splits to keep the cores busy.

    The check runs only when there are few input files, and it reads no columns. Counting non-empty
    splits also catches a large file that consists of a single row group.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > parallelism:
        return df
    non_empty_splits = df.select(spark_partition_id()).distinct().count()
    return df if 2 * non_empty_splits > parallelism else df.repartition(parallelism)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into the rows that match ``keys`` and those that do not, both unchanged.

    ``keys`` must be distinct and materialized, with some or all of the ``KEY`` columns. Document
    text is shuffled only if ``keys`` is too large to broadcast.
    """
    keyed_rows = docs.select(
        "doc_id", F.hash(text_or_empty()).alias("text_hash"), struct("*").alias("row")
    )
    flagged = with_match_flag(keyed_rows, keys, "listed")
    return flagged.where("listed").select("row.*"), flagged.where("NOT listed").select(
        "row.*"
    )
