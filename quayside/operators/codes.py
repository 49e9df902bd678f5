"""Numeric encoding of categorical columns.

Code mappings are stored as DataFrames rather than in-memory lists: these columns can contain free
text, so their cardinality is unbounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, isnotnull, isnull, when
from pyspark.sql.types import StructType

from quayside.functions.expressions import lookup_value
from quayside.operators.columns import present, value_counts
from quayside.operators.lookup import join_lookup, estimate_size_in_bytes
from quayside.operators.ordering import with_positions
from quayside.sources import files
from quayside.workspace import checkpoint

Coding = Literal["frequency", "alphabetical"]


@dataclass(frozen=True)
class CodeBook:
    """A lookup table of ``column_name``, ``value`` and ``code``, with size estimates per column.

    ``defaults`` maps each encoded column to the code used for values not in the table.
    """

    entries: DataFrame
    defaults: Mapping[str, int | float]
    size_bytes: Mapping[str, int]

    def encode(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add ``<column>_code`` for each encoded column present in the DataFrame.

        If the code book holds separate codes per group, pass the grouping columns as ``by``.
        """
        columns = present(df, self.defaults)
        for name in columns:
            column_entries = self.entries.filter(col("column_name") == name)
            lookup = column_entries.select(*by, "value", "code").toDF(
                *by, name, f"{name}_code"
            )
            df = join_lookup(df, lookup, [*by, name], self.size_bytes[name])
        defaults = {f"{name}_code": self.defaults[name] for name in columns}
        return df.fillna(defaults) if defaults else df

    def save(self, path: str) -> None:
        """Save the code book to a directory, overwriting any existing one."""
        self.entries.write.parquet(f"{path}/codes.parquet", mode="overwrite")
        metadata = {
            "schema": self.entries.schema.jsonValue(),
            "defaults": self.defaults,
            "size_bytes": self.size_bytes,
        }
        files.write_json(self.entries.sparkSession, f"{path}/codes.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved code book."""
        metadata = files.read_json(spark, f"{path}/codes.json")
        reader = spark.read.schema(StructType.fromJson(metadata.pop("schema")))
        return cls(reader.parquet(f"{path}/codes.parquet"), **metadata)


def fit_code_book(df: DataFrame, columns: Sequence[str], encoding: Coding) -> CodeBook:
    """Fit an encoding. Unseen values get the same code as null; see ``build_code_table``."""
    vocabulary = _Vocabulary.of(df, columns)
    code = col(f"{encoding}_code").alias("code")
    entries = checkpoint(
        vocabulary.coded(encoding).select("column_name", "value", code)
    )
    return CodeBook(entries, vocabulary.null_codes(encoding), vocabulary.size_bytes)


def build_code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their counts and both encodings.

    A column's k non-null values are encoded as 0 to k - 1. ``frequency_code`` orders by descending
    count, breaks ties by code point and maps null to k. ``alphabetical_code`` orders by code point
    and maps null to -1.
    """
    return _Vocabulary.of(df, columns).coded("frequency", "alphabetical")


def measure_entries(
    entries: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each column's non-null entry count and the estimated bytes of all its entries."""
    counts = dict.fromkeys(columns, 0)
    size_bytes = dict.fromkeys(columns, 0)
    stats = entries.groupBy("column_name").agg(
        F.count("value"), estimate_size_in_bytes(entries)
    )
    for name, count, size in stats.collect():
        counts[name], size_bytes[name] = count, size
    return counts, size_bytes


@dataclass(frozen=True)
class _Vocabulary:
    """Checkpointed value counts, with the number of distinct non-null values per column."""

    counts: DataFrame
    sizes: dict[str, int]
    size_bytes: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        counts = checkpoint(value_counts(df, columns))
        return cls(counts, *measure_entries(counts, columns))

    def null_codes(self, encoding: Coding) -> dict[str, int]:
        return self.sizes if encoding == "frequency" else dict.fromkeys(self.sizes, -1)

    def coded(self, *encodings: Coding) -> DataFrame:
        sort_orders = {
            "frequency": [isnull("value"), desc("n"), "value"],
            "alphabetical": [asc_nulls_last("value")],
        }
        max_rows = sum(self.sizes.values()) + len(self.sizes)
        ranked = with_positions(
            self.counts,
            ["column_name"],
            max_rows,
            **{name: sort_orders[name] for name in encodings},
        )
        codes = [
            when(isnotnull("value"), col(encoding) - 1)
            .otherwise(lookup_value("column_name", self.null_codes(encoding)))
            .alias(f"{encoding}_code")
            for encoding in encodings
        ]
        return ranked.select(*self.counts.columns, *codes)
