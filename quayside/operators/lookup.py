"""Skew-resistant left joins to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from quayside.functions.expressions import all_of
from quayside.operators.columns import text_columns
from quayside.workspace import shuffle_tasks

BROADCAST_BYTES = 64 * 2**20

# A key is hot if it exceeds this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_SAMPLE_ROWS = 1_000_000
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` using null-safe equality on the join keys.

    ``lookup`` must have one row per key. Unless ``lookup_bytes`` is given, it should be stored or
    checkpointed, as it is scanned to estimate its size before the join. It is broadcast if it fits
    in ``BROADCAST_BYTES``. Otherwise both sides are shuffled, with hot keys salted across all tasks.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.select(estimate_size_in_bytes(lookup)).first()[0]
    if lookup_bytes <= BROADCAST_BYTES:
        return _left_join(rows, broadcast(lookup), on)

    key = xxhash64(*on)
    is_hot = key.isin(_find_hot_keys(rows, key))
    num_salts = when(is_hot, shuffle_tasks(rows.sparkSession)).otherwise(1)
    # Salt by input partition ID: it can differ between duplicate rows yet is stable across retries.
    rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _left_join(rows, lookup.hint("merge"), [*on, "_salt"]).drop("_salt")


def with_match_flag(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Flag rows that match ``keys`` via ``join_lookup``. Keys must be distinct and materialized."""
    joined = join_lookup(rows, keys.withColumn(flag_col, lit(True)), keys.columns)
    return joined.withColumn(flag_col, isnotnull(flag_col))


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate that conservatively estimates the DataFrame's size as a hash table."""
    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    string_bytes = [octet_length(name) for name in text_columns(df)]
    array_lengths = [
        array_size(f.name) for f in df.schema if isinstance(f.dataType, ArrayType)
    ]
    variable_bytes = [
        *string_bytes,
        *[_FIELD_BYTES * length for length in array_lengths],
    ]
    return zeroifnull(F.sum(sum(map(zeroifnull, variable_bytes), fixed_bytes)))


def _find_hot_keys(rows: DataFrame, key: Column) -> list[int]:
    """Detect hot keys from a sample. They affect only partitioning, never the join result."""
    total = rows.count()
    sample_size = min(total, _SAMPLE_ROWS)
    counts = (
        rows.select(key.alias("key"))
        .sample(sample_size / max(total, 1), 0)
        .groupBy("key")
        .count()
    )
    return [
        row.key
        for row in counts.filter(
            col("count") > _HOT_KEY_FRACTION * sample_size
        ).collect()
    ]


def _left_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    aliases = {name: f"_key{index}" for index, name in enumerate(on)}
    condition = all_of(equal_null(name, alias) for name, alias in aliases.items())
    return rows.join(lookup.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
