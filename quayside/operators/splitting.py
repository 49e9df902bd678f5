"""Reproducible random splits that depend only on row content and the seed, and a balance check."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quayside import rules
from quayside.operators.columns import (
    nan_as_null,
    numeric_columns,
    create_local_dataframe,
    union_with_label,
    text_columns,
    union_all,
    value_counts,
)
from quayside.operators.ordering import compute_range_boundaries, with_running_totals
from quayside.workspace import checkpoint, shuffle_tasks, stage

# Limits on the copies of one row that a task explodes at once, and on the number of draws sorted.
DUPLICATES_PER_TASK = 100_000
MAX_DRAWS_TO_SORT = 10_000

_BITS_PER_SCAN = 10


@dataclass(frozen=True)
class Split:
    """The input rows with a random ``draw`` and a ``subset`` ('train' or 'test'), plus row counts."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    def subset(self, name: str) -> DataFrame:
        """Return the rows of the named subset, including the ``draw`` column."""
        return self.rows.filter(col("subset") == name).drop("subset")


def split_exactly(
    df: DataFrame,
    train_size: int = rules.TRAIN_SIZE,
    test_size: int = rules.TEST_SIZE,
    seed: int = rules.SEED,
) -> Split:
    """Randomly split the rows in the given train-to-test ratio, rounding the test size down.

    Every row, including each duplicate, gets a ``draw`` hashed from its content, and the lowest
    draws form the test set. Only the cutoff draw has to be found, which avoids a global sort.
    """
    if min(train_size, test_size) < 0 or train_size + test_size == 0:
        raise ValueError(f"cannot split in the ratio {train_size} to {test_size}")
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    # A second content hash breaks ties in the rare case that draws collide.
    hashes = {"_hash": row_hash(df.columns, seed), "_tie": row_hash(df.columns, ~seed)}
    counted_df = stage(distinct_df.withColumns(hashes))
    total_rows, max_copies = (
        counted_df.select(F.sum("_copies"), F.max("_copies")).fillna(0).first()
    )

    draws = _explode_duplicates(counted_df, max_copies).withColumn(
        "draw", xxhash64("_hash", "_copy")
    )
    test_rows = total_rows * test_size // (train_size + test_size)
    is_test = (
        _is_among_lowest_draws(draws, total_rows, test_rows)
        if test_rows
        else lit(False)
    )
    subset = when(is_test, "test").otherwise("train").alias("subset")
    return Split(
        draws.select(*df.columns, "draw", subset), total_rows - test_rows, test_rows
    )


def random_fold(key: str, num_folds: int, seed: int = rules.SEED) -> Column:
    """Assign each key a fold from 1 to ``num_folds``, deterministically across runs and retries."""
    return pmod(row_hash([key], seed), lit(num_folds)).cast("int") + 1


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a seeded hash of the columns that is sensitive to the position of nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def distribution_distances(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute the distance between each column's train and test distributions, ignoring nulls.

    String columns use total variation distance, and numeric columns use the Kolmogorov-Smirnov
    statistic (largest CDF gap). ``unseen_values`` counts distinct test values absent from training.
    """
    numeric_cols = numeric_columns(train_df)
    text_cols = text_columns(train_df)
    combined_df = nan_as_null(
        union_with_label({"train": train_df, "test": test_df}, "_side")
    )
    subset_aggs = {
        f"in_{subset}": count_if(col("_side") == subset) for subset in ("train", "test")
    }
    # Strings need totals but no ordering, so a hash is enough to distribute them across ranges.
    column_groups = ((numeric_cols, col("value")), (text_cols, xxhash64("value")))
    counts = checkpoint(
        union_all(
            value_counts(combined_df, columns, **subset_aggs)
            .dropna(subset="value")
            .select("column_name", key.cast("double").alias("key"), *subset_aggs)
            for columns, key in column_groups
            if columns
        )
    )
    amounts = {"train": "in_train", "test": "in_test"}
    cumulative_counts = with_running_totals(
        counts, ["column_name"], "key", compute_range_boundaries(counts, "key"), amounts
    )

    def proportion_diff(train_col: str, test_col: str) -> Column:
        return F.abs(
            try_divide(train_col, "train_total") - try_divide(test_col, "test_total")
        )

    is_text = col("column_name").isin(text_cols)
    total_variation = F.sum(proportion_diff("in_train", "in_test")) / 2
    distance = when(is_text, total_variation).otherwise(
        F.max(proportion_diff("train", "test"))
    )
    placeholder_df = create_local_dataframe(
        train_df.sparkSession, zip(numeric_cols + text_cols), "column_name string"
    )
    return (
        union_all([cumulative_counts, placeholder_df])
        .groupBy("column_name")
        .agg(
            when(is_text, "total_variation").otherwise("max_cdf_gap").alias("measure"),
            zeroifnull(F.sum("in_train")).alias("train_n"),
            zeroifnull(F.sum("in_test")).alias("test_n"),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
            count_if(col("in_train") == 0).alias("unseen_values"),
        )
    )


def _explode_duplicates(counted_df: DataFrame, max_copies: int) -> DataFrame:
    """Explode counted rows into numbered copies, spreading heavily duplicated rows across tasks."""
    copies = col("_copies")
    zero = lit(0).cast("long")
    batches = counted_df.withColumn("_from", zero)
    if max_copies > DUPLICATES_PER_TASK:
        is_skewed = copies > DUPLICATES_PER_TASK
        batch_starts = explode(sequence(zero, copies - 1, lit(DUPLICATES_PER_TASK)))
        skewed_batches = counted_df.filter(is_skewed).withColumn("_from", batch_starts)
        num_partitions = shuffle_tasks(counted_df.sparkSession)
        batches = batches.filter(~is_skewed).union(
            skewed_batches.repartition(num_partitions, "_hash", "_from")
        )
    batch_end = least(col("_from") + DUPLICATES_PER_TASK, copies) - 1
    return batches.withColumn("_copy", explode(sequence("_from", batch_end)))


def _is_among_lowest_draws(draws: DataFrame, num_candidates: int, rank: int) -> Column:
    """Return a predicate for the ``rank`` lowest draws, using radix selection on the leading bits."""
    shift = 64
    while num_candidates > MAX_DRAWS_TO_SORT and shift > _BITS_PER_SCAN:
        shift -= _BITS_PER_SCAN
        prefix = shiftright("draw", shift)
        for bucket, size in sorted(draws.groupBy(prefix).count().collect()):
            if rank <= size:
                draws = draws.filter(prefix == bucket)
                num_candidates = size
                break
            rank -= size
    cutoff = (
        draws.select("draw", "_tie").orderBy("draw", "_tie").offset(rank - 1).first()
    )
    draw = col("draw")
    return (draw < cutoff["draw"]) | (
        (draw == cutoff["draw"]) & (col("_tie") <= cutoff["_tie"])
    )
