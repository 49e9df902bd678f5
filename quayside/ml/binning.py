"""Bin examples for tree training into blocks of rows with one compact bin index per column.

A one-hot encoded feature is stored as a single column of category codes, so a row takes about 16
bytes regardless of category cardinality or the number of trees.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from quayside.schema import OUTCOME

# As in MLlib: the maximum bins per numeric feature, and the sample size used to find their edges.
BINS = 32
_SAMPLE_ROWS = 10_000

BLOCK_ROWS = 100_000
# With fewer rows, task startup overhead exceeds the task's work in a single-tree pass.
TARGET_ROWS_PER_TASK = 300_000
_MAX_ROWS_PER_TASK = 2_000_000


class Block(NamedTuple):
    """A batch of rows: column-major ``bins``, plus each row's label, fold and random value."""

    bins: np.ndarray
    late: np.ndarray
    fold: np.ndarray
    draw: np.ndarray

    def where(self, mask: np.ndarray) -> "Block":
        """Return the rows selected by a boolean mask."""
        return Block(*(array.compress(mask, axis=-1) for array in self))


@dataclass(frozen=True)
class Binning:
    """Each source column's size in the feature vector and, if numeric, its bin ``edges``."""

    sizes: np.ndarray
    edges: list[np.ndarray]

    @classmethod
    def fit(cls, examples_df: DataFrame, sizes: Sequence[int]) -> Self:
        """Fit the bin edges on a sample made up of the rows with the lowest ``draw``."""
        sample_df = (
            examples_df.orderBy("draw")
            .limit(_SAMPLE_ROWS)
            .agg(collect_list("features"))
        )
        sample = np.array(sample_df.first()[0]).reshape(-1, len(sizes))
        edges = [
            _edges(v) if size == 1 else np.empty(0) for v, size in zip(sample.T, sizes)
        ]
        return cls(np.array(sizes), edges)

    @classmethod
    def finest(cls, binnings: Sequence[Self]) -> Self:
        """Merge binnings by taking the union of their edges; ``coarsened`` maps back to each."""
        edges_by_column = zip(*(binning.edges for binning in binnings))
        return cls(
            binnings[0].sizes,
            [np.unique(np.concatenate(edges)) for edges in edges_by_column],
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest unsigned dtype that holds every bin index and category code."""
        return np.min_scalar_type(max(BINS, *self.sizes, *map(len, self.edges)))

    @property
    def widths(self) -> list[int]:
        """The number of bins or category codes in each column."""
        return [
            max(int(size), len(edges) + 1)
            for size, edges in zip(self.sizes, self.edges)
        ]

    @property
    def fits_a_byte(self) -> bool:
        """Whether all columns are numeric and one byte can index all their bins combined."""
        return self.sizes.max() == 1 and sum(self.widths) <= 256

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Convert feature rows to columns of bin indices and category codes."""
        columns = zip(features.T, self.sizes, self.edges, strict=True)
        binned = [
            edges.searchsorted(v) if size == 1 else v for v, size, edges in columns
        ]
        return np.array(binned).astype(self.dtype)

    def coarsened(self, block: Block, finer: Self) -> Block:
        """Remap a block to this binning from ``finer``, whose edges are a superset of these."""
        binned = []
        for bins, size, coarse_edges, fine_edges in zip(
            block.bins, self.sizes, self.edges, finer.edges
        ):
            bin_mapping = np.append(
                coarse_edges.searchsorted(fine_edges), len(coarse_edges)
            )
            binned.append(bin_mapping.take(bins) if size == 1 else bins)
        return block._replace(bins=np.array(binned).astype(self.dtype))

    def locate(
        self, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's source column, category code (0 if numeric) and last bin index.

        A row's bin for a feature is its column value minus the code, or the last bin if that is
        out of range. A one-hot feature thus has bin 0 for its own category and bin 1 for the rest.
        """
        offsets = np.cumsum(self.sizes) - self.sizes
        columns = offsets.searchsorted(feature_indices, "right") - 1
        last_bins = np.where(
            self.sizes == 1, [len(edges) for edges in self.edges], 1
        ).astype(self.dtype)
        return (
            columns,
            (feature_indices - offsets[columns]).astype(self.dtype),
            last_bins[columns],
        )


def pack_binned_rows(
    examples_df: DataFrame, n_rows: int, binning: Binning, cost_per_row: int = 1
) -> DataFrame:
    """Bin the ``n_rows`` rows of ``Examples.drawn`` into serialized blocks and repartition evenly.

    ``cost_per_row`` is the relative work per row in a pass; higher values mean fewer rows per task.
    """

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            labels, folds, draws = (
                batch[name].to_numpy() for name in (OUTCOME, "fold", "draw")
            )
            block = Block(
                binning.bins(features), labels, folds, draws.astype(np.uint32)
            )
            yield pa.record_batch({"piece": [pickle.dumps(block)]})

    n_cores = examples_df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    n_partitions = min(
        math.ceil(n_rows * cost_per_row / TARGET_ROWS_PER_TASK), n_cores * n_waves
    )
    return examples_df.mapInArrow(serialize_batches, "piece binary").repartition(
        n_partitions
    )


def unpack_blocks(serialized_blocks: Iterable[bytes]) -> Iterator[Block]:
    """Deserialize a partition's blocks and coalesce them to about ``BLOCK_ROWS`` rows each."""
    return coalesce_blocks(map(pickle.loads, serialized_blocks))


def coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate small blocks into non-empty blocks of about ``BLOCK_ROWS`` rows."""
    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += len(block.late)
        if n_rows >= BLOCK_ROWS:
            yield _concat_blocks(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _concat_blocks(buffer)


def to_block_rdd(packed_df: DataFrame) -> RDD[Block]:
    """Convert packed rows to an RDD of blocks, so repeated passes skip query planning."""
    return packed_df.rdd.mapPartitions(
        lambda rows: unpack_blocks(row.piece for row in rows)
    )


def _concat_blocks(blocks: Sequence[Block]) -> Block:
    return Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))


def _edges(sample: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values as bin edges.

    With more than ``BINS`` distinct values, keep only those that give roughly equal-frequency bins.
    """
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    edges, cumulative_counts = [], np.cumsum(counts)
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target = (len(edges) + 1) * len(sample) / BINS
        if abs(count - target) < abs(next_count - target):
            edges.append(midpoint)
    return np.array(edges)
