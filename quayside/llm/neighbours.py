"""Approximate nearest neighbour search by Euclidean distance, using sharded LSH forests.

Vectors are hash-partitioned by id into fixed-size shards, so duplicate vectors do not cause skew.
A task builds the forest for one shard at a time and streams the queries through it in batches. The
per-shard top-k results are then merged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from quayside.llm.prefix_forest import PrefixForest
from quayside.operators.lookup import join_lookup
from quayside.workspace import shuffle_tasks, stage

_RUN_KEY = ("dimensions", "shard", "is_query")


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for nearest neighbour search.

    ``miss_probability`` bounds the probability of missing any given true neighbour; 0 makes the
    search exhaustive. ``shard_values`` is the shard size, counted in vector components and hashes.
    """

    k: int = 10
    trees: int = 96
    miss_probability: float = 0.05
    shard_values: int = 2**22
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (the exact distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, ties go to the smaller id, and only vectors of equal dimension are compared. Rows
    with a null id are excluded, as are vectors that are null, empty, all zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector in sort order.
    """
    indexed = stage(_prepare_vectors(vectors))
    values_per_row = col("dimensions") + config.trees
    num_shards = ceil(count("*") * values_per_row / config.shard_values).alias("shards")
    shard_counts = stage(indexed.groupBy("dimensions").agg(num_shards))

    sharded_vectors = join_lookup(indexed, shard_counts, ["dimensions"]).withColumns(
        {"shard": pmod(xxhash64("vec_id"), "shards"), "is_query": lit(0)}
    )
    replicated_queries = join_lookup(
        _prepare_vectors(queries), shard_counts, ["dimensions"]
    ).withColumns(
        {"shard": explode(sequence(lit(0), col("shards") - 1)), "is_query": lit(1)}
    )
    candidates = (
        sharded_vectors.unionByName(replicated_queries)
        .repartitionById(
            shuffle_tasks(vectors.sparkSession), expr("int(dimensions + shard)")
        )
        .sortWithinPartitions(*_RUN_KEY, "vec_id")
        .mapInArrow(
            lambda batches: _search_shards(batches, config),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= config.k)


def measure_recall(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> float:
    """Return recall against an exhaustive search, or NaN if there are no true neighbours."""
    approximate = nearest_neighbours(vectors, queries, config)
    exact = nearest_neighbours(
        vectors, queries, replace(config, trees=1, miss_probability=0)
    )
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    hits, total = joined.select(count("rank"), count("*")).first()
    return hits / total if total else math.nan


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    return (
        vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(_iter_runs(batches), key=lambda run: run[0][:2]):
        index_chunks, forest = [], None
        for (_, _, is_query), ids, vectors in runs:
            if not is_query:
                index_chunks.append((ids, vectors))
                continue
            if index_chunks:
                shard_vec_ids, shard_vectors = map(np.concatenate, zip(*index_chunks))
                index_chunks = []
                forest = PrefixForest(
                    shard_vec_ids, shard_vectors, config.trees, config.seed
                )
            if forest:
                yield _query_forest(forest, ids, vectors, config)


def _iter_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Split sorted batches into runs of equal ``_RUN_KEY``; yield the key, ids and vectors."""
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in _RUN_KEY], axis=1)
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            run = batch.slice(start, end - start)
            vectors = run["embedding"].flatten().to_numpy().astype(np.float64)
            yield keys[start].tolist(), run["vec_id"].to_numpy(), vectors.reshape(
                len(run), -1
            )


def _query_forest(
    forest: PrefixForest,
    query_ids: np.ndarray,
    queries: np.ndarray,
    config: SearchConfig,
) -> pa.RecordBatch:
    query_args = zip(queries, forest.keys_of(queries), query_ids)
    vec_ids, scores = zip(
        *[
            forest.search(*args, config.k, config.miss_probability)
            for args in query_args
        ]
    )
    columns = (
        np.repeat(query_ids, list(map(len, vec_ids))),
        np.concatenate(vec_ids),
        np.concatenate(scores),
    )
    return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])
