"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.neighbours import SearchConfig, measure_recall, nearest_neighbours
from quayside.llm.prefix_forest import PrefixForest
from quayside.operators.columns import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

VECTOR_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.normal(size=(3000, 48)),
    "clustered": lambda rng: np.repeat(rng.normal(size=(60, 48)), 50, 0)
    + rng.random((3000, 48)),
    "off centre": lambda rng: 100 + rng.normal(size=(3000, 8)),
    "uneven lengths": lambda rng: rng.normal(size=(3000, 16))
    * rng.lognormal(size=(3000, 1)),
    "a third alike": lambda rng: rng.normal(size=(3000, 16))[
        np.maximum(np.arange(3000), 1000)
    ],
}


def exact_neighbours(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [
        vec_id for vec_id in np.argsort(distances, kind="stable") if vec_id != query_id
    ][:k]


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_prefix_forest_recall_is_at_least_90_percent(shape):
    vectors = VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(1))
    forest = PrefixForest(np.arange(3000), vectors, 96, seed=0)
    query_ids = range(0, 3000, 50)
    hits = 0
    for query_id, keys in zip(query_ids, forest.keys_of(vectors[query_ids])):
        neighbour_ids, distances = forest.search(
            vectors[query_id], keys, query_id, 10, 0.05
        )
        assert distances == pytest.approx(
            np.linalg.norm(vectors[neighbour_ids] - vectors[query_id], axis=1)
        )
        hits += len(set(neighbour_ids) & set(exact_neighbours(vectors, query_id)))
    assert hits >= 0.9 * 10 * len(query_ids)


def test_ignores_invalid_vectors_and_breaks_ties_by_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (4, [1, 1]),
        (3, [1, -1]),
        (3, [1, -1]),
        (2, [1, 0]),
        (2, [7, 7]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert_same_rows(
        result_df.collect(), [(1, 1, 2, 0.0), (1, 2, 3, 1.0), (1, 3, 4, 1.0)]
    )
    assert (
        nearest_neighbours(create_embeddings_df(spark, []), embeddings_df).collect()
        == []
    )


def test_merges_shard_results_and_measures_recall(spark):
    vectors = VECTOR_DISTRIBUTIONS["a third alike"](np.random.default_rng(2)).astype(
        np.float32
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    exact_config = SearchConfig(miss_probability=0, shard_values=30_000)
    actual = (
        nearest_neighbours(embeddings_df, queries_df, exact_config)
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = [
        exact_neighbours(vectors.astype(float), query_id)
        for query_id in range(0, 3000, 50)
    ]
    assert [row.vec_id for row in actual] == sum(expected, [])
    assert (
        measure_recall(embeddings_df, queries_df, SearchConfig(shard_values=30_000))
        >= 0.9
    )


def test_job_finds_neighbours_for_every_hundredth_id(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    actual = jobs.embedding_neighbours(spark, sample_dir).collect()
    expected = {
        (q, n) for q in range(0, len(rows), 100) for n in exact_neighbours(vectors, q)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
