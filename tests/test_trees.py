"""Tests for histogram-based decision trees: parity with MLlib and training cost."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quayside.ml import trees
from quayside.ml.binning import BINS, Binning, to_block_rdd, pack_binned_rows
from quayside.ml.encoders import NumericEncoder
from quayside.ml.examples import Examples
from quayside.schema import SHIPMENT_SCHEMA, WAREHOUSE
from tests.datasets import random_shipments


def make_examples(spark, rows):
    return Examples.of(spark.createDataFrame(rows, SHIPMENT_SCHEMA))


def bin_examples(examples, encoder):
    encoded_df = examples.drawn(
        encoder.compact(examples.rows).withColumn("fold", lit(1)), 42
    )
    binning = Binning.fit(encoded_df, list(encoder.slots.values()))
    return binning, to_block_rdd(pack_binned_rows(encoded_df, examples.usable, binning))


def predict_sorted_probabilities(model, examples):
    return sorted(row.probability for row in model.score(examples.rows).collect())


def test_find_leaves_matches_naive_traversal_and_caches_splits():
    rng, num_rows = np.random.default_rng(1), 3001
    binning = Binning(
        np.array([1, 5, 1]), [np.arange(31.0), np.empty(0), np.arange(31.0)]
    )
    bins = rng.integers([[BINS], [5], [BINS]], size=(3, num_rows)).astype(np.uint8)
    slot_bins = np.array([bins[0], *(bins[1] != code for code in range(5)), bins[2]])
    labels = rng.integers(2, size=num_rows)
    node_ids = np.zeros(num_rows, int)
    tree = trees.empty_tree()
    evaluator = trees.make_split_evaluator(bins)
    subset = np.arange(0, num_rows, 3)
    for depth in range(11):
        counts = np.zeros((2, len(tree), len(slot_bins), BINS))
        np.add.at(
            counts, (labels, node_ids, np.arange(len(slot_bins))[:, None], slot_bins), 1
        )
        leaves = np.flatnonzero(tree["depth"] == depth)
        slots = np.tile(np.arange(len(slot_bins)), (len(leaves), 1))
        tree = trees.split(
            tree, leaves, slots, counts.sum(axis=0)[leaves], counts[1][leaves]
        )
        for row, node in enumerate(tree[node_ids]):
            if node["left"]:
                node_ids[row] = node["left"] + (
                    slot_bins[node["slot"], row] > node["cut"]
                )
        assert np.array_equal(trees.find_leaves(tree, binning, bins), node_ids)
        assert np.array_equal(
            trees.find_leaves(tree, binning, bins, subset, evaluator), node_ids[subset]
        )

    assert tree["depth"][-1] == 11
    splits = tree[tree["left"] > 0]
    assert evaluator.cache_info().misses <= len(set(zip(splits["slot"], splits["cut"])))


def test_compact_features_match_vectors_without_udf(spark, capsys):
    df = spark.createDataFrame(random_shipments(200, faults=0.1), SHIPMENT_SCHEMA)
    arrays_df = NumericEncoder().compact(df)
    vectors_df = NumericEncoder().vectorise(df)
    np.testing.assert_array_equal(
        [row.features for row in arrays_df.collect()],
        [row.features.toArray() for row in vectors_df.collect()],
    )
    arrays_df.explain()
    assert "UDF" not in capsys.readouterr().out
