"""Test physical plans and the code paths specific to large or skewed data."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when
from quayside.functions.measures import pearson, stddev
from quayside.operators import classification, lookup, merging, ordering, updates
from quayside.operators.cleaning import clean
from quayside.operators.correlation import correlation_matrix
from quayside.operators.quantiles import medians, quantiles
from quayside.plans import correlation, features, quality
from quayside.plans.updates import merge_shipment_updates, refresh_route_totals
from quayside.sources.snapshots import SnapshotStore
from quayside.sources.tables import load_table
from tests.comparing import assert_same_rows, quantile


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_errors_by_segment_uses_skew_join_for_hot_key(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    segments_df = spark.range(20_000).selectExpr(
        "if(id < 100, id, 0) AS id", "id AS route"
    )
    scores_df = spark.range(101).selectExpr(
        "id", "'forest' AS model_name", "0.9D AS probability", "1 AS reached_on_time"
    )
    errors_df = classification.errors_by_segment(scores_df, segments_df)
    scores_per_route = {row.route: row.n for row in errors_df.collect()}
    assert scores_per_route == dict.fromkeys([*range(20_000), None], 1)
    assert "skew=true" in plan_of(errors_df)


def test_large_lookup_skips_broadcast_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, settings, plan_of
):
    settings({"spark.sql.adaptive.enabled": False})
    join_key = when(col("id") % 2 == 1, col("id")).alias("key")
    skewed_df = spark.range(0, 40_000, numPartitions=16).select(join_key)
    lookup_df = skewed_df.distinct().withColumn("found", lit(1))
    assert "BroadcastHashJoin" in plan_of(
        lookup.join_lookup(skewed_df, lookup_df, ["key"])
    )

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    joined_df = lookup.join_lookup(skewed_df, lookup_df, ["key"])
    assert "Broadcast" not in plan_of(joined_df)
    partitions = (
        joined_df.groupBy(spark_partition_id()).agg(F.sum("found").alias("n")).collect()
    )
    assert sum(partition.n for partition in partitions) == 40_000
    assert max(partition.n for partition in partitions) < 12_000


def test_arrow_batch_deduplication_reduces_duplicates_without_shuffle(spark, plan_of):
    updates_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "id * (id % 2) AS update_id"
    )
    deduplicated_df = updates.deduplicate_within_arrow_batches(updates_df)
    assert "Exchange" not in plan_of(deduplicated_df)
    assert deduplicated_df.distinct().count() == updates_df.distinct().count()
    assert deduplicated_df.filter("update_id = 0").count() < 10


def test_running_totals_are_exact_and_balanced_for_narrow_key_range(spark, settings):
    settings({"spark.sql.adaptive.enabled": False})
    rows = [(None, 0.5 + index * 1e-12, index % 3) for index in range(8000)]
    df = spark.createDataFrame(rows, "model string, key double, amount long")
    boundaries = ordering.compute_range_boundaries(df, "key")
    totals_df = ordering.with_running_totals(
        df, ["model"], "key", boundaries, {"sum": "amount"}
    )
    expected = list(accumulate(amount for *_, amount in rows))
    actual = totals_df.orderBy("key").collect()
    assert [(row.sum, row.sum_total) for row in actual] == [
        (n, expected[-1]) for n in expected
    ]
    assert max(count_rows_per_partition(totals_df.filter("sum >= 0"))) < len(rows) / 3


@pytest.mark.parametrize(
    ("kind", "draw"),
    [
        ("int", lambda rng: rng.randrange(-(2**31), 2**31)),
        ("long", lambda rng: 2**62 + rng.randrange(100)),
        ("double", lambda rng: rng.gauss(0, 0.1)),
    ],
)
def test_quantiles_are_exact_beyond_histogram_limits(spark, kind, draw):
    rng = random.Random(2)
    values = [draw(rng) for _ in range(500)]
    df = spark.createDataFrame(zip([*values, None]), f"x {kind}")
    probabilities = (0, 0.25, 0.5, 0.75, 1)
    actual = quantiles(df, ["x"], probabilities)["x"]
    assert (actual.present, actual.missing) == (500, 1)
    assert actual.values == tuple(quantile(values, p) for p in probabilities)
    assert medians(df, ["x"]) == {"x": sum(sorted(values)[249:251]) / 2}


def test_statistics_are_numerically_stable_for_large_values(spark):
    df = spark.range(0, 30_001, numPartitions=7).selectExpr(
        "int(2000000000 + id % 2) AS x", "int(id % 2) AS y", "1999999999 AS constant"
    )
    stats = df.select(
        pearson("x", "y"), pearson("constant", "y"), stddev("constant")
    ).first()
    assert stats[0] == pytest.approx(1, abs=1e-6) and stats[1:] == (None, 0.0)
    matrix_df = correlation_matrix(df, df.columns, "frequency").filter("feature1 = 'x'")
    expected = [("x", 1.0), ("y", 1.0), ("constant", None)]
    assert_same_rows(matrix_df.select("feature2", "correlation").collect(), expected)


@pytest.mark.parametrize("complete_rows", [False, True])
def test_extreme_values_in_excluded_rows_do_not_affect_correlation(
    spark, complete_rows
):
    rows = [(1, 1, 7), (2, 3, 7), (3, 2, 7), *[(2**31 - 1, None, -(2**31))] * 5]
    df = spark.createDataFrame(rows, "x int, y int, constant int")
    matrix_df = correlation_matrix(df, df.columns, "frequency", complete_rows)
    actual_df = matrix_df.filter("feature1 = 'y'").select("feature2", "correlation")
    assert_same_rows(actual_df.collect(), [("x", 0.5), ("y", 1.0), ("constant", None)])


def test_cleaning_plan_has_no_shuffle_join_or_python_udf(spark, small_dir, plan_of):
    plan = plan_of(clean(load_table(spark, small_dir, "shipments")).rows)
    assert not re.search("Exchange|Join|Python", plan)


def test_merge_joins_target_once_without_shuffle(spark, small_dir, out, plan_of):
    table = merging.MergedShipments(SnapshotStore(spark, out))
    table.create(load_table(spark, small_dir, "shipments"))
    plan = plan_of(
        merging.read_buckets_with_match_flag(
            table.buckets(), [0, 1], spark.range(merging.IDS_PER_PASS)
        )
    )
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 1)
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]
    ids_df = spark.range(merging.IDS_PER_PASS)
    assert (
        ids_df.select(lookup.estimate_size_in_bytes(ids_df)).first()[0]
        <= lookup.BROADCAST_BYTES
    )
