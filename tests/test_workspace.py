"""Tests that cleanup deletes only staged tables that are no longer needed."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from quayside.workspace import scratch_space, stage


def get_storage_dir(df):
    return Path.from_uri(df.inputFiles()[0]).parent


def test_scratch_space_retains_only_latest_checkpoint(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/input")
    existing_df = stage(spark.read.parquet(f"{tmp_path}/input"))
    with scratch_space() as checkpoint:
        temp_df = stage(spark.read.parquet(f"{tmp_path}/input"))
        first_df = checkpoint(existing_df.union(temp_df))
        second_df = checkpoint(first_df.where("id > 2"))

    assert (
        not get_storage_dir(temp_df).exists() and not get_storage_dir(first_df).exists()
    )
    assert sorted(row.id for row in second_df.collect()) == [3, 3, 4, 4]
    assert existing_df.count() == spark.read.parquet(f"{tmp_path}/input").count() == 5


def test_nested_scratch_space_preserves_outer_tables_and_transfers_result_ownership(
    spark,
):
    with scratch_space() as outer_checkpoint:
        outer_df = stage(spark.range(3))
        with scratch_space() as inner_checkpoint:
            inner_df = inner_checkpoint(outer_df)
        result_df = outer_checkpoint(outer_df.union(inner_df))

    assert result_df.count() == 6
    assert (
        not get_storage_dir(outer_df).exists()
        and not get_storage_dir(inner_df).exists()
    )


def test_failed_checkpoint_preserves_previous_result(spark):
    with scratch_space() as checkpoint:
        previous_df = checkpoint(spark.range(3))
        with pytest.raises(PySparkException):
            checkpoint(previous_df.select("id", "id"))
    assert previous_df.count() == 3
