"""Test that a corpus is repartitioned only when its input splits would leave cores idle."""

from pyspark.sql.functions import spark_partition_id

from quayside.llm.documents import repartition_if_few_splits


def test_repartitions_single_row_group_regardless_of_split_count(spark, out, settings):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    spark.range(20_000, numPartitions=1).write.parquet(f"{out}/table")
    result_df = repartition_if_few_splits(spark.read.parquet(f"{out}/table"))
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == spark.sparkContext.defaultParallelism
        and sum(partition_sizes) == 20_000
    )


def test_skips_repartition_for_table_with_many_files(spark, out):
    spark.range(20_000).write.parquet(f"{out}/table")
    df = spark.read.parquet(f"{out}/table")
    assert repartition_if_few_splits(df) is df
