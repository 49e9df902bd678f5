"""Utilities for storing intermediate results and controlling Spark parallelism.

Anything that must survive executor loss is written to the shared directory set by the session's
``spark.checkpoint.dir``.
"""

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Narrow rows expand to roughly 20x their compressed size in a task's hash tables and sort buffers.
NARROW_ROWS_PER_TASK = 1_000_000
_NARROW_BYTES_PER_TASK = "16m"

# Directories created by ``stage`` in this thread's innermost ``scratch_space``.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temp directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_single_jvm(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quayside-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/quayside/{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the application directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new unique path if it is not set."""
    return str(output_dir).rstrip("/") if output_dir else new_folder(spark, "output")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to the shared directory, so consumers do not recompute it."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise row-level data as Parquet, so later scans can prune columns."""
    path = new_folder(frame.sparkSession, "stage")
    frame.write.parquet(path, mode="errorifexists")
    _scratch_folders.get([]).append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_space() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Limit a multi-step job's disk usage by deleting staged tables it no longer needs.

    Yields ``stage_and_clean_up``, which stages a DataFrame and then deletes every table that this
    thread staged earlier in the block. DataFrames that read those tables must not be reused. Tables
    staged before the block are unaffected, and any that remain on exit pass to the enclosing block.
    """
    staged_dirs = []

    def stage_and_clean_up(frame: DataFrame) -> DataFrame:
        staged_df = stage(frame)
        spark = frame.sparkSession
        while len(staged_dirs) > 1:
            stale_path = spark._jvm.org.apache.hadoop.fs.Path(staged_dirs.pop(0))
            stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                stale_path, True
            )
        return staged_df

    token = _scratch_folders.set(staged_dirs)
    try:
        yield stage_and_clean_up
    finally:
        _scratch_folders.reset(token)
        _scratch_folders.get([]).extend(staged_dirs)


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale the partition count to the number of narrow rows, to bound task size.

    Unlike ``repartition``, this preserves map-side partial aggregation and skew join splitting.
    The original session config is restored on exit.
    """
    num_partitions = max(shuffle_tasks(spark), math.ceil(rows / NARROW_ROWS_PER_TASK))
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.files.maxPartitionBytes": _NARROW_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _NARROW_BYTES_PER_TASK,
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to use all cores, before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


@cache
def settle_worker() -> None:
    """Exclude loaded modules from the post-task GC, which otherwise takes longer than a data pass."""
    gc.freeze()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], workers: int = 8
) -> list[Any]:
    """Run independent actions in a thread pool and return their results in submission order."""
    shared_folder(spark)
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
