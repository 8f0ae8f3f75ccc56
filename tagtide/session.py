"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark's minimum file split is 4 MiB, but text parsing is expensive enough to justify a task per 128 KiB.
_SMALLEST_SPLIT_BYTES = 4 * 2**20
_WORTHWHILE_TASK_BYTES = 128 * 2**10

# A checkpoint inherits its plan's size estimate. Iterative joins multiply these estimates until planning takes
# longer than execution, so above this bit length we write a Parquet table, whose actual size is known.
_MAX_ESTIMATE_BITS = 1_000

# Use RocksDB so that state that is never evicted stays on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance and storage tuning only; results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "tagtide") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and resource sizing are left to ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured directory shared by all executors, setting the checkpoint directory if unset.

    Only a local session falls back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tagtide-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tagtide/{purpose}-{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and truncate its lineage. The result survives executor loss."""
    spark = df.sparkSession
    # A checkpoint keeps its input's expression IDs. Assign new ones so it can be joined back to that input.
    df = df.toDF(*df.columns)
    if estimated_bytes(df).bit_length() <= _MAX_ESTIMATE_BITS:
        shared_folder(spark)
        return df.checkpoint()
    table_path = new_scratch_path(spark, "table")
    df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the result of :func:`materialize`, followed by aggregate values computed in the same pass."""
    observation = Observation()
    names = [f"value_{index}" for index in range(len(aggregates))]
    materialized = materialize(
        df.observe(
            observation, *[agg.alias(name) for name, agg in zip(names, aggregates)]
        )
    )
    return materialized, *map(observation.get.get, names)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(df)
    n_tasks = min(parallelism, n_bytes // _WORTHWHILE_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < parallelism * _SMALLEST_SPLIT_BYTES
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the block and unpersist it on exit, unless it was already cached."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def cache_and_fan_out(
    df: DataFrame, *actions: Callable[[], T], first: Callable[[], Any] | None = None
) -> list[T]:
    """Cache ``df``, then concurrently run the actions that depend on it.

    ``first`` is an optional action that runs before the others to populate the cache. It defaults to ``df.count``.
    """
    with cached(df):
        (first or df.count)()
        return run_concurrently(df.sparkSession, *actions)
