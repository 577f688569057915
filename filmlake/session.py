"""SparkSession setup and helpers for configuration, partition sizing, caching and concurrent jobs."""

import math
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 500_000

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and batches reuse query plans, and a single refresh exceeds the default codegen cache of 100 classes.
    # With artifact isolation, each isolated session (such as a streaming query's) would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression adds several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "filmlake") -> SparkSession:
    """Get or create a session with the recommended config. Master, memory and parallelism come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_capped_partition_count(spark: SparkSession, target_partitions: float) -> int:
    """Return the larger of ``target_partitions`` and default parallelism, capped at the shuffle partition count.

    Use this when partitioning must stay fixed, so adaptive query execution cannot coalesce partitions.
    """
    return min(
        get_shuffle_partitions(spark),
        max(math.ceil(target_partitions), spark.sparkContext.defaultParallelism),
    )


def get_partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count giving at most about ``ROWS_PER_TASK`` rows each, even above the session setting.

    Use this for tasks that hold all their rows in memory, where rows take many times their shuffle size.
    """
    return max(
        math.ceil(row_count / ROWS_PER_TASK), get_capped_partition_count(spark, 1)
    )


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache the DataFrames until the block exits. Lineage is kept, so executor loss only causes recomputation."""
    # Without this setting, a cached DataFrame keeps every shuffle partition and is written as many small files.
    with settings(
        frames[0].sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        for df in frames:
            df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
