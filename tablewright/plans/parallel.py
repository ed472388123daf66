"""Helpers that increase parallelism by repartitioning inputs and running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions. This runs pending shuffles, so use it on scans or materialized data."""
    return df.select().rdd.getNumPartitions()


def ensure_min_partitions(
    df: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition for expensive per-row work, only if below ``min_partitions`` (default: one per core)."""
    num_partitions = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or partition_count(df) >= num_partitions
        else df.repartition(num_partitions)
    )


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run the Spark jobs of ``action`` for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately so it gets its own copy of the caller's job group and local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
