"""Helpers for concurrent job submission and scan parallelism."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda target: target(), targets))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key before expensive per-row work, if it has fewer partitions than cores.

    Large inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )
