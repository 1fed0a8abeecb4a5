"""Utilities for creating a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UI off by default. Use ``spark-submit`` for other config."""
    conf = SparkConf().setAppName("kerbside").setIfMissing("spark.ui.enabled", "false")
    # Recording the Python call site of every column makes wide plans slow to build.
    conf.setIfMissing("spark.python.sql.dataFrameDebugging.enabled", "false")
    if master:
        conf.setMaster(master)
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool, so chains of short jobs share the cluster.

    The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> None:
    """Run independent functions concurrently and wait for all of them to complete."""
    map_concurrently(spark, lambda func: func(), funcs)
