"""SparkSession setup and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Data can be heavily skewed to one operator or route, so splitting hot keys is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every poll uses the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The settings do not affect results."""
    builder = SparkSession.builder.appName("stopwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def submit_in_background(spark: SparkSession, action: Callable, *args) -> Future:
    """Run a Spark action asynchronously, inheriting the caller's job group and scheduler pool."""
    executor = ThreadPoolExecutor(max_workers=1, thread_name_prefix="stopwise")
    try:
        thread_target = inheritable_thread_target(spark)(action)
        return executor.submit(copy_context().run, thread_target, *args)
    finally:
        executor.shutdown(wait=False)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, waiting for all of them before returning or raising."""
    futures = [submit_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
