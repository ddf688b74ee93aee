"""Helpers for creating Spark sessions and running independent steps concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to `spark-submit` unless set by `master` or `settings`."""
    builder = SparkSession.builder.appName("roadtoll").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def isolated_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext whose `settings` do not affect concurrently planned jobs."""
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        # A builder can leave a cluster-level config in a running session, where it has no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot choose it.

    This is the session's shuffle partition count, capped at the number of cores in local mode.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else partitions
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to a few items, one thread each, so that one Spark job's stragglers overlap with the other jobs."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with `map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
