"""Helpers for creating a Spark session and running independent writes on it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The application is single-user, and isolated class loaders slow down query compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive query execution enabled; ``settings`` override the defaults.

    Jobs also accept any other session, since their results do not depend on the session time zone
    or ANSI mode.
    """
    builder = SparkSession.builder.appName("cabstand").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_for_partitioned_tables(spark: SparkSession) -> None:
    """Override two defaults that are slow in local mode for tables with hundreds of partitions.

    By default, Spark lists each partition folder in a separate task, and coalesces a few megabytes
    into one task even when it writes hundreds of files. Neither setting affects results.
    Explicitly configured values and cluster sessions are left unchanged.
    """
    if not is_local(spark):
        return
    num_cores = spark.sparkContext.defaultParallelism
    local_defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    }
    for name, value in local_defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that their Spark jobs share the executors."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in parallel using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
