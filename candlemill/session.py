"""Spark session setup and execution helpers. The library itself accepts any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Bars compress so well that window functions take seconds on a 1 MB partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording a call site for every column makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together these let later batches and streams reuse the code generated for earlier ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Without ``local_cores``, the master and shuffle partition count come from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("candlemill").config(map=_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster: max(cores, shuffle partitions)."""
    initial_num = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_num or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
