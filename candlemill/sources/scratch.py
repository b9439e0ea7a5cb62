"""Helpers for materializing intermediate results so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import CandlemillError
from candlemill.sources.files import Folder
from candlemill.sources.tables import parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materialize = Callable[[DataFrame], DataFrame]


@functools.cache
def _get_session_dir(spark: SparkSession, shared: str) -> str:
    path = f"{shared.rstrip('/')}/candlemill-{uuid.uuid4().hex}"
    Folder(spark, path).create_for_session()
    return path


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise CandlemillError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, valid until the application ends."""
    return (
        f"{_get_session_dir(spark, _get_shared_dir(spark))}/{label}-{uuid.uuid4().hex}"
    )


def _read_back_parquet(rows: DataFrame, path: str) -> DataFrame:
    parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates the lineage and gives the planner accurate sizes for choosing a join strategy.
    """
    return _read_back_parquet(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a `materialize` function whose tables are deleted on exit, for long-running jobs."""
    path = scratch_path(spark, "block")
    with Folder(spark, path).create_for_block():
        yield lambda rows: _read_back_parquet(rows, f"{path}/{uuid.uuid4().hex}")


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits; lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_tables() -> Iterator[Materialize]:
    """Yield a `materialize` function that eagerly caches DataFrames until the context exits.

    Array columns are faster to read from the cache than from Parquet.
    """
    with ExitStack() as stack:

        def cache_eagerly(rows: DataFrame) -> DataFrame:
            stack.enter_context(cached(rows)).count()
            return rows

        yield cache_eagerly
