"""Streaming sources that watch a folder for new files or replay a stored log."""

import math

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import INPUT_SCHEMAS
from candlemill.settings import BATCH_BYTES
from candlemill.sources.scratch import scratch_path
from candlemill.sources.tables import parquet_writer, read_table, table_path

_FILES_PER_BATCH = 4


def follow(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using an input table's schema.

    Each micro-batch is limited to ``files_per_batch`` files if given, or to `BATCH_BYTES`
    otherwise. Remaining files are deferred to later batches.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark)).parquet(
            folder
        )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored log in roughly ``batches`` micro-batches to rebuild a job's output.

    Batches consist of whole files. A log with enough files is read in place; a compacted log is
    first split into smaller files, preserving its stored order.
    """
    folder = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    file_count = len(df.inputFiles())
    if file_count < max(batches, 2):
        folder = scratch_path(spark, table_name)
        rows_per_file = math.ceil(df.count() / (batches * _FILES_PER_BATCH))
        parquet_writer(df).option("maxRecordsPerFile", rows_per_file).parquet(folder)
        file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return follow(spark, folder, table_name, math.ceil(file_count / batches))
