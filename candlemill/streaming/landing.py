"""Streaming loads from a folder of CSV files or from a stream of archived landing files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import EmptyInputError
from candlemill.plans.load import lines_to_load, load
from candlemill.plans.warehouse import Warehouse
from candlemill.session import run_concurrently
from candlemill.sources.csv_bars import rejected_lines
from candlemill.sources.landing import archive_lines
from candlemill.sources.scratch import cached
from candlemill.streaming.job import StreamJob

log = logging.getLogger(__name__)

BYTES_PER_COMMIT = 64 * 2**30


class FolderIngest(StreamJob):
    """Polls a folder and loads new or changed CSV files into the warehouse at ``root``.

    Spark's file source processes each path only once, but the ingest overwrites files in place.
    The stream therefore acts only as a timer, and each trigger runs the batch `load`. Streaming and
    batch loads share the warehouse's record of file versions, so they can be run alternately.
    A backlog is committed in size-limited chunks.
    """

    def __init__(
        self, spark: SparkSession, root: str, bytes_per_commit: int = BYTES_PER_COMMIT
    ):
        super().__init__(spark, root)
        self.warehouse = Warehouse(spark, root)
        self.bytes_per_commit = bytes_per_commit

    def follow(self, folder: str) -> DataFrame:
        """Return a stream that emits one row with the folder path per poll."""
        ticks = self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        return ticks.select(F.lit(folder).alias("folder"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        try:
            load(
                batch.first().folder,
                self.warehouse,
                bytes_per_commit=self.bytes_per_commit,
            )
        except EmptyInputError as error:
            log.info("waiting for files: %s", error)

    def result(self) -> DataFrame:
        return self.warehouse.price_table.prices()


class LandingUpsert(StreamJob):
    """Upserts a stream of ``landing_files`` rows into the warehouse at ``root``.

    Each stored bar records its source file, so a late-arriving file cannot overwrite newer data.
    """

    input_table = "landing_files"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.warehouse = Warehouse(spark, root)

    def transform(self, stream: DataFrame) -> DataFrame:
        return lines_to_load(archive_lines(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self.warehouse.price_table.upsert_lines(batch),
                lambda: self.warehouse.quarantine.upsert(rejected_lines(batch)),
            )

    def result(self) -> DataFrame:
        return self.warehouse.price_table.prices()
