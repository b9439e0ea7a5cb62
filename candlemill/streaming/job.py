"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.session import default_settings
from candlemill.sources.tables import empty_table
from candlemill.streaming.feeds import follow

# State grows with the market data, so use RocksDB instead of Spark's default on-heap state store.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job whose output tables and checkpoint are stored under one root.

    Spark replays the unfinished batch after a crash, so `write_batch` must be idempotent: the
    result must be the same whether an earlier attempt wrote none, some or all of the batch.
    """

    input_table = "bar_deliveries"
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def follow(self, folder: str) -> DataFrame:
        """Stream Parquet files from ``folder`` using the schema of the job's ``input_table``."""
        return follow(self.spark, folder, self.input_table)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the transformed stream into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output as of the latest batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` sets the trigger interval. Without it, process all available data and stop.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The union rebinds the batch to the job's session, because a stateful stream's
            # session has adaptive query execution disabled.
            self.write_batch(
                empty_table(self.spark, batch.schema).union(batch), batch_id
            )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        with default_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()
