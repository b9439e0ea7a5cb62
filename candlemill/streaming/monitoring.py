"""Streaming jobs that monitor the delivery feed: hourly quality metrics and per-ticker sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.bars import is_complete
from candlemill.functions.periods import hour_start
from candlemill.functions.text import canonical_ticker
from candlemill.functions.windows import earlier, expanding_window
from candlemill.sources.deliveries import fetch_week, valid_deliveries
from candlemill.sources.partitioned import KeyedTable, PartitionedTable
from candlemill.sources.scratch import cached
from candlemill.streaming.archive import (
    FETCH_TIME_COLUMNS,
    read_matching_fetch_hours,
    filter_new_deliveries,
)
from candlemill.streaming.job import StreamJob

# Longer than the weekend gap between Friday's and Monday's fetches.
SESSION_GAP = timedelta(hours=80)

_SEEN_DELIVERIES_SCHEMA = "delivery_id bigint, fetched_at timestamp_ntz"


class FeedQuality(StreamJob):
    """Counts rows, invalid rows, null volumes and distinct tickers per fetch hour.

    Distinct counts are not additive across batches, so the job keeps a narrow delivery log and
    uses it to recompute the hours affected by each batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        seen_schema = (
            f"{_SEEN_DELIVERIES_SCHEMA}, ticker string, date date, lacks_volume boolean"
        )
        hourly_schema = (
            "hour_start timestamp_ntz, deliveries bigint, invalid_rows bigint, "
            "null_volumes bigint, ticker_count bigint, newest_date date"
        )
        self.seen = PartitionedTable(
            spark, f"{root}/seen", seen_schema, fetch_week(), FETCH_TIME_COLUMNS
        )
        self.hours = KeyedTable(spark, f"{root}/hours", hourly_schema, ["hour_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "delivery_id",
            "fetched_at",
            F.when(is_complete(), canonical_ticker("ticker")).alias("ticker"),
            F.when(is_complete(), F.col("date")).alias("date"),
            (is_complete() & F.col("volume").isNull()).alias("lacks_volume"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.seen.append(filter_new_deliveries(batch, self.seen))
            self.hours.upsert(self._recount(batch))

    def _recount(self, batch: DataFrame) -> DataFrame:
        hour = hour_start(F.col("fetched_at")).alias("hour_start")
        # Safe to broadcast: one row per hour, regardless of the number of deliveries.
        affected_hours = F.broadcast(batch.select(hour).distinct())
        return (
            read_matching_fetch_hours(batch, self.seen)
            .select("*", hour)
            .join(affected_hours, "hour_start", "left_semi")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if(F.col("ticker").isNull()).alias("invalid_rows"),
                F.count_if("lacks_volume").alias("null_volumes"),
                F.count_distinct("ticker").alias("ticker_count"),
                F.max("date").alias("newest_date"),
            )
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each ticker's time intervals that overlap or are at most ``gap`` apart."""
    ticker_window = Window.partitionBy("ticker").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(earlier(ticker_window))
    return (
        intervals.withColumn(
            "opens", F.col("session_start") > prev_max_end + F.lit(gap)
        )
        .withColumn(
            "session", F.count_if("opens").over(expanding_window(ticker_window))
        )
        .groupBy("ticker", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("deliveries").alias("deliveries"),
            F.max("newest_date").alias("newest_date"),
        )
        .drop("session")
    )


class FeedSessions(StreamJob):
    """Sessionizes each ticker's deliveries, splitting on inactivity longer than ``gap``.

    A late-arriving delivery that bridges the gap between two sessions merges them.
    """

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, root)
        self.gap = gap
        sessions_schema = (
            "ticker string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "deliveries bigint, newest_date date"
        )
        self.seen = PartitionedTable(
            spark,
            f"{root}/seen",
            _SEEN_DELIVERIES_SCHEMA,
            fetch_week(),
            FETCH_TIME_COLUMNS,
        )
        self.sessions = KeyedTable(
            spark, f"{root}/sessions", sessions_schema, ["ticker"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_deliveries(stream).select(
            "delivery_id", "fetched_at", "ticker", "date"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(filter_new_deliveries(batch, self.seen)) as new_deliveries:
            # Merging a replayed batch would double-count, so the table records the last batch id.
            if self.sessions.version().batch_id != batch_id:
                self.sessions.upsert(self._merged(new_deliveries), batch_id)
            self.seen.append(new_deliveries)

    def _merged(self, new_deliveries: DataFrame) -> DataFrame:
        # Rows in the same gap-sized tumbling window always share a session. Pre-aggregating them
        # reduces even a ticker that is polled all day to a few intervals before the shuffle.
        window = F.window("fetched_at", f"{self.gap.total_seconds():f} seconds")
        intervals = new_deliveries.groupBy("ticker", window).agg(
            F.min("fetched_at").alias("session_start"),
            F.max("fetched_at").alias("session_end"),
            F.count("*").alias("deliveries"),
            F.max("date").alias("newest_date"),
        )
        existing_sessions = self.sessions.read().join(intervals, "ticker", "left_semi")
        return merge_sessions(
            existing_sessions.unionByName(intervals.drop("window")), self.gap
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
