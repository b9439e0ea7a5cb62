"""Permanent, deduplicated archive of the delivery stream."""

import functools
import operator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.periods import hour_start
from candlemill.functions.text import canonical_ticker
from candlemill.schemas import INPUT_SCHEMAS
from candlemill.session import run_concurrently
from candlemill.sources.deliveries import fetch_day, fetch_week
from candlemill.sources.partitioned import PartitionedTable
from candlemill.sources.scratch import cached
from candlemill.streaming.job import StreamJob

FETCH_TIME_COLUMNS = ("fetched_at",)

_MAX_TIME_RANGES = 16


def read_matching_fetch_hours(
    deliveries: DataFrame, table: PartitionedTable
) -> DataFrame:
    """Read the hours spanned by ``deliveries`` from a table partitioned by fetch time.

    Each day's hour range is pushed down to the scan, which skips all other Parquet pages.
    """
    fetched_at = F.col("fetched_at")
    hour = hour_start(F.col("fetched_at"))
    bound_aggs = F.min(hour), F.max(hour) + F.lit(timedelta(hours=1))
    by_day = deliveries.groupBy(table.partition, fetch_day())
    daily_ranges = sorted(
        by_day.agg(*(bound.cast("string") for bound in bound_aggs)).collect()
    )
    if not daily_ranges:
        return table.read([])
    # Read a long backlog as one range, since many predicates would cost more than they save.
    full_range = [(daily_ranges[0][2], daily_ranges[-1][3])]
    ranges = (
        full_range
        if len(daily_ranges) > _MAX_TIME_RANGES
        else [row[2:] for row in daily_ranges]
    )
    timestamp_ranges = (
        [F.lit(text).cast("timestamp_ntz") for text in bounds] for bounds in ranges
    )
    predicates = (
        (fetched_at >= start) & (fetched_at < stop) for start, stop in timestamp_ranges
    )
    return table.read({row[0] for row in daily_ranges}).filter(
        functools.reduce(operator.or_, predicates)
    )


def filter_new_deliveries(deliveries: DataFrame, table: PartitionedTable) -> DataFrame:
    """Return the distinct deliveries not yet stored in a table partitioned by fetch time.

    A redelivered row keeps its fetch time, so however late it arrives, detecting it requires
    reading only that hour's IDs. This avoids holding every ID in streaming state.
    """
    existing_df = read_matching_fetch_hours(deliveries, table)
    return deliveries.distinct().join(existing_df, "delivery_id", "left_anti")


class DeliveryArchive(StreamJob):
    """Stores each delivery exactly once, in the archive or in quarantine with a rejection reason."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = INPUT_SCHEMAS["bar_deliveries"]
        self.archive = PartitionedTable(
            spark, f"{root}/archive", schema, fetch_day(), FETCH_TIME_COLUMNS
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{root}/quarantine",
            f"{schema}, reason string",
            fetch_week(),
            FETCH_TIME_COLUMNS,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        reasons = (
            F.when(F.col(c).isNull(), f"missing_{c}")
            for c in ("date", "ticker", "close")
        )
        return stream.withColumns(
            {"ticker": canonical_ticker("ticker"), "reason": F.coalesce(*reasons)}
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason").isNull()
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self.archive.append(
                    filter_new_deliveries(batch.filter(is_valid), self.archive)
                ),
                lambda: self.quarantine.append(
                    filter_new_deliveries(batch.filter(~is_valid), self.quarantine)
                ),
            )

    def result(self) -> DataFrame:
        combined_df = self.archive.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        status = F.coalesce("reason", F.lit("accepted")).alias("status")
        return combined_df.select(
            "delivery_id", status, "date", "ticker", "close", "fetched_at"
        )
