"""Data marts updated incrementally from the delivery stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.windows import ticker_window
from candlemill.models.performance import (
    ANCHOR_SCHEMA,
    growth_sort_order,
    indexed_performance,
)
from candlemill.models.rolling import MovingAverages
from candlemill.operators.ranking import RANK, with_rank
from candlemill.operators.rows import last_per_key
from candlemill.plans.incremental import FirstDates, merge_changes_with_history
from candlemill.schemas import BAR_KEY, PRICE
from candlemill.sources.deliveries import (
    DELIVERY_ORDER,
    first_and_last_bar_aggs,
    valid_deliveries,
)
from candlemill.sources.partitioned import KeyedTable, create_bar_table
from candlemill.sources.scratch import short_lived_tables
from candlemill.streaming.job import StreamJob


class LiveLeaderboard(StreamJob):
    """Tracks each ticker's first and latest close, with one state row per ticker.

    Ranks are computed on read, since a single new close can change all of them.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            f"{ANCHOR_SCHEMA}, last_date date, last_close {PRICE}, "
            "indexed_performance decimal(24,4)"
        )
        self.standings = KeyedTable(spark, f"{root}/standings", schema, ["ticker"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            valid_deliveries(stream)
            .groupBy("ticker")
            .agg(*first_and_last_bar_aggs())
            .select(
                "ticker",
                F.col("first.date").alias("anchor_date"),
                F.col("first.close").alias("anchor_close"),
                F.col("last.date").alias("last_date"),
                F.col("last.close").alias("last_close"),
            )
            .select("*", indexed_performance("last_close"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.standings.upsert(batch)

    def result(self) -> DataFrame:
        standings = self.standings.read()
        ranked_df = with_rank(standings, [], growth_sort_order("last_close"))
        return ranked_df.select(
            *standings.columns, F.col(RANK).alias("performance_rank")
        )


class LiveMovingAverages(StreamJob):
    """Maintains the moving-average mart, recomputing averages that follow a late or corrected bar.

    The mart also serves as the job's state: each row records the delivery its close came from.
    """

    def __init__(
        self, spark: SparkSession, root: str, mart: MovingAverages = MovingAverages()
    ):
        super().__init__(spark, root)
        self.mart = mart
        schema = f"{mart.schema}, fetched_at timestamp_ntz, delivery_id bigint"
        self.table = create_bar_table(spark, f"{root}/moving_averages", schema)
        self.first_dates = FirstDates(spark, f"{root}/first_dates")

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_deliveries(stream).select(*BAR_KEY, *DELIVERY_ORDER, "close")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables(self.spark) as materialize_temp:
            latest_df = materialize_temp(last_per_key(batch, BAR_KEY, DELIVERY_ORDER))
            first_dates = self.first_dates.read()
            lookback = self.mart.reach
            history = merge_changes_with_history(
                self.table,
                first_dates,
                latest_df,
                lookback,
                DELIVERY_ORDER,
                materialize_temp,
            )
            self.first_dates.note(latest_df)
            self.table.upsert(
                self.mart.add_measures(history, ticker_window()).filter("is_affected")
            )

    def result(self) -> DataFrame:
        return self.mart.finish(self.table.read())
