"""Alerts raised from the delivery stream. Alerts can be updated but are never retracted."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.analytics.watchlists import watchlist_members
from candlemill.functions.bars import intraday_return_pct
from candlemill.operators.fan_out import FanOutJoiner
from candlemill.schemas import BAR_KEY, PRICE
from candlemill.sources.deliveries import DELIVERY_ORDER, valid_deliveries
from candlemill.sources.partitioned import KeyedTable, create_bar_table, quarter_of_date
from candlemill.sources.scratch import materialize, short_lived_tables
from candlemill.streaming.job import StreamJob


class CorrectionAlerts(StreamJob):
    """Flags bars whose delivered closes differ by more than ``tolerance``, relative to the lowest.

    The state holds only min and max aggregates per bar, so duplicate rows do not affect it.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, tolerance: Decimal = Decimal("0.01")
    ):
        super().__init__(spark, root)
        self.tolerance = tolerance
        close_schema = ", ".join(
            f"{prefix}_close {PRICE}" for prefix in ("min", "max", "first", "latest")
        )
        self.alerts = create_bar_table(
            spark, f"{root}/alerts", f"ticker string, date date, {close_schema}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        ordered_close = F.struct(*DELIVERY_ORDER, "close")
        return (
            valid_deliveries(stream)
            .groupBy(*BAR_KEY)
            .agg(
                F.min("close").alias("min_close"),
                F.max("close").alias("max_close"),
                F.min(ordered_close)["close"].alias("first_close"),
                F.max(ordered_close)["close"].alias("latest_close"),
            )
            .filter(
                F.col("max_close") - F.col("min_close")
                > F.abs("min_close") * self.tolerance
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch)

    def result(self) -> DataFrame:
        return self.alerts.read()


class WatchlistAlerts(StreamJob):
    """Raises one alert per watchlist, ticker and date for large intraday moves.

    The state holds only bars that reach the threshold, each with its earliest qualifying delivery.
    The fan-out to watchlists happens after this aggregation.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, watchlists: DataFrame, move_pct: int = 5
    ):
        super().__init__(spark, root)
        self.watchers = FanOutJoiner(
            materialize(watchlist_members(watchlists)), "ticker"
        )
        self.move_pct = move_pct
        self.alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            "watchlist_id bigint, ticker string, date date, delivery_id bigint, "
            "fetched_at timestamp_ntz, intraday_return_pct decimal(24,4)",
            key=("watchlist_id", *BAR_KEY),
            partition=quarter_of_date(),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            valid_deliveries(stream)
            .withColumn("intraday_return_pct", intraday_return_pct())
            .filter(F.abs("intraday_return_pct") >= self.move_pct)
            .groupBy(*BAR_KEY)
            .agg(
                F.min(F.struct(*DELIVERY_ORDER, "intraday_return_pct")).alias(
                    "earliest"
                )
            )
            .select(*BAR_KEY, "earliest.*")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully consumed, which a join does not guarantee.
        with short_lived_tables(self.spark) as materialize_temp:
            self.alerts.upsert(self.watchers.join(materialize_temp(batch)))

    def result(self) -> DataFrame:
        return self.alerts.read()
