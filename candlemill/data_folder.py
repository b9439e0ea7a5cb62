"""Access to a data folder's input tables for the named queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.text import canonical_ticker
from candlemill.models.staging import daily_bars, latest_date, stage_prices
from candlemill.operators.groups import find_oversized_groups
from candlemill.operators.rows import last_per_key
from candlemill.plans.warehouse import Warehouse
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import read_table


@dataclass
class DataFolder:
    """A folder with one ``NAME.parquet`` per input table. It may also be a warehouse."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read one of the tables defined in `INPUT_SCHEMAS`."""
        return read_table(self.spark, self.path, name)

    @cached_property
    def prices(self) -> DataFrame:
        """The loaded price table in this folder, falling back to ``raw_prices``."""
        price_table = Warehouse(self.spark, self.path).price_table
        return (
            price_table.prices_with_id()
            if price_table.exists()
            else self.table("raw_prices")
        )

    @cached_property
    def keyed_prices(self) -> DataFrame:
        """Prices deduplicated by date and ticker, keeping the row with the highest ``id``.

        Keys are counted first so that only rows with duplicate keys need to be compared.
        """
        key = F.struct(*BAR_KEY)
        duplicate_keys = materialize(
            find_oversized_groups(self.prices, BAR_KEY, 1).select(key.alias("key"))
        )
        unique_rows, duplicate_rows = (
            self.prices.join(duplicate_keys, key == F.col("key"), how)
            for how in ("anti", "semi")
        )
        return last_per_key(duplicate_rows, BAR_KEY, ["id"]).unionByName(unique_rows)

    @cached_property
    def staged(self) -> DataFrame:
        """Prices cleaned by `stage_prices`."""
        return stage_prices(self.prices)

    @cached_property
    def bars(self) -> DataFrame:
        """Prices deduplicated to one bar per ticker and date, ready for per-ticker processing."""
        return daily_bars(self.prices)

    @cached_property
    def watched_bars(self) -> DataFrame:
        """Daily bars for tickers on any watchlist; other tickers are dropped before the shuffle."""
        watched = self.table("watchlists").select(
            canonical_ticker("ticker").alias("watched")
        )
        is_watched = canonical_ticker("ticker") == F.col("watched")
        # Materialize the distinct tickers so Spark knows their size and broadcasts them if small.
        tickers = materialize(watched.distinct())
        return daily_bars(self.prices.join(tickers, is_watched, "left_semi"))

    @cached_property
    def single_bars(self) -> DataFrame:
        """Daily bars for queries that do not need per-ticker time series."""
        return daily_bars(self.prices, as_series=False)

    @cached_property
    def as_of(self) -> Column:
        """The latest date with a closing price."""
        return latest_date(self.prices)
