"""Standalone queries that build each model directly from the prices in a data folder.

Tables are written to scratch space and read back. Use `candlemill.plans.build` to write all of
them to a location of your choice.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.data_folder import DataFolder
from candlemill.models import performance, rolling, staging, standings
from candlemill.models.fact import fact_table
from candlemill.plans.warehouse import Warehouse
from candlemill.sources.files import Folder
from candlemill.sources.scratch import scratch_path
from candlemill.sources.tables import replace_table


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_table(DataFolder(spark, data_dir).staged)


def staging_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of prices with a non-null close and canonical tickers."""
    return staging.publish_staging(DataFolder(spark, data_dir).prices)


def fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of bars with range, mid price and intraday return."""
    return replace_table(_fact(spark, data_dir), scratch_path(spark, "fact"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of 7, 30 and 90-row moving averages of the close."""
    mart = rolling.MovingAverages().build(_fact(spark, data_dir))
    return replace_table(mart, scratch_path(spark, "moving_averages"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with the previous close and the daily return."""
    return rolling.DailyReturns().build(_fact(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of daily returns with their 30-row rolling volatility and mean."""
    mart = rolling.Volatility().build(_fact(spark, data_dir))
    return replace_table(mart, scratch_path(spark, "volatility"))


def ticker_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first date and close, the baseline for its performance."""
    return performance.anchors(_fact(spark, data_dir))


def performance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of closes rebased to 100 and ranked per date."""
    mart = performance.performance_mart(_fact(spark, data_dir))
    return replace_table(mart, scratch_path(spark, "performance"))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tickers on the latest date by growth since their first close.

    Reads the stored performance mart if the warehouse models have been built.
    """
    models_dir = Warehouse(spark, data_dir).models
    if Folder(spark, models_dir).has("performance"):
        return standings.stored_leaderboard(spark, models_dir)
    return performance.latest_leaderboard(DataFolder(spark, data_dir).staged)


def first_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct close with its ticker's first close."""
    return performance.closes_with_anchors(_fact(spark, data_dir))


def tracked_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked tickers' stored rows for the five years before the latest stored date."""
    data = DataFolder(spark, data_dir)
    max_date = staging.last_date(data.prices)
    return staging.history_window(data.prices, data.table("tracked_tickers"), max_date)
