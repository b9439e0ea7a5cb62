"""Chart overlays and portfolio indexes for user watchlists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import from_ticks, ratio, ticks
from candlemill.functions.text import canonical_ticker
from candlemill.functions.windows import (
    ticker_window,
    expanding_window,
    trailing_mean_ticks,
)
from candlemill.operators.dense import pack_series
from candlemill.operators.fan_out import FanOutJoiner


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return each watchlist's tickers, normalised and deduplicated."""
    entries = watchlists.filter(F.col("ticker").isNotNull())
    return entries.select(
        "watchlist_id", canonical_ticker("ticker").alias("ticker")
    ).distinct()


def build_sma_overlay(
    bars: DataFrame, watchlists: DataFrame, window_size: int = 30
) -> DataFrame:
    """Return each watched ticker's close and moving average, deduplicated across watchlists."""
    members = watchlist_members(watchlists)
    watchlist_counts = members.groupBy("ticker").agg(
        F.count("*").alias("watchlist_count")
    )
    sma_ticks = trailing_mean_ticks(F.col("ticks"), ticker_window(), window_size)
    return (
        bars.join(watchlist_counts, "ticker")
        .withColumn("ticks", ticks(F.col("close")))
        .select(
            "ticker",
            "date",
            "close",
            from_ticks(sma_ticks).alias(f"sma_{window_size}d"),
            (F.row_number().over(ticker_window()) >= window_size).alias("full_window"),
            "watchlist_count",
        )
    )


def compute_portfolio_indexes(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute a base-100 index per watchlist, equal-weighted daily across members that traded."""
    growth_factors = (
        bars.filter(F.col("close") > 0)
        .withColumn("previous", F.lag("close").over(ticker_window()))
        .filter(F.col("previous").isNotNull())
        .withColumn("growth", ratio(F.col("close"), F.col("previous")))
    )
    cumulative_window = expanding_window(
        Window.partitionBy("watchlist_id").orderBy("date")
    )
    return (
        FanOutJoiner(watchlist_members(watchlists), "ticker")
        .join(pack_series(growth_factors, "growth"))
        .select("watchlist_id", F.inline(F.arrays_zip("date", "growth")))
        .groupBy("watchlist_id", "date")
        .agg(F.count("*").alias("member_count"), F.avg("growth").alias("daily_growth"))
        .withColumn(
            "portfolio_index", 100 * F.product("daily_growth").over(cumulative_window)
        )
    )
