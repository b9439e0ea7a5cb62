"""Market-wide aggregates by day, month and sector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.returns import close_months_ago, get_month_end_closes
from candlemill.functions.arithmetic import ratio, ratio_sort_key, ticks
from candlemill.functions.windows import (
    ticker_window,
    expanding_window,
    trailing_mean_ticks,
)
from candlemill.models.rolling import with_daily_return
from candlemill.operators.ranking import POSITION, median_by_position, with_position
from candlemill.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_daily_breadth(bars: DataFrame, length: int = 30) -> DataFrame:
    """Count advancers, decliners and tickers above their full-window moving average per date."""
    window, price = ticker_window(), F.col("ticks")
    has_full_window = F.row_number().over(window) >= length
    sma = F.when(has_full_window, trailing_mean_ticks(price, window, length))
    daily_counts = (
        bars.withColumn("ticks", ticks(F.col("close")))
        .withColumns({"previous": F.lag(price).over(window), "average": sma})
        .groupBy("date")
        .agg(
            F.count("*").alias("ticker_count"),
            F.count_if(price > F.col("previous")).alias("advancers"),
            F.count_if(price < F.col("previous")).alias("decliners"),
            F.count_if(price == F.col("previous")).alias("unchanged"),
            F.count_if(price > F.col("average")).alias(f"above_sma_{length}d"),
        )
    )
    # An unpartitioned window is safe here: there is one row per date regardless of ticker count.
    ad_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        expanding_window(Window.orderBy("date"))
    )
    return daily_counts.withColumn("advance_decline_line", ad_line)


def compute_sector_returns(bars: DataFrame, tracked_tickers: DataFrame) -> DataFrame:
    """Compute each month's mean return, exact median and top ticker, per sector and market-wide."""

    def group_struct(grain: str, sector: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), sector.alias("sector"))

    groups = F.array(
        group_struct("sector", F.coalesce("sector", F.lit("unknown"))),
        group_struct("market", F.lit("all")),
    )
    monthly_closes = materialize(
        get_month_end_closes(bars)
        .withColumn("opening", close_months_ago(1))
        .filter(F.col("opening").isNotNull())
        .join(tracked_tickers, "ticker", "left")
    ).select("ticker", "month_start", "close", "opening", F.inline(groups))

    keys = ["grain", "sector", "month_start"]
    close = F.col("close")
    prev_close = F.col("opening")
    return_pct = ratio(close - prev_close, prev_close) * 100
    return (
        with_position(
            monthly_closes, keys, [ratio_sort_key(-close, prev_close), "ticker"]
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg(return_pct).alias("mean_return_pct"),
            median_by_position(return_pct).alias("median_return_pct"),
            F.min_by("ticker", POSITION).alias("best_ticker"),
        )
    )


def compute_monthly_return_quantiles(
    bars: DataFrame, percentiles: tuple[int, ...] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of daily returns per month, with rank error at most ``1 / accuracy``."""
    daily_return = F.col("daily_return_pct")
    estimates = F.percentile_approx(
        daily_return, [p / 100 for p in percentiles], accuracy
    )
    # The sketch stores doubles, so rounding can push a very large return past the true min or max.
    clamped_estimate = F.least(F.greatest("estimate", "lowest"), F.col("highest"))
    return (
        with_daily_return(bars, ticker_window())
        .filter(F.col("previous_close") > 0)
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("return_count"),
            F.min(daily_return).alias("lowest"),
            F.max(daily_return).alias("highest"),
            estimates.alias("estimates"),
        )
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "month_start",
            F.lit(list(percentiles))[F.col("index")].alias("percentile"),
            "return_count",
            clamped_estimate.alias("return_pct"),
        )
    )
