"""Per-ticker risk metrics: volatility, value at risk, drawdown and market beta."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.returns import MIN_STDDEV, compute_log_returns
from candlemill.functions.arithmetic import ratio, ratio_sort_key
from candlemill.functions.periods import TRADING_DAYS_PER_YEAR, annualise_volatility
from candlemill.functions.windows import (
    ticker_window,
    expanding_window,
    trailing_window,
)
from candlemill.models.rolling import RETURN_PLACES, with_daily_return
from candlemill.operators.ranking import RANK, with_rank
from candlemill.sources.scratch import materialize


def rank_by_volatility(bars: DataFrame, window_size: int = 30) -> DataFrame:
    """Rank tickers by annualised volatility over their last ``window_size`` bars, nulls last."""
    annualised_stddev = annualise_volatility(F.stddev_samp("daily_return_pct"))
    latest = (
        bars.withColumn("later", F.lead("date", window_size).over(ticker_window()))
        .transform(with_daily_return, ticker_window())
        .filter(F.col("later").isNull() & F.col("previous_close").isNotNull())
        .groupBy("ticker")
        .agg(
            F.max("date").alias("date"),
            F.count("daily_return_pct").alias("return_count"),
            F.round(annualised_stddev, RETURN_PLACES).alias(
                "annualised_volatility_pct"
            ),
        )
    )
    volatility = F.col("annualised_volatility_pct")
    ranked = with_rank(materialize(latest), [], [volatility.isNull(), -volatility])
    return ranked.select(*latest.columns, F.col(RANK).alias("volatility_rank"))


def compute_yearly_risk_return(bars: DataFrame, num_quantiles: int = 20) -> DataFrame:
    """Compute return, volatility, value at risk and expected shortfall per ticker and year.

    The tail metrics use the worst ``1 / num_quantiles`` of daily returns.
    """
    return_count = F.col("return_count")
    volatility = F.col("annual_volatility")
    tail_returns = F.slice(
        "sorted_returns", 1, F.ceil(return_count / num_quantiles).cast("int")
    )
    return (
        compute_log_returns(bars)
        .groupBy("ticker", F.year("date").alias("calendar_year"))
        .agg(
            F.count("*").alias("return_count"),
            (F.avg("log_return") * TRADING_DAYS_PER_YEAR).alias("annual_return"),
            annualise_volatility(F.stddev_samp("log_return")).alias(
                "annual_volatility"
            ),
            F.sort_array(F.collect_list("log_return")).alias("sorted_returns"),
        )
        .filter(return_count >= num_quantiles)
        .withColumns(
            {
                "reward_to_risk": F.when(
                    volatility >= MIN_STDDEV, F.col("annual_return") / volatility
                ),
                "value_at_risk": F.array_max(tail_returns),
                "expected_shortfall": F.aggregate(tail_returns, F.lit(0.0), F.try_add)
                / F.size(tail_returns),
            }
        )
        .drop("sorted_returns")
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date from its positive closes."""
    # A drawdown episode starts at each bar that closes at the running peak and ends at recovery.
    episodes = (
        bars.filter(F.col("close") > 0)
        .withColumn("peak", F.max("close").over(expanding_window(ticker_window())))
        .withColumn("at_peak", F.when(F.col("close") == F.col("peak"), F.col("date")))
        .withColumn("start", F.max("at_peak").over(expanding_window(ticker_window())))
        .groupBy("ticker", "start", "peak")
        .agg(F.min(F.struct("close", "date")).alias("trough"))
    )
    peak = F.col("peak")
    trough = F.col("trough.close")
    date_columns = {
        "peak_date": F.min("start").over(Window.partitionBy("ticker", "peak")),
        "trough_date": F.col("trough.date"),
        "recovery_date": F.lead("start").over(
            Window.partitionBy("ticker").orderBy("start")
        ),
    }
    drawdown = F.struct(
        (ratio(peak - trough, peak) * 100).alias("max_drawdown_pct"),
        *(F.when(trough < peak, F.col(name)).alias(name) for name in date_columns),
    )
    return (
        episodes.withColumns(date_columns)
        .groupBy("ticker")
        .agg(
            F.min_by(drawdown, F.struct(ratio_sort_key(trough, peak), "start")).alias(
                "deepest"
            )
        )
        .select("ticker", "deepest.*")
    )


def compute_rolling_betas(bars: DataFrame, window_size: int = 90) -> DataFrame:
    """Compute each ticker's rolling beta and correlation against the equal-weighted market.

    Each window covers the ticker's last ``window_size`` returns.
    """
    returns = compute_log_returns(bars).select(
        "ticker", "date", F.col("log_return").alias("own")
    )
    market_returns = returns.groupBy("date").agg(F.avg("own").alias("market"))
    # Broadcast the market returns (one row per date) to preserve the partitioning by ticker.
    joined = returns.join(F.broadcast(market_returns), "date")
    ticker_variance, market_variance = (
        F.when(F.col(name) >= MIN_STDDEV**2, F.col(name))
        for name in ("own_own", "market_market")
    )
    return _compute_rolling_covariances(joined, ("own", "market"), window_size).select(
        "ticker",
        "date",
        (F.col("own_market") / market_variance).alias("beta"),
        (F.col("own_market") / F.sqrt(ticker_variance * market_variance)).alias(
            "correlation"
        ),
    )


def _compute_rolling_covariances(
    df: DataFrame, columns: Sequence[str], window_size: int
) -> DataFrame:
    """Compute the rolling sample covariance ``A_B`` per ticker and column pair, on full windows.

    Spark recomputes a sliding frame for every row, and running sums of squares lose precision.
    Instead, the frame is split into equal blocks (ten blocks of nine for 90 rows): its covariance
    is the mean of the block covariances plus the covariance of the block means.
    """
    block_size = max(
        n for n in range(1, math.isqrt(window_size) + 1) if window_size % n == 0
    )
    block_window = trailing_window(ticker_window(), block_size)
    phase_window = Window.partitionBy("ticker", "phase").orderBy("date")
    cross_block_window = trailing_window(phase_window, window_size // block_size)
    pairs = list(itertools.combinations_with_replacement(columns, 2))

    def combine_block_covariances(a: str, b: str) -> Column:
        within = F.avg(f"{a}_{b}")
        between = F.covar_pop(f"mean_{a}", f"mean_{b}")
        return (
            (within.over(cross_block_window) + between.over(cross_block_window))
            * window_size
            / (window_size - 1)
        )

    return (
        df.select(
            "ticker",
            "date",
            F.row_number().over(ticker_window()).alias("row"),
            *(F.avg(name).over(block_window).alias(f"mean_{name}") for name in columns),
            *(F.covar_pop(a, b).over(block_window).alias(f"{a}_{b}") for a, b in pairs),
        )
        .withColumn("phase", F.col("row") % block_size)
        .withColumns({f"{a}_{b}": combine_block_covariances(a, b) for a, b in pairs})
        .filter(F.col("row") >= window_size)
    )
