"""Recursive indicators (EMA, RSI, ATR) that depend on a ticker's full price history."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.windows import ticker_window
from candlemill.operators.dense import decayed_sums, pack_series


def exponential_smoothing(series: Column, alpha: float, seed_length: int = 1) -> Column:
    """Exponentially smooth an array column with smoothing factor ``alpha``.

    The first ``seed_length`` values are replaced by a single seed value, their mean.
    """

    def smooth(values: np.ndarray) -> np.ndarray:
        terms = np.concatenate(
            [[values[:seed_length].mean()], alpha * values[seed_length:]]
        )
        return decayed_sums(terms, 1 - alpha)

    @F.pandas_udf("array<double>")
    def smooth_udf(arrays: pd.Series) -> pd.Series:
        return arrays.map(smooth)

    return smooth_udf(series.cast("array<double>"))


def compute_emas(bars: DataFrame, spans: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Compute exponential moving averages of the close, with ``alpha = 2 / (span + 1)``."""
    ema_cols = {
        f"ema_{n}d": exponential_smoothing(F.col("close"), 2 / (n + 1)) for n in spans
    }
    packed = pack_series(bars, "close").withColumns(ema_cols)
    return packed.select("ticker", F.inline(F.arrays_zip("date", "close", *ema_cols)))


def compute_rsi_and_atr(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR).

    A ticker's output starts once ``length`` price changes are available.
    """
    close = F.col("close")
    prev_close = F.col("previous")
    range_prices = (F.coalesce("high", close), F.coalesce("low", close), prev_close)
    change_cols = {
        "gain": F.greatest(close - prev_close, F.lit(0)),
        "loss": F.greatest(prev_close - close, F.lit(0)),
        "true_range": F.greatest(*range_prices) - F.least(*range_prices),
    }
    changes = (
        bars.withColumn("previous", F.lag(close).over(ticker_window()))
        .where(prev_close.isNotNull())
        .withColumns(change_cols)
    )
    rsi = 100 * F.try_divide(F.col("gain"), F.col("gain") + F.col("loss"))
    return (
        pack_series(changes, *change_cols)
        .where(F.size("date") >= length)
        .withColumns(
            {
                name: exponential_smoothing(F.col(name), 1 / length, length)
                for name in change_cols
            }
        )
        .withColumn("date", F.slice("date", length, F.size("date")))
        .select("ticker", F.inline(F.arrays_zip("date", *change_cols)))
        .select("ticker", "date", rsi.alias(f"rsi_{length}"), "true_range")
        .withColumnRenamed("true_range", f"atr_{length}")
    )
