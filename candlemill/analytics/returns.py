"""Return calculations shared by the analytics modules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import ratio
from candlemill.functions.windows import ticker_window
from candlemill.operators.dense import pack_series

# Returns with a standard deviation below this threshold are treated as constant.
MIN_STDDEV = 1e-9


def with_log_return(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``log_return``, which is null unless both closes are positive."""
    close = F.col("close")
    previous_close = F.col("previous_close")
    log_return = F.when(
        (close > 0) & (previous_close > 0), F.log(ratio(close, previous_close))
    )
    return bars.withColumn(
        "previous_close", F.lag(close).over(ticker_window())
    ).withColumn("log_return", log_return)


def compute_log_returns(bars: DataFrame) -> DataFrame:
    """Add ``log_return`` and drop the bars where it is undefined."""
    return with_log_return(bars).filter(
        (F.col("close") > 0) & (F.col("previous_close") > 0)
    )


def build_return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Pack each ticker's returns into arrays, along with their ``mean`` and ``deviation``.

    Tickers with fewer than ``min_returns`` returns are dropped.
    """
    packed = pack_series(
        returns,
        "log_return",
        mean=F.avg("log_return"),
        deviation=F.stddev_samp("log_return"),
    )
    return packed.filter(F.size("date") >= min_returns)


def get_month_end_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's last positive close per calendar month, including partial months."""
    return (
        bars.filter(F.col("close") > 0)
        .groupBy("ticker", F.trunc("date", "month").alias("month_start"))
        .agg(F.max_by("close", "date").alias("close"))
    )


def close_months_ago(months: int) -> Column:
    """Return the ticker's close exactly ``months`` months earlier, or null if it is missing.

    Use on the output of `get_month_end_closes`.
    """
    month_number = F.year("month_start") * 12 + F.month("month_start")
    lag_window = (
        Window.partitionBy("ticker")
        .orderBy(month_number)
        .rangeBetween(-months, -months)
    )
    return F.max("close").over(lag_window)
