"""Window helpers for time series. Lengths are measured in rows, not calendar days."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import rounded_divide


def ticker_window() -> WindowSpec:
    """Partition by ticker and order by date. One row per date keeps partition sizes bounded."""
    return Window.partitionBy("ticker").orderBy("date")


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return the frame of the current row and up to ``length - 1`` preceding rows."""
    return window.rowsBetween(1 - length, Window.currentRow)


def trailing_count(window: WindowSpec, length: int) -> Column:
    """Count the rows in the trailing frame, up to ``length``."""
    return F.least(F.row_number().over(window), F.lit(length)).cast("bigint")


def trailing_sum(value: Column, window: WindowSpec, length: int) -> Column:
    """Sum a non-null column over the trailing frame in constant time per row.

    Spark recomputes a sliding frame for every row. A running total of values entering the frame
    minus those leaving it costs the same for any length, and is exact for integers and decimals.
    """
    return F.sum(value - F.lag(value, length, 0).over(window)).over(
        expanding_window(window)
    )


def trailing_mean_ticks(price_ticks: Column, window: WindowSpec, length: int) -> Column:
    """Compute the simple moving average of a price in ticks, rounded to the nearest tick."""
    total = trailing_sum(price_ticks, window, length)
    return rounded_divide(total, trailing_count(window, length))
