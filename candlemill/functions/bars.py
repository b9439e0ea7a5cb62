"""Row-level expressions for stored or delivered bars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import percent_change, ratio


def is_complete() -> Column:
    """Return whether a row's date, ticker and close are all non-null."""
    return F.isnotnull("date") & F.isnotnull("ticker") & F.isnotnull("close")


def intraday_return_pct() -> Column:
    """Compute the open-to-close return in percent; null unless the open is positive."""
    return percent_change(F.col("close"), F.col("open"), places=4)


def log_range() -> Column:
    """Compute ``log(high / low)``; null unless ``0 < low <= high``."""
    high, low = F.col("high"), F.col("low")
    return F.when((low > 0) & (high >= low), F.log(ratio(high, low)))
