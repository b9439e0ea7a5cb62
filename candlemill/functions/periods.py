"""Calendar conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
TRADING_DAYS_PER_YEAR = 252
HISTORY_YEARS = 5


def in_years_before(date: Column, end: Column, years: int) -> Column:
    """Return whether a date is within ``years`` 365-day years before ``end`` (exclusive)."""
    return (date >= F.date_sub(end, years * DAYS_PER_YEAR)) & (date < end)


def in_year_up_to(date: Column, end: Column) -> Column:
    """Return whether a date is within the 365 days ending on ``end`` (inclusive)."""
    return (date > F.date_sub(end, DAYS_PER_YEAR)) & (date <= end)


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, regardless of the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def annualise_volatility(daily_stddev: Column) -> Column:
    """Scale the standard deviation of daily returns to a trading year."""
    return daily_stddev * TRADING_DAYS_PER_YEAR**0.5
