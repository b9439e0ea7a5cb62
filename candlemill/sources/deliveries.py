"""Batch and streaming helpers for the download log, which holds many deliveries per bar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.bars import is_complete
from candlemill.functions.text import canonical_ticker
from candlemill.operators.rows import last_per_key
from candlemill.schemas import BAR_KEY

# Sort order for deduplication: the last delivery of each bar is kept.
DELIVERY_ORDER = ("fetched_at", "delivery_id")


def fetch_day() -> Column:
    """Return the date on which a delivery was downloaded."""
    return F.col("fetched_at").cast("date")


def fetch_week() -> Column:
    """Return the Monday of the week in which a delivery was downloaded."""
    return F.trunc(fetch_day(), "week")


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter to complete deliveries and normalise their tickers. Duplicates are not removed."""
    return deliveries.filter(is_complete()).withColumn(
        "ticker", canonical_ticker("ticker")
    )


def latest_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest valid delivery for each ticker and date."""
    valid_df = valid_deliveries(deliveries).select(*BAR_KEY, *DELIVERY_ORDER, *columns)
    return last_per_key(valid_df, BAR_KEY, DELIVERY_ORDER)


def first_and_last_bar_aggs() -> list[Column]:
    """Return aggregates for the latest delivery of the min (``first``) and max (``last``) dates.

    Both use ``max``, so partial results can be merged by applying ``max`` again.
    """
    fields = ("date", *DELIVERY_ORDER, "close")
    neg_date = (-F.unix_date("date")).alias("earliness")
    return [
        F.max(F.struct(neg_date, *fields)).alias("first"),
        F.max(F.struct(*fields)).alias("last"),
    ]
