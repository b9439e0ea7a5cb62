"""Freshness and completeness checks for the price table: stale data, missing tickers and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.windows import ticker_window, expanding_window


def freshness(prices: DataFrame) -> DataFrame:
    """Return a single row with the stored table's latest date and row count."""
    return prices.agg(F.max("date").alias("last_date"), F.count("*").alias("row_count"))


def lagging_tickers(
    bars: DataFrame, tracked: DataFrame, calendar: DataFrame, as_of: Column
) -> DataFrame:
    """Return tracked tickers with no bar on or after ``as_of``, and their lag in trading days."""
    last_date = F.col("last_date")
    trading_days = calendar.filter("is_open").agg(F.collect_list("date")).scalar()
    missing_days = F.filter(
        "open_days", lambda day: (day > last_date) & (day <= F.col("as_of"))
    )
    return (
        tracked.join(
            bars.groupBy("ticker").agg(F.max("date").alias("last_date")),
            "ticker",
            "left",
        )
        .withColumns({"as_of": as_of, "open_days": trading_days})
        .filter(last_date.isNull() | (last_date < F.col("as_of")))
        .select(
            "ticker",
            F.when(last_date.isNull(), "never_loaded")
            .otherwise("behind")
            .alias("status"),
            last_date,
            F.when(last_date.isNotNull(), F.size(missing_days))
            .cast("bigint")
            .alias("open_days_behind"),
        )
    )


def forward_fill_closes(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close over all trading days from its first bar to its last.

    Each bar is exploded over the days until the next, avoiding a cross join of tickers and dates.
    """
    day_before_next = F.date_sub(F.lead("date").over(ticker_window()), 1)
    # The calendar has one row per day, so it is small enough to broadcast.
    trading_days = F.broadcast(calendar.filter("is_open").select("date"))
    return (
        bars.withColumn("valid_until", F.coalesce(day_before_next, "date"))
        .withColumnRenamed("date", "source_date")
        .withColumn("date", F.explode(F.sequence("source_date", "valid_until")))
        .join(trading_days, "date", "left_semi")
        .select(
            "ticker",
            "date",
            "close",
            "source_date",
            (F.col("source_date") < F.col("date")).alias("is_filled"),
        )
    )


def history_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ranges of consecutive trading days with no bar within each ticker's history."""
    # Gaps and islands: the running count of actual bars is constant within a gap.
    gap_id = F.count_if(~F.col("is_filled")).over(expanding_window(ticker_window()))
    return (
        forward_fill_closes(bars, calendar)
        .withColumn("run", gap_id)
        .filter("is_filled")
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").alias("missing_days"),
        )
        .drop("run")
    )
