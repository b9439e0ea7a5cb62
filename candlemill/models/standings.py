"""Standings served from the stored marts, without rescanning the price history.

The performance mart is sorted by date and records its dates, so only the required ones are read.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.windows import ticker_window
from candlemill.models.performance import leaderboard
from candlemill.operators.rows import last_per_key
from candlemill.schemas import BAR_KEY
from candlemill.sources.tables import read_model, stored_dates

_REPORT_COLUMNS = {
    "performance": ("indexed_performance", "rank_on_date"),
    "moving_averages": ("sma_7d", "sma_30d"),
    "volatility": ("annualised_volatility_pct",),
}


def stored_leaderboard(spark: SparkSession, models_dir: str) -> DataFrame:
    """Return the latest date's `leaderboard` from the performance mart in ``models_dir``."""
    mart = read_model(spark, models_dir, "performance")
    max_date = max(stored_dates(spark, f"{models_dir}/performance"), default=None)
    return leaderboard(mart, F.lit(max_date).cast("date"))


def monthly_standings(
    spark: SparkSession,
    models_dir: str,
    calendar: DataFrame,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Return each ticker's measures on every month's last trading day from ``first`` to ``last``.

    ``places_gained`` compares the rank with the previous report, even one outside the range.
    Duplicates per ticker and date resolve to the highest close, then the maximum of each measure.
    """
    marts = {name: read_model(spark, models_dir, name) for name in _REPORT_COLUMNS}
    closed_days = {
        row.date for row in calendar.filter(~F.col("is_open")).distinct().collect()
    }
    trading_days = (
        day
        for day in stored_dates(spark, f"{models_dir}/performance")
        if day not in closed_days
    )
    month_ends = list({(day.year, day.month): day for day in trading_days}.values())
    next_ends = [*month_ends[1:], date.max]
    days = [
        day
        for day, next_end in zip(month_ends, next_ends)
        if next_end >= first and day <= last
    ]
    report_dates = F.lit(days).cast("array<date>")

    def get_report_rows(name: str) -> DataFrame:
        grouped = (
            marts[name].filter(F.col("date").isin(days)).groupBy(*BAR_KEY, "close")
        )
        max_values = grouped.agg(
            *(F.max(column).alias(column) for column in _REPORT_COLUMNS[name])
        )
        return last_per_key(max_values, BAR_KEY, ["close"])

    report_index = F.array_position(report_dates, F.col("date"))
    rank = F.col("rank_on_date")
    in_previous_report = F.lag(report_index).over(ticker_window()) == report_index - 1
    places_gained = F.when(in_previous_report, F.lag(rank).over(ticker_window()) - rank)
    standings = get_report_rows("performance").withColumn(
        "places_gained", places_gained
    )
    for name in ("moving_averages", "volatility"):
        standings = standings.join(
            get_report_rows(name).drop("close"), ["date", "ticker"], "left"
        )
    return standings.filter(F.col("date").isin([day for day in days if day >= first]))
