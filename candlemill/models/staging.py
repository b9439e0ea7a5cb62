"""Cleaned views of the price table, used as the input to every model and analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.bars import is_complete
from candlemill.functions.periods import HISTORY_YEARS, in_years_before
from candlemill.functions.text import canonical_ticker
from candlemill.operators.groups import try_repartition_by_keys
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, PRICE, VALUE_COLUMNS
from candlemill.settings import SERIES_ROWS

STAGING_VIEW = "staging_prices"


def stage_prices(prices: DataFrame) -> DataFrame:
    """Normalise tickers and column types, and default a missing adjusted close to the close.

    Rows without a date, ticker or close are dropped. Normalising two spellings of a ticker can
    produce duplicate rows for a date; both are kept.
    """
    return prices.filter(is_complete()).select(
        F.col("date").cast("date"),
        canonical_ticker("ticker").alias("ticker"),
        *(F.col(name).cast(PRICE) for name in ("open", "high", "low", "close")),
        F.coalesce("adjusted_close", "close").cast(PRICE).alias("adjusted_close"),
        F.col("volume").cast("bigint"),
        "ingested_at",
    )


def publish_staging(prices: DataFrame, view_name: str = STAGING_VIEW) -> DataFrame:
    """Register the staged prices as a session-scoped temporary view and return them."""
    staged = stage_prices(prices)
    staged.createOrReplaceTempView(view_name)
    return staged


def repartition_by_ticker(df: DataFrame) -> DataFrame:
    """Repartition by ticker so that all downstream per-ticker steps share one shuffle.

    Returns the input unchanged if any ticker has too many rows for one task.
    """
    partitioned = try_repartition_by_keys(
        df, ["ticker"], SERIES_ROWS.of(df.sparkSession)
    )
    return df if partitioned is None else partitioned


def daily_bars(prices: DataFrame, as_series: bool = True) -> DataFrame:
    """Deduplicate by canonical ticker and date, keeping the highest ``id`` that has a close.

    This leaves at most one row per ticker per day, so analyses can process a ticker in a single
    task. ``as_series`` repartitions by ticker for that purpose; per-date and per-bar processing
    is cheaper without it.
    """
    df = prices.withColumn("ticker", canonical_ticker("ticker")).filter(is_complete())
    if as_series:
        df = repartition_by_ticker(df)
    return df.groupBy(*BAR_KEY).agg(
        *(F.max_by(name, "id").alias(name) for name in VALUE_COLUMNS)
    )


def last_date(df: DataFrame) -> Column:
    """Collect the maximum date as a literal, so it is not recomputed on each use."""
    return F.lit(df.agg(F.max("date").cast("string")).first()[0]).cast("date")


def latest_date(prices: DataFrame) -> Column:
    """Return the latest date with a close. Reports end on it instead of using the system clock."""
    return last_date(prices.filter(F.col("close").isNotNull()))


def history_window(
    prices: DataFrame, tickers: DataFrame, as_of: Column, years: int = HISTORY_YEARS
) -> DataFrame:
    """Return the given tickers' stored rows for the ``years`` before ``as_of`` (exclusive)."""
    return (
        prices.filter(in_years_before(F.col("date"), as_of, years))
        .withColumn("ticker", canonical_ticker("ticker"))
        .join(tickers, "ticker", "left_semi")
        .select("id", *BAR_COLUMNS)
    )
