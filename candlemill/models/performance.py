"""Performance since each ticker's first close, on a base of 100, and rankings by it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import percent, ratio_sort_key
from candlemill.models.staging import last_date, repartition_by_ticker
from candlemill.operators.ranking import RANK, Order, with_rank
from candlemill.schemas import PRICE
from candlemill.sources.scratch import materialize

ANCHOR_SCHEMA = f"ticker string, anchor_date date, anchor_close {PRICE}"
PERFORMANCE_SCHEMA = (
    f"date date, ticker string, close {PRICE}, anchor_close {PRICE}, "
    "indexed_performance decimal(24,4), cumulative_return_pct decimal(24,4), rank_on_date bigint"
)


def anchors(fact: DataFrame, *aggregates: Column) -> DataFrame:
    """Each ticker's first date and its close there, the lowest if there are several."""
    anchor = F.struct(
        F.col("date").alias("anchor_date"), F.col("close").alias("anchor_close")
    )
    tickers = fact.groupBy("ticker").agg(F.min(anchor).alias("first"), *aggregates)
    return tickers.select("ticker", "first.*", *tickers.columns[2:])


def indexed_performance(close: str = "close") -> Column:
    """A close on a base of 100 at ``anchor_close``; null where the anchor is 0."""
    return percent(F.col(close), F.col("anchor_close"), places=4).alias(
        "indexed_performance"
    )


def growth_sort_order(close: str = "close") -> Order:
    """The order of the unrounded ``close / anchor_close``: undefined first, then highest."""
    return [ratio_sort_key(-F.col(close), F.col("anchor_close"))]


def ranked_closes(closes: DataFrame, ticker_anchors: DataFrame) -> DataFrame:
    """All closes of some dates, each with its ``anchor_close`` and ``rank_on_date``."""
    anchored = closes.select("date", "ticker", "close").join(
        ticker_anchors.select("ticker", "anchor_close"), "ticker"
    )
    return with_rank(anchored, ["date"], growth_sort_order(), sized_like=closes).select(
        "date", "ticker", "close", "anchor_close", F.col(RANK).alias("rank_on_date")
    )


def with_performance(ranked: DataFrame) -> DataFrame:
    """Add to `ranked_closes` the columns of the mart that follow from close and anchor."""
    close = F.col("close")
    anchor = F.col("anchor_close")
    return ranked.select(
        *ranked.drop("rank_on_date").columns,
        indexed_performance(),
        percent(close - anchor, anchor, places=4).alias("cumulative_return_pct"),
        "rank_on_date",
    )


def compute_performance(closes: DataFrame, ticker_anchors: DataFrame) -> DataFrame:
    """The rows of the performance mart for all closes of some dates."""
    return with_performance(ranked_closes(closes, ticker_anchors))


def performance_mart(fact: DataFrame) -> DataFrame:
    """Every close rebased to its ticker's first, and ranked among the closes of its date."""
    # Once stored, the anchors have a known size, and are broadcast if that is small.
    return compute_performance(fact, materialize(anchors(fact)))


def latest_leaderboard(fact: DataFrame) -> DataFrame:
    """The `leaderboard` of the last date, from one full scan and one of that date alone."""
    last = F.max("date").alias("last_date")
    extents = materialize(anchors(fact, last))
    as_of = last_date(extents.select(F.col("last_date").alias("date")))
    closes = materialize(
        fact.filter(F.col("date") == as_of).select("date", "ticker", "close")
    )
    return leaderboard(compute_performance(closes, extents), as_of)


def leaderboard(performance: DataFrame, as_of: Column) -> DataFrame:
    """One date of the performance mart, best first, at two places.

    Tickers without a row on that date do not appear.
    """
    return (
        performance.filter(F.col("date") == as_of)
        .select(
            "ticker",
            F.col("indexed_performance").cast("decimal(22,2)"),
            F.col("cumulative_return_pct")
            .cast("decimal(22,2)")
            .alias("total_return_pct"),
            F.col("rank_on_date").alias("performance_rank"),
        )
        .orderBy(
            F.desc_nulls_first("indexed_performance"), "ticker", "performance_rank"
        )
    )


def closes_with_anchors(fact: DataFrame) -> DataFrame:
    """Every distinct close of a ticker and date beside the ticker's first date and close."""
    closes = repartition_by_ticker(fact.select("ticker", "date", "close")).distinct()
    return closes.join(
        anchors(closes).toDF("ticker", "first_date", "first_close"), "ticker"
    )
