"""Summaries of the warehouse contents after a run."""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.models.rolling import (
    ROW_ORDER,
    MovingAverages,
    Volatility,
    get_latest_rows_with_measures,
)
from candlemill.operators.rows import union_by_name
from candlemill.sources.prices import PriceTable
from candlemill.sources.scratch import materialize

_HEADLINE_MEASURES = {
    "moving_averages": ("sma_30d",),
    "volatility": ("annualised_volatility_pct",),
    "performance": ("indexed_performance", "rank_on_date"),
}


def _close_sum() -> Column:
    return F.sum(F.col("close").cast("decimal(28,4)")).alias("close_sum")


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return control totals per model: row count, ticker count, date range and sum of closes."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            _close_sum(),
        )
        for name, df in models.items()
    )


def load_totals(table: PriceTable) -> DataFrame:
    """Return the row count, count of rows loaded from files, and control totals per raw ticker."""
    return (
        table.read()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.count("origin").alias("loaded_rows"),
            F.max("date").alias("last_date"),
            _close_sum(),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def summarize_stored_history(prices: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return row and null-volume counts, date range and first and last close per tracked ticker."""
    ticker_stats = prices.groupBy("ticker").agg(
        F.count("*").alias("stored_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volumes"),
    )
    tickers = tracked.select("ticker")
    return tickers.join(ticker_stats, "ticker", "left").fillna(
        0, ["stored_rows", "null_volumes"]
    )


def latest_measures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the headline measures from each ticker's latest row in each mart."""
    columns = [*ROW_ORDER, *itertools.chain(*_HEADLINE_MEASURES.values())]
    mart_rows = union_by_name(
        models[mart].select(F.lit(mart).alias("mart"), "ticker", *ROW_ORDER, *measures)
        for mart, measures in _HEADLINE_MEASURES.items()
    )
    recency_window = Window.partitionBy("ticker", "mart").orderBy(
        *map(F.desc, ROW_ORDER)
    )
    # Two rows are enough to detect a tie, and each task applies this limit before the shuffle.
    latest = materialize(
        mart_rows.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= 2)
        .withColumn("is_last", F.rank().over(recency_window) == 1)
        .filter("is_last")
        .groupBy("ticker")
        .agg(
            *(F.max(name).alias(name) for name in columns),
            F.count("sma_30d").alias("copies")
        )
    )
    bar_counts = models["fact"].groupBy("ticker").agg(F.count("*").alias("bar_count"))
    return bar_counts.join(_resolve_ties(latest, models["fact"]), "ticker").select(
        "ticker", "bar_count", *columns
    )


def _resolve_ties(latest: DataFrame, fact: DataFrame) -> DataFrame:
    """Recompute rolling measures where the latest rows tie, as no mart records which is last."""
    is_tied = F.col("copies") > 1
    if latest.filter(is_tied).isEmpty():
        return latest
    rolling_columns = [
        *_HEADLINE_MEASURES["moving_averages"],
        *_HEADLINE_MEASURES["volatility"],
    ]
    tied = materialize(latest.filter(is_tied).drop(*rolling_columns))
    recomputed = get_latest_rows_with_measures(
        fact.join(tied, "ticker", "left_semi"), MovingAverages(), Volatility()
    )
    resolved = tied.join(recomputed.select("ticker", *rolling_columns), "ticker")
    return latest.filter(~is_tied).unionByName(resolved)
