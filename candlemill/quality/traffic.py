"""Approximate download statistics, using sketches whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import canonical_ticker
from candlemill.sources.deliveries import fetch_day, fetch_week, valid_deliveries

# 2^15 HyperLogLog registers: 16 kB per sketch, and a standard error of 0.6%.
_REGISTER_BITS = 15


def daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Count valid rows and build mergeable HLL sketches of bars and tickers per fetch day."""
    return (
        valid_deliveries(deliveries)
        .groupBy(fetch_day().alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("ticker", "date"), _REGISTER_BITS).alias(
                "bars"
            ),
            F.hll_sketch_agg(F.xxhash64("ticker"), _REGISTER_BITS).alias("tickers"),
        )
    )


def span_estimates() -> list[Column]:
    """Return aggregate expressions that merge `daily_sketches` over any set of days."""
    return [
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("distinct_bars"),
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("distinct_tickers"),
    ]


def period_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and distinct bar and ticker estimates by day, by month and overall."""
    day, month = F.col("day"), F.col("month")
    grain = (
        F.when(day.isNotNull(), "day").when(month.isNotNull(), "month").otherwise("all")
    )
    return (
        sketches.withColumns({"month": F.trunc("day", "month"), "first_day": day})
        .rollup("month", "day")
        .agg(F.min("first_day").alias("first_day"), *span_estimates())
        .select(
            grain.alias("grain"),
            F.coalesce(day, month, "first_day").alias("period_start"),
            "row_count",
            "distinct_bars",
            "distinct_tickers",
        )
    )


def weekly_heavy_hitters(deliveries: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all tickers that account for at least ``share`` of a week's rows.

    The result is approximate: it may include tickers below ``share``, but none below half of it.
    """
    # The sketch's error is under 3 / max_tracked of the row count, here a tenth of the share.
    top_k = F.lit(round(2 / share))
    max_tracked = F.lit(round(30 / share))
    top_tickers = F.call_function(
        "approx_top_k", canonical_ticker("ticker"), top_k, max_tracked
    )
    return (
        deliveries.filter(F.col("ticker").isNotNull())
        .groupBy(fetch_week().alias("week_start"))
        .agg(F.count("*").alias("week_rows"), top_tickers.alias("frequent"))
        .select(
            "week_start",
            "week_rows",
            F.inline("frequent").alias("ticker", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("week_rows"))
        .select("week_start", "ticker", "week_rows", "estimated_rows")
    )
