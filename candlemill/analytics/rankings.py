"""Ticker rankings by price performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import close_months_ago, get_month_end_closes
from candlemill.functions.arithmetic import (
    percent_change,
    ratio,
    ratio_sort_key,
    integer_divide,
)
from candlemill.functions.periods import DAYS_PER_YEAR, HISTORY_YEARS
from candlemill.functions.windows import ticker_window, expanding_window
from candlemill.models.performance import growth_sort_order, indexed_performance
from candlemill.models.staging import latest_date
from candlemill.operators.groups import GROUP_SIZE
from candlemill.operators.ranking import POSITION, RANK, with_position, with_rank
from candlemill.sources.scratch import materialize

# 2^8 - 1 cut points give a resolution of about 0.4 percentile points.
_CUT_BITS = 8


def _with_anchor_close(bars: DataFrame) -> DataFrame:
    anchor_close = F.first("close").over(expanding_window(ticker_window()))
    return bars.select("ticker", "date", "close", anchor_close.alias("anchor_close"))


def rank_by_trailing_return(
    bars: DataFrame, as_of: Column, months: int = 12
) -> DataFrame:
    """Rank tickers that have a bar on ``as_of`` by their return over the last ``months``.

    The return is measured from the ticker's first close in that period, which must be positive.
    """
    close = F.col("close")
    anchor_close = F.col("anchor_close")
    returns = materialize(
        bars.filter(F.col("date") > F.add_months(as_of, -months))
        .groupBy("ticker")
        .agg(
            F.min("date").alias("anchor_date"),
            F.min_by("close", "date").alias("anchor_close"),
            F.max(F.when(F.col("date") == as_of, close)).alias("close"),
        )
        .filter(close.isNotNull() & (anchor_close > 0))
        .withColumn("return_pct", percent_change(close, anchor_close, places=4))
    )
    ranked = with_rank(returns, [], growth_sort_order())
    return ranked.select(*returns.columns, F.col(RANK).alias("performance_rank"))


def rank_by_cagr(
    bars: DataFrame, as_of: Column, years: int = HISTORY_YEARS
) -> DataFrame:
    """Rank tickers by CAGR over the last ``years``, requiring at least a year of closes."""
    elapsed_days = F.datediff("last_date", "first_date")
    growth = (
        bars.filter(F.col("close") > 0)
        .filter(F.col("date") >= F.date_sub(as_of, years * DAYS_PER_YEAR))
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            ratio(F.max_by("close", "date"), F.min_by("close", "date")).alias(
                "growth_factor"
            ),
        )
        .filter(elapsed_days >= DAYS_PER_YEAR)
        .withColumn(
            "annual_growth_pct",
            (F.pow("growth_factor", DAYS_PER_YEAR / elapsed_days) - 1) * 100,
        )
    )
    ranked = with_rank(materialize(growth), [], [-F.round("annual_growth_pct", 6)])
    return ranked.select(*growth.columns, F.col(RANK).alias("growth_rank"))


def compute_momentum_deciles(bars: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Compute mean monthly returns by decile of momentum over the prior ``lookback_months``."""
    close = F.col("close")
    previous_close = F.col("opening")
    lookback_close = F.col("origin")
    monthly_closes = materialize(
        get_month_end_closes(bars)
        .withColumn("opening", close_months_ago(1))
        .withColumn("origin", close_months_ago(lookback_months + 1))
        .dropna()
    )
    decile = integer_divide(10 * F.col(POSITION) - 1, F.col(GROUP_SIZE)) + 1
    return (
        with_position(
            monthly_closes,
            ["month_start"],
            [ratio_sort_key(previous_close, lookback_close), "ticker"],
        )
        .groupBy("month_start", decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg(ratio(previous_close, lookback_close)).alias("mean_momentum"),
            F.avg(ratio(close - previous_close, previous_close) * 100).alias(
                "mean_return_pct"
            ),
        )
    )


def find_leader_streaks(bars: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Find each ticker's streaks of bars ranked in the top ``1 / num_quantiles`` for their date."""
    numbered_bars = materialize(
        _with_anchor_close(bars)
        .withColumn("bar_number", F.row_number().over(ticker_window()))
        .filter(F.col("anchor_close") > 0)
    )
    return (
        with_rank(numbered_bars, ["date"], growth_sort_order())
        .filter((F.col(RANK) - 1) * num_quantiles < F.col(GROUP_SIZE))
        # Gaps and islands: within a streak, pre- and post-filter row numbers differ by a constant.
        .withColumn("run", F.col("bar_number") - F.row_number().over(ticker_window()))
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bar_count"),
            F.min(RANK).alias("best_rank"),
        )
        .withColumn("ongoing", F.col("end_date") == latest_date(numbered_bars))
        .drop("run")
    )


def compute_performance_percentiles(bars: DataFrame) -> DataFrame:
    """Compute each bar's base-100 performance and its percentile by date, to within half a point.

    Avoids a sort per date by computing each date's cut points with a quantile sketch and
    bucketing the bars against them.
    """
    indexed = materialize(
        _with_anchor_close(bars)
        .filter(F.col("anchor_close") != 0)
        .select("date", "ticker", indexed_performance())
    )
    num_buckets = 2**_CUT_BITS
    value = F.col("indexed_performance").cast("double")
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    cut_points = indexed.groupBy("date").agg(
        F.percentile_approx(value, quantiles, 1_000).alias("cuts")
    )
    # Broadcast the cut points, which have one row per date. The loop is an unrolled binary search
    # that counts the cut points at or below each value.
    bucketed = indexed.join(F.broadcast(cut_points), "date")
    bucketed = bucketed.withColumns({"value": value, "passed": F.lit(0)})
    for bit in reversed(range(_CUT_BITS)):
        probe_index = F.col("passed") + 2**bit
        is_at_or_above_cut = F.element_at("cuts", probe_index) <= F.col("value")
        bucketed = bucketed.withColumn(
            "passed", F.when(is_at_or_above_cut, probe_index).otherwise(F.col("passed"))
        )
    percentile = 100 * (F.col("passed") + 0.5) / num_buckets
    return bucketed.select(*indexed.columns, percentile.alias("percentile"))
