"""Per-ticker technical signals: crossovers, wide-range bars, breakouts and reversals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import TICKS_PER_UNIT, from_ticks, ratio, ticks
from candlemill.functions.periods import DAYS_PER_YEAR
from candlemill.functions.windows import (
    ticker_window,
    earlier,
    expanding_window,
    trailing_mean_ticks,
    trailing_sum,
)
from candlemill.operators.ranking import median_by_position, with_position
from candlemill.sources.scratch import materialize


def _with_crossover(bars: DataFrame, short_period: int, long_period: int) -> DataFrame:
    window = ticker_window()
    has_full_window = F.row_number().over(window) >= long_period
    spread_sign = F.when(
        has_full_window, F.nullifzero(F.signum(F.col("short") - F.col("long")))
    )
    is_crossover = F.col("side") != F.last("side", ignorenulls=True).over(
        earlier(window)
    )
    direction = F.when(F.col("side") > 0, "bullish").otherwise("bearish")
    periods = {"short": short_period, "long": long_period}
    return (
        bars.withColumn("ticks", ticks(F.col("close")))
        .withColumns(
            {
                k: trailing_mean_ticks(F.col("ticks"), window, n)
                for k, n in periods.items()
            }
        )
        .withColumn("side", spread_sign)
        .withColumn("signal", F.when(is_crossover, direction))
    )


def detect_crossovers(
    bars: DataFrame, short_period: int = 7, long_period: int = 30
) -> DataFrame:
    """Detect bars where the short moving average crosses the long one.

    The long window must be full, and touching without crossing is not a signal.
    """
    return (
        _with_crossover(bars, short_period, long_period)
        .filter(F.col("signal").isNotNull())
        .select(
            "ticker",
            "date",
            "signal",
            "close",
            from_ticks(F.col("short")).alias(f"sma_{short_period}d"),
            from_ticks(F.col("long")).alias(f"sma_{long_period}d"),
        )
    )


def compute_crossover_forward_returns(
    bars: DataFrame,
    short_period: int = 7,
    long_period: int = 30,
    horizons: tuple[int, ...] = (7, 30, 90),
) -> DataFrame:
    """Compute forward return statistics and hit rate per crossover signal and horizon in bars."""
    forward_closes = F.array(
        *(
            F.struct(
                F.lit(n).alias("horizon"),
                F.lead("close", n).over(ticker_window()).alias("later"),
            )
            for n in horizons
        )
    )
    close = F.col("close")
    forward_close = F.col("later")
    forward_return = F.col("outcome")
    returns = materialize(
        _with_crossover(bars, short_period, long_period)
        .withColumn("later_closes", forward_closes)
        .filter(F.col("signal").isNotNull())
        .select("signal", "close", F.inline("later_closes"))
        .filter((close > 0) & (forward_close > 0))
        .select(
            "signal",
            "horizon",
            (ratio(forward_close - close, close) * 100).alias("outcome"),
        )
    )
    is_hit = F.when(F.col("signal") == "bullish", forward_return > 0).otherwise(
        forward_return < 0
    )
    return (
        with_position(returns, ["signal", "horizon"], [forward_return])
        .groupBy("signal", "horizon")
        .agg(
            F.count("*").alias("outcome_count"),
            F.avg(forward_return).alias("mean_return_pct"),
            median_by_position(forward_return).alias("median_return_pct"),
            F.avg(is_hit.cast("int")).alias("hit_rate"),
        )
    )


def detect_wide_range_bars(
    bars: DataFrame, window_size: int = 30, factor: int = 3
) -> DataFrame:
    """Detect bars whose range is at least ``factor`` times the trailing mean range.

    The mean covers the previous ``window_size`` valid bars, meaning those with ``high >= low``.
    """
    range_ticks = F.col("width")
    total = F.col("total")
    preceding_total = (
        trailing_sum(range_ticks, ticker_window(), window_size + 1) - range_ticks
    )
    return (
        bars.filter(F.col("high") >= F.col("low"))
        .withColumn("intraday_range", F.col("high") - F.col("low"))
        .withColumn("width", ticks(F.col("intraday_range")))
        .withColumn(
            "total",
            F.when(F.row_number().over(ticker_window()) > window_size, preceding_total),
        )
        .filter((total > 0) & (range_ticks * window_size >= factor * total))
        .select(
            "ticker",
            "date",
            "intraday_range",
            (total / (window_size * TICKS_PER_UNIT)).alias("baseline_range"),
            (range_ticks * window_size / total).alias("range_ratio"),
        )
    )


def detect_breakouts(bars: DataFrame, lookback_days: int = DAYS_PER_YEAR) -> DataFrame:
    """Detect closes above the highest or below the lowest close of the prior ``lookback_days``.

    A ticker needs at least ``lookback_days`` of history to produce a signal.

    A sliding maximum would rescan the whole lookback for every bar. Instead, the series is split
    into blocks of ``lookback_days``. A bar's lookback is the current block before its offset plus
    the previous block from that offset onward, so both parts can use a running maximum.
    """
    age_days = F.datediff(
        "date", F.first("date").over(expanding_window(ticker_window()))
    )
    replicated_bars = (
        bars.select("ticker", "date", "close", age_days.alias("age"))
        .withColumn("is_own", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn(
            "block",
            F.floor(F.col("age") / lookback_days) + (~F.col("is_own")).cast("int"),
        )
        .withColumn("offset", F.col("age") % lookback_days)
        .filter(F.col("block") > 0)
    )
    block_window = Window.partitionBy("ticker", "block")
    current_block_window = earlier(block_window.orderBy("offset"))
    previous_block_window = expanding_window(
        block_window.orderBy(F.desc("offset"), "is_own")
    )

    def get_lookback_max(value: Column) -> Column:
        dated_value = F.struct(value.alias("value"), "date")
        return F.greatest(
            F.max(F.when(F.col("is_own"), dated_value)).over(current_block_window),
            F.max(F.when(~F.col("is_own"), dated_value)).over(previous_block_window),
        )

    close = F.col("close")
    is_high = close > F.col("top.value")
    is_low = -close > F.col("bottom.value")

    def select_by_direction(high: Column | str, low: Column | str) -> Column:
        return F.when(is_high, high).otherwise(low)

    return (
        replicated_bars.withColumns(
            {"top": get_lookback_max(close), "bottom": get_lookback_max(-close)}
        )
        .filter(F.col("is_own") & (is_high | is_low))
        .select(
            "ticker",
            "date",
            select_by_direction("high", "low").alias("direction"),
            "close",
            select_by_direction(F.col("top.value"), -F.col("bottom.value")).alias(
                "previous_extreme"
            ),
            select_by_direction(F.col("top.date"), F.col("bottom.date")).alias(
                "previous_extreme_date"
            ),
        )
    )


def detect_reversals(bars: DataFrame, threshold_pct: int = 10) -> DataFrame:
    """Detect alternating peaks and troughs followed by a reversal of at least ``threshold_pct``.

    Each pivot depends on the previous one, so this folds over each ticker's positive closes in
    date order, assuming an initial uptrend.
    """

    def build_state(trend: Column, candidate: Column, pivots: Column) -> Column:
        return F.struct(
            trend.alias("trend"), candidate.alias("candidate"), pivots.alias("points")
        )

    def update_state(state: Column, bar: Column) -> Column:
        trend = state["trend"]
        candidate = state["candidate"]
        pivots = state["points"]
        trend_move = trend * (bar["ticks"] - candidate["ticks"])
        confirmed_date = bar["date"].alias("confirmed")
        pivot = F.struct(trend.alias("trend"), candidate.alias("at"), confirmed_date)
        return (
            F.when(trend_move > 0, build_state(trend, bar, pivots))
            .when(
                -100 * trend_move >= threshold_pct * candidate["ticks"],
                build_state(-trend, bar, F.concat(pivots, F.array(pivot))),
            )
            .otherwise(state)
        )

    empty_pivots = F.array().cast(
        "array<struct<trend: int, at: struct<date: date, ticks: bigint>, confirmed: date>>"
    )
    final_state = F.aggregate(
        "series", build_state(F.lit(1), F.get("series", 0), empty_pivots), update_state
    )
    series = F.collect_list(F.struct("date", ticks(F.col("close")).alias("ticks")))
    return (
        bars.filter(F.col("close") > 0)
        .groupBy("ticker")
        .agg(F.sort_array(series).alias("series"))
        .select("ticker", F.inline(final_state["points"]))
        .select(
            "ticker",
            "at.date",
            F.when(F.col("trend") > 0, "peak").otherwise("trough").alias("kind"),
            from_ticks(F.col("at.ticks")).alias("close"),
            F.col("confirmed").alias("confirmed_date"),
        )
    )
