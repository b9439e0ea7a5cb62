"""Plausibility checks for bars: row-level validation rules and price spike detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import TICKS_PER_UNIT, ticks, integer_divide
from candlemill.functions.windows import ticker_window


def _rules() -> dict[str, Column]:
    high, low = F.col("high"), F.col("low")

    def is_outside_range(name: str) -> Column:
        return (low <= high) & ~F.col(name).between(low, high)

    return {
        "null_close": F.col("close").isNull(),
        "null_volume": F.col("volume").isNull(),
        "nonpositive_price": F.least("open", "high", "low", "close") <= 0,
        "negative_volume": F.col("volume") < 0,
        "high_below_low": high < low,
        "open_outside_range": is_outside_range("open"),
        "close_outside_range": is_outside_range("close"),
        "closed_day": ~F.col("is_open"),
    }


def find_rule_violations(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per stored bar and violated rule. Comparisons with null are not violations."""
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in _rules().items())
    )
    # The calendar has one row per day, so it is small enough to broadcast.
    return (
        prices.join(F.broadcast(calendar), "date", "left")
        .select("id", F.explode(violated_rules).alias("rule_name"), "date", "ticker")
        .filter(F.col("rule_name").isNotNull())
    )


def detect_price_spikes(
    bars: DataFrame, radius: int = 5, min_bars: int = 5, factor: int = 2
) -> DataFrame:
    """Return closes more than ``factor`` times above or below the centered rolling median.

    The median tracks a lasting shift such as a split, but not a one-off misplaced decimal point.
    """
    centered_window = ticker_window().rowsBetween(-radius, radius)
    window_closes = F.col("near")
    window_size = F.size("near")
    twice_median = (
        window_closes[integer_divide(window_size - 1, 2)]
        + window_closes[integer_divide(window_size, 2)]
    )
    twice_close = 2 * F.col("ticks")
    direction = F.when(twice_close > factor * twice_median, "high").when(
        factor * twice_close < twice_median, "low"
    )
    median = twice_median.cast("decimal(15,0)") / (2 * TICKS_PER_UNIT)
    return (
        bars.withColumn("ticks", ticks(F.col("close")))
        .withColumn("near", F.collect_list("ticks").over(centered_window))
        # Filter before sorting: nearly all windows have too narrow a range to contain a spike.
        .filter(
            (window_size >= min_bars)
            & (F.array_max(window_closes) > factor * F.array_min(window_closes))
        )
        .withColumn("near", F.sort_array(window_closes))
        .filter((twice_median > 0) & direction.isNotNull())
        .select(
            "ticker",
            "date",
            "close",
            median.cast("decimal(15,5)").alias("local_median"),
            direction.alias("direction"),
        )
    )
