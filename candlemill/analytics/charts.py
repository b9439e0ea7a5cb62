"""Time series for the dashboard charts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.windows import expanding_window
from candlemill.models.performance import indexed_performance
from candlemill.operators.dense import pack_series

# The selectable ranges of each chart, in calendar months; None means all time.
Ranges = Mapping[str, int | None]
CLOSE_RANGE_MONTHS: Ranges = {"1M": 1, "3M": 3, "6M": 6, "1Y": 12, "ALL": None}
PERFORMANCE_RANGE_MONTHS: Ranges = {"1Y": 12, "2Y": 24, "ALL": None}


def _explode_ranges(df: DataFrame, ranges: Ranges, as_of: Column) -> DataFrame:
    """Repeat each row per range, adding ``range_name`` and the exclusive bound ``starts_after``."""

    def range_struct(name: str, months: int | None) -> Column:
        start = (
            F.lit(None).cast("date")
            if months is None
            else F.add_months("as_of", -months)
        )
        return F.struct(F.lit(name).alias("range_name"), start.alias("starts_after"))

    range_structs = F.array(
        *(range_struct(name, months) for name, months in ranges.items())
    )
    return df.withColumn("as_of", as_of).select(*df.columns, F.inline(range_structs))


def _is_in_range(date: Column) -> Column:
    return F.col("starts_after").isNull() | (date > F.col("starts_after"))


def _decimal_sum(col_name: str) -> Column:
    """Sum a column as decimal, since a sum of 64-bit volumes can overflow a bigint."""
    return F.sum(F.col(col_name).cast("decimal(28,0)"))


def build_close_series(
    bars: DataFrame, as_of: Column, ranges: Ranges = CLOSE_RANGE_MONTHS
) -> DataFrame:
    """Return dates and closes as parallel arrays for each range and ticker.

    The full history is packed into arrays once, and each range is sliced from the end.
    """
    bar_count = F.col("bar_count").cast("int")
    return (
        _explode_ranges(pack_series(bars, "close"), ranges, as_of)
        .withColumn("bar_count", F.size(F.filter("date", _is_in_range)).cast("bigint"))
        .filter(bar_count > 0)
        .select(
            "range_name",
            "ticker",
            "bar_count",
            F.slice("date", -bar_count, bar_count).alias("dates"),
            F.slice("close", -bar_count, bar_count).alias("closes"),
        )
    )


def build_rebased_series(
    bars: DataFrame, as_of: Column, ranges: Ranges = PERFORMANCE_RANGE_MONTHS
) -> DataFrame:
    """Rebase closes to 100 at each ticker's first bar in each range."""
    window = expanding_window(
        Window.partitionBy("ticker", "range_name").orderBy("date")
    )
    anchor_cols = {
        f"anchor_{name}": F.first(name).over(window) for name in ("date", "close")
    }
    return (
        _explode_ranges(bars, ranges, as_of)
        .filter(_is_in_range(F.col("date")))
        .withColumns(anchor_cols)
        .select("range_name", "ticker", "date", *anchor_cols, indexed_performance())
    )


def compute_volume_shares(bars: DataFrame) -> DataFrame:
    """Compute each bar's share of its date's total volume, treating null volume as 0."""
    volumes = bars.select("ticker", "date", F.zeroifnull("volume").alias("volume"))
    daily_totals = volumes.groupBy("date").agg(
        _decimal_sum("volume").alias("total_volume")
    )
    total = F.col("total_volume").cast("double")
    share = F.when(total > 0, F.col("volume") / total).alias("volume_share")
    # The totals have only one row per date, so they are safe to broadcast.
    return volumes.join(F.broadcast(daily_totals), "date").select(
        *volumes.columns, "total_volume", share
    )


def resample_bars(
    bars: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to coarser grains. Nulls are skipped; weeks start on Monday."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grains
    )
    return (
        bars.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "ticker", "period_start")
        .agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias(
                "open"
            ),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            _decimal_sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )
