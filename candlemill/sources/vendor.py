"""Parse bars from vendor responses.

A response, or *frame*, is a small columnar table: one array of timestamps and one named array of
values per metric. Names vary in case and spelling, and any metric may be missing. Each frame is
cleaned within a single row, which avoids exploding and regrouping its bars.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.coercion import (
    leading_date,
    price_from_double,
    volume_from_double,
)
from candlemill.functions.periods import HISTORY_YEARS, in_years_before
from candlemill.functions.text import first_match_position, snake_case
from candlemill.operators.rows import with_columns_once
from candlemill.schemas import (
    ADJUSTED_CLOSE_NAMES,
    BAR_COLUMNS,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
)

# A row is a valid bar only if at least one of these columns is non-null.
_OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")


def get_latest_downloads(
    frames: DataFrame, tickers: DataFrame | None = None, years: int = HISTORY_YEARS
) -> DataFrame:
    """Return one row per upper-cased ticker with the ``bars`` of its latest valid frame.

    If ``tickers`` is given, only those are included. Frames that failed or have missing or
    unparseable timestamps are skipped. Bars are typed, sorted by date and limited to ``years``
    before the fetch date. The fetch date itself is excluded because its bar may be incomplete.
    The ``frames``, ``unusable_frames`` and ``dropped_rows`` columns are counts.
    """
    frames = frames.withColumn("ticker", F.upper("ticker"))
    if tickers is not None:
        frames = frames.join(tickers, "ticker", "left_semi")
    recency = F.when(F.col("is_usable"), F.struct("fetched_at", "frame_id"))
    latest_df = (
        frames.withColumn("is_usable", _is_valid_frame())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("frames"),
            F.count_if(~F.col("is_usable")).alias("unusable_frames"),
            F.max_by(F.struct("fetched_at", "bar_times", "series"), recency).alias(
                "frame"
            ),
        )
        .select(
            "*",
            "frame.*",
            F.transform("frame.series.metric", snake_case).alias("metrics"),
        )
    )
    bars = F.filter(
        "rows", lambda row: F.greatest(*(row[c].isNotNull() for c in _OHLCV_COLUMNS))
    )
    return (
        with_columns_once(latest_df, {"rows": _parse_frame_rows(years)})
        .withColumn("bars", bars)
        .withColumn("dropped_rows", F.size("rows") - F.size("bars"))
        .select("ticker", "frames", "unusable_frames", "dropped_rows", "bars")
    )


def explode_bars(downloads: DataFrame) -> DataFrame:
    """Return one row per bar with its ``position`` in the frame, preserving duplicate dates."""
    return downloads.select("ticker", F.inline("bars")).select(*BAR_COLUMNS, "position")


def get_deduplicated_bars(downloads: DataFrame) -> DataFrame:
    """Return the last bar with a non-null close per ticker and date, as a load would store it."""
    bars = explode_bars(downloads).filter(F.col("close").isNotNull())
    last_values = (F.max_by(name, "position").alias(name) for name in VALUE_COLUMNS)
    return bars.groupBy("ticker", "date").agg(*last_values)


def build_ingest_report(
    downloads: DataFrame, expected_tickers: DataFrame | None = None
) -> DataFrame:
    """Report frames, failures, kept and dropped rows and date range, per ticker and in total.

    Each of the ``expected_tickers`` gets a row even if the vendor returned no response for it.
    """
    ticker_stats = downloads.withColumns(
        {
            "kept_rows": F.size("bars"),
            "first_date": F.array_min("bars.date"),
            "last_date": F.array_max("bars.date"),
        }
    ).drop("bars")
    # A rollup over empty input has no grand total, so always add a row with a null ticker.
    placeholder_df = downloads.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("ticker")
    )
    if expected_tickers is not None:
        placeholder_df = placeholder_df.union(expected_tickers)
    count_columns = ("frames", "unusable_frames", "kept_rows", "dropped_rows")
    return (
        ticker_stats.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("ticker")
        .agg(
            (F.grouping("ticker") == 1).alias("is_total"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(F.col("is_total") | F.col("ticker").isNotNull())
        .fillna({"ticker": "ALL"})
        .select("is_total", "ticker", *count_columns, "first_date", "last_date")
    )


def _is_valid_frame() -> Column:
    times = F.col("bar_times")
    all_parseable = F.forall(times, lambda time: leading_date(time).isNotNull())
    return (
        F.col("failure").isNull()
        & times.isNotNull()
        & (F.size(times) > 0)
        & all_parseable
    )


def _get_series_values(name: str) -> Column:
    """Return the values of the frame's first series matching a bar column, or an empty array."""
    aliases = ADJUSTED_CLOSE_NAMES if name == "adjusted_close" else (name,)
    values = F.try_element_at(
        "series", first_match_position(F.col("metrics"), aliases)
    )["cells"]
    return F.coalesce(values, F.array()).alias(name)


def _parse_frame_rows(years: int) -> Column:
    def parse_row(raw_row: Column, position: Column) -> Column:
        return F.struct(
            leading_date(raw_row["bar_times"]).alias("date"),
            position.alias("position"),
            *(price_from_double(raw_row[name]).alias(name) for name in PRICE_COLUMNS),
            volume_from_double(raw_row["volume"]).alias("volume"),
        )

    fetch_date = F.col("fetched_at").cast("date")
    rows = F.transform(
        F.arrays_zip("bar_times", *map(_get_series_values, VALUE_COLUMNS)), parse_row
    )
    recent_rows = F.filter(
        rows, lambda row: in_years_before(row["date"], fetch_date, years)
    )
    return F.coalesce(F.sort_array(recent_rows), F.array())
