"""Rescale a ticker's stored history to match its restated download.

After a split or dividend the vendor adjusts historical prices. A refresh fetches only one year and
would leave a false price jump at the start of that window, so run this before the refresh.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import (
    MAX_TICKS,
    from_ticks,
    ratio_sort_key,
    ticks,
    rounded_divide_decimal,
)
from candlemill.functions.text import canonical_ticker
from candlemill.models.staging import daily_bars
from candlemill.plans.build import build
from candlemill.plans.load import utc_now
from candlemill.plans.refresh import REFRESH_YEARS
from candlemill.plans.warehouse import Warehouse
from candlemill.quality.reconciliation import find_restated_tickers
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, VALUE_COLUMNS
from candlemill.sources.landing_folder import run_time_column
from candlemill.sources.scratch import materialize
from candlemill.sources.vendor import get_deduplicated_bars, get_latest_downloads

# Scale factors have six decimal places and are computed as integer millionths.
_MILLION = 10**6


def repair_restated(
    frames: DataFrame, warehouse: Warehouse, years: int = REFRESH_YEARS
) -> DataFrame:
    """Upsert the downloads of restated tickers, rescale their other bars, and rebuild the models.

    Returns those tickers' stored bars with their ``action``, ``factor`` and ``old_close``.
    Downloaded and rescaled bars are written in a single commit. The table then matches the
    download, so a repeated or resumed repair finds nothing to rescale and only rebuilds.
    """
    table = warehouse.price_table
    downloads = materialize(get_latest_downloads(frames, years=years))
    restated = find_restated_tickers(daily_bars(table.prices_with_id()), downloads)
    restated = materialize(restated.select(F.col("ticker").alias("restated")))

    def filter_restated(df: DataFrame) -> DataFrame:
        return df.join(
            restated, canonical_ticker("ticker") == F.col("restated"), "left_semi"
        )

    new_bars = get_deduplicated_bars(filter_restated(downloads))
    factors = _compute_scale_factors(
        daily_bars(filter_restated(table.prices_with_id()), as_series=False), new_bars
    )
    repaired = materialize(
        _repair_bars(filter_restated(table.read()), new_bars, factors)
    )
    table.upsert(repaired)
    build(table.prices(), warehouse.models, warehouse.report("build"))
    changes = repaired.select(*BAR_KEY, "action", "factor", "old_close")
    return table.prices().select(*BAR_COLUMNS).join(changes, ["date", "ticker"])


def _compute_scale_factors(stored_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Compute the exact median ratio of new to old close per ``symbol``, in ``millionths``."""
    new_close = F.col("new.close")
    old_close = F.col("old.close")
    matched_bars = (
        new_bars.alias("new")
        .join(stored_bars.alias("old"), list(BAR_KEY))
        .filter((new_close > 0) & (old_close > 0))
    )
    ratio = F.struct(
        ratio_sort_key(new_close, old_close),
        _to_decimal_ticks(new_close).alias("new"),
        _to_decimal_ticks(old_close).alias("old"),
    )
    # Array size is bounded by the number of days in a download.
    ratios = matched_bars.groupBy("ticker").agg(
        F.sort_array(F.collect_list(ratio)).alias("ratios")
    )
    lower, upper = (
        F.col("ratios")[F.shiftright(F.size("ratios") - n, 1)] for n in (1, 0)
    )
    sum_numerator = lower["new"] * upper["old"] + upper["new"] * lower["old"]
    millionths = rounded_divide_decimal(
        sum_numerator * (_MILLION // 2), lower["old"] * upper["old"]
    )
    return ratios.select(
        F.col("ticker").alias("symbol"),
        millionths.cast("decimal(21,0)").alias("millionths"),
    )


def _repair_bars(
    stored_bars: DataFrame, new_bars: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return price table rows with downloaded or rescaled values for each stored ticker variant."""
    is_downloaded = F.col("download").isNotNull()
    now = run_time_column(utc_now())

    def repair_value(name: str) -> Column:
        fallback = _rescale_price(F.col(name)) if name in PRICE_COLUMNS else F.col(name)
        return F.when(is_downloaded, F.col("download")[name]).otherwise(fallback)

    # Like a loaded CSV line, a downloaded bar must take precedence over rows from earlier runs.
    placeholders = (
        F.lit(0).cast("bigint").alias(name) for name in ("line_no", "file_id")
    )
    origin = F.struct(
        now.alias("batch_ts"), F.lit("").alias("file_name"), *placeholders
    )
    downloads = new_bars.select("ticker", "date", F.struct(*VALUE_COLUMNS))
    return (
        stored_bars.withColumn("symbol", canonical_ticker("ticker"))
        .join(downloads.toDF("symbol", "date", "download"), ["symbol", "date"], "full")
        .join(factors, "symbol")
        .withColumns(
            {
                **{name: repair_value(name) for name in VALUE_COLUMNS},
                "ticker": F.coalesce("ticker", "symbol"),
                "ingested_at": now,
                "origin": F.greatest("origin", F.when(is_downloaded, origin)),
                "action": F.when(is_downloaded, "downloaded").otherwise("rescaled"),
                "factor": (F.col("millionths") * (Decimal(1) / _MILLION)).cast(
                    "decimal(26,6)"
                ),
                "old_close": F.col("close"),
            }
        )
        .withColumn("adjusted_close", F.coalesce("adjusted_close", "close"))
    )


def _rescale_price(price: Column) -> Column:
    scaled = rounded_divide_decimal(
        _to_decimal_ticks(price) * F.col("millionths"), _MILLION
    )
    return from_ticks(F.when(F.abs(scaled) <= MAX_TICKS, scaled))


def _to_decimal_ticks(price: Column) -> Column:
    return ticks(price).cast("decimal(14,0)")
