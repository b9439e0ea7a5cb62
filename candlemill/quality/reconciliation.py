"""Reconcile stored bars against the latest vendor data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import ratio
from candlemill.operators.dense import pack_series
from candlemill.schemas import BAR_KEY
from candlemill.sources.deliveries import latest_deliveries
from candlemill.sources.vendor import get_deduplicated_bars


def find_mismatches(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare stored bars with their latest deliveries.

    Returns bars that are missing from either side or differ in close or volume.
    """
    stored = bars.withColumnsRenamed(
        {"close": "stored_close", "volume": "stored_volume"}
    )
    delivered = latest_deliveries(deliveries, "close", "volume").withColumnsRenamed(
        {"close": "delivered_close", "volume": "delivered_volume"}
    )
    mismatch_type = (
        F.when(F.col("stored_close").isNull(), "not_stored")
        .when(F.col("delivered_close").isNull(), "not_delivered")
        .when(F.col("stored_close") != F.col("delivered_close"), "close_differs")
        .when(
            ~F.col("stored_volume").eqNullSafe(F.col("delivered_volume")),
            "volume_differs",
        )
    )
    compared_columns = (
        "stored_close",
        "delivered_close",
        "stored_volume",
        "delivered_volume",
    )
    return (
        stored.join(delivered, list(BAR_KEY), "full")
        .select(*BAR_KEY, mismatch_type.alias("finding"), *compared_columns)
        .filter(F.col("finding").isNotNull())
    )


def find_restated_tickers(
    bars: DataFrame, downloads: DataFrame, tolerance: float = 0.005, min_days: int = 5
) -> DataFrame:
    """Find tickers whose closes from `get_latest_downloads` are rescaled relative to stored bars.

    Vendors rescale historical prices after a split or dividend. Upserting one rescaled year leaves
    a false jump at ``seam_date``, so the ``stale_bars`` before it must be downloaded again. The
    factor is a median, which makes it robust to isolated price corrections.
    """
    downloaded = get_deduplicated_bars(downloads).select(*BAR_KEY, "close")
    # Both sides are already partitioned by ticker. Adding date to the join key would shuffle them.
    stored = pack_series(bars, "close").toDF("ticker", "stored_dates", "stored_closes")
    date_position = F.nullifzero(F.array_position("stored_dates", F.col("date")))
    close = F.col("close")
    stored_close = F.element_at("stored_closes", F.col("place").cast("int"))
    return (
        downloaded.join(stored, "ticker")
        .withColumn("place", date_position)
        .filter((close > 0) & (stored_close > 0))
        .select(*BAR_KEY, "place", ratio(close, stored_close).alias("scale"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("common_days"),
            F.median("scale").alias("factor"),
            F.min("date").alias("seam_date"),
            (F.min("place") - 1).alias("stale_bars"),
        )
        .filter(F.col("common_days") >= min_days)
        .filter(~F.col("factor").between(1 - tolerance, 1 + tolerance))
    )
