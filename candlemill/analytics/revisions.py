"""Point-in-time views of the data, reconstructed from the download log."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.windows import expanding_window
from candlemill.models.performance import growth_sort_order, indexed_performance
from candlemill.operators.groups import GROUP_SIZE
from candlemill.operators.ranking import POSITION, RANK, with_rank
from candlemill.operators.rows import last_per_key
from candlemill.operators.series import SeriesScanner, apply_over_series
from candlemill.schemas import BAR_KEY, VALUE_COLUMNS
from candlemill.sources.deliveries import (
    DELIVERY_ORDER,
    fetch_day,
    first_and_last_bar_aggs,
    valid_deliveries,
)
from candlemill.sources.scratch import materialize


def _select_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    return valid_deliveries(deliveries).select(
        *BAR_KEY, *DELIVERY_ORDER, *VALUE_COLUMNS
    )


def get_latest_bars(deliveries: DataFrame) -> DataFrame:
    """Return each bar's latest delivery, preserving nulls, and its distinct delivery count."""
    latest = last_per_key(
        _select_valid_deliveries(deliveries).distinct(),
        BAR_KEY,
        DELIVERY_ORDER,
        deliveries=F.count("*"),
    )
    return latest.withColumn(
        "adjusted_close", F.coalesce("adjusted_close", "close")
    ).select("date", "ticker", *VALUE_COLUMNS, "fetched_at", "deliveries")


def build_bar_version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per bar, collapsing consecutive deliveries with equal values.

    A bar that is polled all day can have any number of deliveries; `apply_over_series` splits
    these skewed keys.
    """

    def flag_version_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        values = F.struct(*VALUE_COLUMNS)
        return df.withColumns(
            {
                "starts_version": ~values.eqNullSafe(F.lag(values).over(window)),
                "from_here_on": F.col(GROUP_SIZE) - F.col(POSITION) + 1,
            }
        )

    def close_validity_intervals(
        version_starts: DataFrame, window: WindowSpec
    ) -> DataFrame:
        return version_starts.withColumns(
            {
                "deliveries": F.col("from_here_on")
                - F.lead("from_here_on", 1, 0).over(window),
                "valid_to": F.lead("fetched_at").over(window),
            }
        )

    def build_versions(df: DataFrame, scanner: SeriesScanner) -> DataFrame:
        flagged = scanner.scan(
            df.distinct(), DELIVERY_ORDER, flag_version_starts, before=1
        )
        version_starts = flagged.filter("starts_version").drop(POSITION, GROUP_SIZE)
        return scanner.scan(
            version_starts, DELIVERY_ORDER, close_validity_intervals, after=1
        )

    return apply_over_series(
        _select_valid_deliveries(deliveries), BAR_KEY, build_versions
    ).select(
        *BAR_KEY,
        F.col(POSITION).alias("version_no"),
        *VALUE_COLUMNS,
        "deliveries",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def build_point_in_time_leaderboards(deliveries: DataFrame) -> DataFrame:
    """Build the leaderboard as of the end of each download day.

    The log is read once rather than once per day. It is aggregated to each ticker's first and last
    bar per download day, and running aggregates give the ticker's state as of each day.
    """
    fetch_day_window = Window.partitionBy("ticker").orderBy("fetch_day")
    snapshots = materialize(
        valid_deliveries(deliveries)
        .groupBy("ticker", fetch_day().alias("fetch_day"))
        .agg(*first_and_last_bar_aggs())
        .withColumns(
            {
                name: F.max(name).over(expanding_window(fetch_day_window))
                for name in ("first", "last")
            }
        )
        .select(
            "ticker",
            "last.date",
            "last.close",
            F.col("first.close").alias("anchor_close"),
            "fetch_day",
            F.lead("fetch_day").over(fetch_day_window).alias("next_fetch_day"),
        )
    )
    # One row per download day is small enough for a single-partition window and a broadcast join.
    latest_dates = (
        snapshots.groupBy(F.col("fetch_day").alias("known_on"))
        .agg(F.max("date").alias("date"))
        .withColumn(
            "date", F.max("date").over(expanding_window(Window.orderBy("known_on")))
        )
    )
    known_on = F.col("known_on")
    next_fetch_day = F.col("next_fetch_day")
    entries = (
        snapshots.join(F.broadcast(latest_dates), "date")
        .filter(
            (known_on >= F.col("fetch_day"))
            & (next_fetch_day.isNull() | (known_on < next_fetch_day))
        )
        .select("known_on", "ticker", "date", "close", "anchor_close")
    )
    return with_rank(entries, ["known_on"], growth_sort_order()).select(
        *entries.columns, indexed_performance(), F.col(RANK).alias("performance_rank")
    )
