"""Incrementally update the marts with new, late-arriving and corrected bars.

Each stored close records its delivery, so the latest delivery wins regardless of arrival order.
An update commits the marts first and the inputs used for change detection last. If it crashes in
between, a retry detects the same changes, which is safe because the writes are idempotent.
"""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.windows import ticker_window, expanding_window
from candlemill.models.performance import (
    ANCHOR_SCHEMA,
    PERFORMANCE_SCHEMA,
    anchors,
    compute_performance,
    ranked_closes,
    with_performance,
)
from candlemill.models.rolling import (
    MovingAverages,
    RollingMart,
    Volatility,
    with_measures,
)
from candlemill.models.staging import repartition_by_ticker
from candlemill.schemas import BAR_KEY, INPUT_SCHEMAS, PRICE
from candlemill.session import run_concurrently, task_count
from candlemill.settings import LISTED_TICKERS
from candlemill.sources.deliveries import (
    DELIVERY_ORDER,
    latest_deliveries,
    valid_deliveries,
)
from candlemill.sources.partitioned import KeyedTable, create_bar_table
from candlemill.sources.scratch import Materialize, materialize

CLOSES_SCHEMA = f"date date, ticker string, close {PRICE}, fetched_at timestamp_ntz, delivery_id bigint"

_CLOSES_COLUMNS = ("date", "ticker", "close")
# Two full quarters plus the current one cover more trading days than the longest window.
_RECENT_QUARTERS = 3


class FirstDates:
    """Tracks each ticker's earliest stored date for partition pruning."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "ticker string, date date"
        precedence = -F.unix_date("date")
        self._table = KeyedTable(spark, path, schema, ["ticker"], precedence=precedence)

    def note(self, bars: DataFrame) -> None:
        """Record first dates before the bars are stored. Too early a date only costs a scan."""
        first_dates = bars.groupBy("ticker").agg(F.min("date").alias("date"))
        known = self._table.read().toDF("known_ticker", "known_date")
        is_known = [
            F.col("ticker") == F.col("known_ticker"),
            F.col("date") >= F.col("known_date"),
        ]
        self._table.upsert(first_dates.join(known, is_known, "left_anti"))

    def read(self) -> DataFrame:
        """Return each ``ticker`` with its first ``date``."""
        return self._table.read()


def read_ticker_histories(
    table: KeyedTable, first_dates: DataFrame, partitions: Sequence[str]
) -> DataFrame:
    """Read selected tickers from ``partitions``, given each ``ticker`` with its first ``date``.

    Partitions before the earliest of those dates are pruned. For a small set of tickers, the
    filter is pushed down so that only the pages containing them are read.
    """
    limit = LISTED_TICKERS.of(table.spark)
    earliest = (
        first_dates.select("ticker", table.partition)
        .orderBy("date")
        .limit(limit + 1)
        .collect()
    )
    df = table.read(part for part in partitions if earliest and part >= earliest[0][1])
    if len(earliest) <= limit:
        return df.filter(F.col("ticker").isin([row.ticker for row in earliest]))
    return df.join(first_dates, "ticker", "left_semi")


def merge_changes_with_history(
    table: KeyedTable,
    first_dates: DataFrame,
    changes: DataFrame,
    reach: int,
    precedence: Sequence[str] = (),
    materialize_fn: Materialize = materialize,
) -> DataFrame:
    """Merge changes with enough of their tickers' stored history to recompute affected rows.

    Most tickers change only on their latest dates and need only recent partitions. Older
    partitions are read for tickers with fewer than ``reach`` recent rows before their first
    change, provided `FirstDates` shows that they have older rows.

    A change replaces the stored row for its date, unless that row has higher ``precedence``.
    ``is_affected`` flags each applied change and the ``reach`` rows after it.
    """

    def mark_unchanged(df: DataFrame) -> DataFrame:
        return df.select(*changes.columns, F.lit(False).alias("is_change"))

    window = Window.partitionBy("ticker").orderBy("date", *precedence, "is_change")
    partitions = table.partitions()
    recent = table.read(partitions[-_RECENT_QUARTERS:]).join(
        changes, "ticker", "left_semi"
    )
    df = mark_unchanged(recent).union(changes.select("*", F.lit(True)))
    if older := partitions[:-_RECENT_QUARTERS]:
        # Use reach + 1 because the row before a change may be the one it replaces.
        needs_history = F.col("is_change") & (F.row_number().over(window) <= reach + 1)
        short_lookback = df.withColumn("is_cold", needs_history).filter("is_cold")
        start_dates = first_dates.filter(table.partition <= older[-1]).join(
            short_lookback, "ticker", "left_semi"
        )
        df = df.union(
            mark_unchanged(
                read_ticker_histories(table, materialize_fn(start_dates), older)
            )
        )

    last_change = F.max(F.when(F.col("is_change"), F.col("row"))).over(
        expanding_window(ticker_window())
    )
    return (
        df.repartition(task_count(table.spark), "ticker")
        .withColumn(
            "is_replaced", F.lead("date").over(window).eqNullSafe(F.col("date"))
        )
        .filter(~F.col("is_replaced"))
        .withColumn("row", F.row_number().over(ticker_window()))
        .select(
            *changes.columns, (F.col("row") - last_change <= reach).alias("is_affected")
        )
    )


def detect_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or changed incoming rows, with ``change_type`` set to insert or update."""
    value_cols = [name for name in incoming.columns if name not in BAR_KEY]
    before = stored.select(*BAR_KEY, F.struct(*value_cols).alias("before"))
    change_type = F.when(F.col("before").isNull(), "insert").otherwise("update")
    return (
        incoming.join(before, list(BAR_KEY), "left")
        .filter(~F.struct(*value_cols).eqNullSafe(F.col("before")))
        .select("date", "ticker", change_type.alias("change_type"), *value_cols)
    )


def _filter_newer_deliveries(
    closes: KeyedTable, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each bar's latest delivery if newer than stored, and those that change the close."""
    latest = latest_deliveries(deliveries, "close")
    delivery = F.struct(*DELIVERY_ORDER)
    stored = closes.read(closes.partitions_of(valid_deliveries(deliveries))).select(
        *BAR_KEY,
        delivery.alias("stored_delivery"),
        F.col("close").alias("stored_close"),
    )
    # A bar not sourced from a delivery has null delivery fields, which sort before any delivery.
    is_newer = F.coalesce(delivery > F.col("stored_delivery"), F.lit(True))
    newer = materialize(latest.join(stored, list(BAR_KEY), "left").filter(is_newer))
    changes = newer.filter(~F.col("close").eqNullSafe(F.col("stored_close")))
    return newer, changes.select(*_CLOSES_COLUMNS)


def apply_new_files(
    spark: SparkSession,
    log_path: str,
    checkpoint_path: str,
    apply: Callable[[DataFrame], object],
) -> int:
    """Call ``apply`` on the deliveries in unprocessed log files and return the file count.

    The log is a Parquet file or a directory of them. A rewritten file counts as new.
    """
    checkpoint = KeyedTable(
        spark, checkpoint_path, "file_path string, stamp string", ["file_path"]
    )
    # This reads only file metadata, not the contents.
    files = spark.read.load(log_path, "binaryFile", recursiveFileLookup=True).select(
        F.col("path").alias("file_path"),
        F.concat_ws(" ", "length", F.unix_micros("modificationTime")).alias("stamp"),
    )
    new_files = materialize(files.subtract(checkpoint.read()))
    if paths := [file.file_path for file in new_files.collect()]:
        apply(spark.read.schema(INPUT_SCHEMAS["bar_deliveries"]).parquet(*paths))
        checkpoint.upsert(new_files)
    return len(paths)


class RollingMarts:
    """Maintains closes, one per ticker and date, and the rolling-window marts derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        marts: Mapping[str, RollingMart] | None = None,
    ):
        self._spark = spark
        self._marts = marts or {
            "moving_averages": MovingAverages(),
            "volatility": Volatility(),
        }
        self.closes = create_bar_table(
            spark, f"{root}/closes", CLOSES_SCHEMA, gather=False
        )
        self.first_dates = FirstDates(spark, f"{root}/first_dates")
        self.tables = {
            name: create_bar_table(spark, f"{root}/{name}", mart.schema, gather=False)
            for name, mart in self._marts.items()
        }

    def is_built(self) -> bool:
        """Return whether a `rebuild` has ever completed."""
        return all(table.exists() for table in self.tables.values())

    def rebuild(self, bars: DataFrame) -> None:
        """Fully refresh the closes and every mart from ``bars``."""
        self.closes.replace(bars)
        closes = repartition_by_ticker(self.closes.read().select(*_CLOSES_COLUMNS))

        def write_mart(name: str) -> None:
            mart = self._marts[name]
            self.tables[name].replace(
                mart.finish(mart.add_measures(closes, ticker_window()))
            )

        self.first_dates.note(self.closes.read())
        run_concurrently(
            self._spark, *(functools.partial(write_mart, name) for name in self._marts)
        )

    def update(self, deliveries: DataFrame) -> dict[str, DataFrame]:
        """Apply each bar's latest delivery and return the `detect_changes` result per mart."""
        newer, changes = _filter_newer_deliveries(self.closes, deliveries)
        lookback = max(mart.reach for mart in self._marts.values())
        history = merge_changes_with_history(
            self.closes, self.first_dates.read(), changes, lookback
        )
        measures = with_measures(history, ticker_window(), self._marts.values())
        affected = materialize(measures.filter("is_affected"))
        partitions = self.closes.partitions_of(affected)

        def upsert_mart(name: str) -> DataFrame:
            table = self.tables[name]
            recomputed = self._marts[name].finish(affected)
            before = table.read(partitions)
            table.upsert(recomputed)
            return detect_changes(recomputed, before)

        upserts = (functools.partial(upsert_mart, name) for name in self._marts)
        _, *updates = run_concurrently(
            self._spark, lambda: self.first_dates.note(changes), *upserts
        )
        self.closes.upsert(newer)
        return dict(zip(self._marts, updates, strict=True))


class PerformanceMart:
    """Maintains closes, one per ticker and date, their anchors and the performance mart."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.closes = create_bar_table(
            spark, f"{root}/closes", CLOSES_SCHEMA, gather=False
        )
        self.table = create_bar_table(
            spark, f"{root}/performance", PERFORMANCE_SCHEMA, gather=False
        )
        self.anchors = KeyedTable(spark, f"{root}/anchors", ANCHOR_SCHEMA, ["ticker"])

    def is_built(self) -> bool:
        """Return whether a `rebuild` has ever completed."""
        return self.table.exists()

    def rebuild(self, bars: DataFrame) -> None:
        """Fully refresh the closes, their anchors and the mart from ``bars``."""
        self.closes.replace(bars)
        self.anchors.replace(anchors(self.closes.read()))
        self.table.replace(compute_performance(self.closes.read(), self.anchors.read()))

    def update(self, deliveries: DataFrame) -> DataFrame:
        """Apply each bar's latest delivery and return the mart's `detect_changes` result.

        A changed close can affect every rank on its date, and a changed anchor can affect every
        rank on all of its ticker's dates. Only those dates are re-ranked.
        """
        newer, changes = _filter_newer_deliveries(self.closes, deliveries)
        old_anchors = self.anchors.read()
        has_earlier_anchor = [
            F.col("old.ticker") == F.col("new.ticker"),
            F.col("old.anchor_date") < F.col("new.anchor_date"),
        ]
        changed_anchors = materialize(
            anchors(changes)
            .alias("new")
            .join(old_anchors.alias("old"), has_earlier_anchor, "left_anti")
        )
        start_dates = old_anchors.join(changed_anchors, "ticker", "left_semi").toDF(
            "ticker", "date", "close"
        )
        rebased = read_ticker_histories(
            self.closes, start_dates, self.closes.partitions()
        )
        dates = materialize(
            changes.select("date").union(rebased.select("date")).distinct()
        )

        partitions = self.closes.partitions_of(dates)
        closes = materialize(
            self.closes.read(partitions)
            .select(*_CLOSES_COLUMNS)
            .join(dates, "date", "left_semi")
            .join(changes, list(BAR_KEY), "left_anti")
            .unionByName(changes)
        )
        new_anchors = old_anchors.join(
            changed_anchors, "ticker", "left_anti"
        ).unionByName(changed_anchors)
        reranked = ranked_closes(closes, new_anchors)
        updates = with_performance(
            materialize(detect_changes(reranked, self.table.read(partitions)))
        )

        run_concurrently(
            self._spark,
            lambda: self.table.upsert(updates),
            lambda: self.anchors.upsert(changed_anchors),
        )
        self.closes.upsert(newer)
        return updates
