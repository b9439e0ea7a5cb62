"""Migrate historical prices and the download log into a price table with an enforced key."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.groups import find_oversized_groups
from candlemill.operators.rows import last_per_key, union_by_name
from candlemill.plans.warehouse import Warehouse
from candlemill.quality.constraints import require_primary_key
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, MAX_TICKER_LENGTH
from candlemill.session import run_concurrently
from candlemill.settings import SERIES_ROWS
from candlemill.sources.partitioned import quarter_of_date
from candlemill.sources.scratch import Materialize, short_lived_tables
from candlemill.sources.tables import replace_table

log = logging.getLogger(__name__)

# Among duplicates of a date and exact ticker, keep the row that sorts highest by these columns.
_DEDUP_ORDER = ("has_close", "ingested_at", "is_delivery", "source_id")


def import_history(
    warehouse: Warehouse, prices: DataFrame, deliveries: DataFrame | None = None
) -> dict[str, int]:
    """Store one row per date and exact ticker, quarantine the rest, and return counts by outcome.

    Imported rows overwrite previously imported rows but never rows from the load job, so the
    import is idempotent. The primary key is validated at the end, and a violation raises.
    """
    df = _import_candidates(prices, deliveries)
    ticker = F.col("ticker")
    reject_reason = (
        F.when(F.col("date").isNull(), "missing_date")
        .when(ticker.isNull(), "missing_ticker")
        .when(F.length(ticker) > MAX_TICKER_LENGTH, "long_ticker")
    )
    with short_lived_tables(warehouse.spark) as materialize_fn:
        flagged = materialize_fn(
            _with_dedup_flag(df.filter(reject_reason.isNull()), materialize_fn)
        )
        rejected = union_by_name(
            [
                flagged.filter(~F.col("is_admitted")),
                df.filter(reject_reason.isNotNull()),
            ]
        )
        rejected = rejected.withColumn(
            "reason", reject_reason.otherwise("repeated_key")
        )
        accepted = flagged.filter("is_admitted").withColumnRenamed(
            "source_id", "imported_id"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.price_table.upsert(accepted),
            lambda: warehouse.import_quarantine.upsert(rejected),
        )

    require_primary_key(warehouse.price_table.prices(), warehouse.report("keys"))
    counts = imported_rows(warehouse).groupBy("outcome").count()
    outcomes = dict(replace_table(counts, warehouse.report("import")).collect())
    log.info("rows by outcome: %s", outcomes)
    return outcomes


def imported_rows(warehouse: Warehouse) -> DataFrame:
    """Return imported rows from the price table and the quarantine, each with its ``outcome``."""
    columns = (*BAR_COLUMNS, "ingested_at")
    stored = warehouse.price_table.read().filter(F.col("origin").isNull())
    rejected = warehouse.import_quarantine.read().select(*columns, "reason")
    return stored.select(*columns, F.lit("stored").alias("outcome")).union(rejected)


def _with_dedup_flag(df: DataFrame, materialize_fn: Materialize) -> DataFrame:
    """Add ``is_admitted``, which is true for exactly one row per date and ticker.

    Rows are shuffled once, by ticker and quarter. Only groups too large for one task are first
    aggregated to their accepted rows and then shuffled again to find the duplicates.
    """
    df, group_keys = df.withColumn("quarter", quarter_of_date()), ["ticker", "quarter"]
    tiebreakers = (
        name for name in df.columns if name not in (*group_keys, "date", *_DEDUP_ORDER)
    )
    window = Window.partitionBy(*group_keys, "date").orderBy(
        *map(F.desc, (*_DEDUP_ORDER, *tiebreakers))
    )

    def flag_top_ranked(regular: DataFrame) -> DataFrame:
        is_top_ranked = F.row_number().over(window) == 1
        return regular.repartition(*group_keys).withColumn("is_admitted", is_top_ranked)

    oversized_keys = materialize_fn(
        find_oversized_groups(df, group_keys, SERIES_ROWS.of(df.sparkSession)).select(
            *group_keys
        )
    )
    if oversized_keys.isEmpty():
        return flag_top_ranked(df)
    oversized = df.join(oversized_keys, group_keys, "left_semi")
    accepted = materialize_fn(last_per_key(oversized, BAR_KEY, _DEDUP_ORDER))
    # exceptAll shuffles on all columns, so one bar's many deliveries are spread across tasks.
    duplicates = oversized.exceptAll(accepted.select(oversized.columns))
    return union_by_name(
        [
            flag_top_ranked(df.join(oversized_keys, group_keys, "left_anti")),
            accepted.withColumn("is_admitted", F.lit(True)),
            duplicates.withColumn("is_admitted", F.lit(False)),
        ]
    )


def _import_candidates(prices: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    def align_schema(
        df: DataFrame, source: str, id_col: str, timestamp_col: str
    ) -> DataFrame:
        return df.select(
            *BAR_COLUMNS,
            F.col(timestamp_col).alias("ingested_at"),
            F.lit(source).alias("source"),
            F.col(id_col).alias("source_id"),
            F.col("close").isNotNull().alias("has_close"),
            F.lit(df is deliveries).alias("is_delivery"),
        )

    raw_prices = align_schema(prices, "raw_prices", "id", "ingested_at")
    if deliveries is None:
        return raw_prices
    return raw_prices.union(
        align_schema(deliveries, "bar_deliveries", "delivery_id", "fetched_at")
    )
