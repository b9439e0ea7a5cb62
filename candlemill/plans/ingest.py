"""Ingest job: convert vendor responses to per-ticker CSV files and the dashboard export."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import EmptyInputError
from candlemill.functions.periods import HISTORY_YEARS
from candlemill.plans.warehouse import Warehouse
from candlemill.session import run_concurrently
from candlemill.sources.exports import write_dashboard, write_ticker_files
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import replace_table
from candlemill.sources.vendor import (
    explode_bars,
    build_ingest_report,
    get_latest_downloads,
)

log = logging.getLogger(__name__)

Tickers = DataFrame | Sequence[str]


@dataclass(frozen=True)
class IngestResult:
    """The rows written, the per-ticker report, and their totals."""

    bars: DataFrame
    report: DataFrame
    tickers: int
    skipped_tickers: int
    rows: int
    first_date: date
    last_date: date


def ticker_table(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Select a DataFrame's ``ticker`` column as is, or build one by uppercasing a symbol list."""
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker")
    # Unlike a list of rows, an Arrow table gives the planner an accurate size estimate.
    symbols = pa.array([ticker.upper() for ticker in tickers], pa.string())
    return spark.createDataFrame(pa.table({"ticker": symbols}))


def ingest(
    frames: DataFrame,
    warehouse: Warehouse,
    tickers: Tickers | None = None,
    years: int = HISTORY_YEARS,
) -> IngestResult:
    """Ingest the last ``years`` for the given tickers, or for all in the vendor responses.

    A ticker with no bars is skipped and keeps its existing file; the report lists it with zero
    ``kept_rows``. If every ticker is skipped, the job fails before exporting any file.
    """
    requested = None if tickers is None else ticker_table(warehouse.spark, tickers)
    downloads = materialize(get_latest_downloads(frames, requested, years))
    report_path = warehouse.report("ingest")
    report = replace_table(build_ingest_report(downloads, requested), report_path)
    result = IngestResult(
        explode_bars(downloads).drop("position"), report, **_totals(report)
    )
    if result.skipped_tickers:
        log.warning(
            "skipped %d tickers without bars; see %s",
            result.skipped_tickers,
            report_path,
        )
    if not result.tickers:
        raise EmptyInputError("no ticker was ingested")

    run_concurrently(
        warehouse.spark,
        lambda: write_ticker_files(downloads, warehouse.landing),
        lambda: write_dashboard(downloads, warehouse.dashboard),
    )
    log.info(
        "ingested %d tickers: %d rows from %s to %s",
        result.tickers,
        result.rows,
        result.first_date,
        result.last_date,
    )
    return result


def _totals(report: DataFrame) -> dict:
    totals = report.filter(~F.col("is_total")).agg(
        F.count_if(F.col("kept_rows") > 0).alias("tickers"),
        F.count_if(F.col("kept_rows") == 0).alias("skipped_tickers"),
        F.sum("kept_rows").alias("rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return totals.first().asDict()
