"""Trial runs of the batch jobs, each in a temporary warehouse. The data folder is not modified."""

import contextlib

from pyspark.sql import DataFrame, SparkSession

from candlemill.data_folder import DataFolder
from candlemill.errors import LoadStoppedError
from candlemill.models.standings import monthly_standings
from candlemill.plans import (
    build,
    drills,
    incremental,
    migration,
    refresh,
    repair,
    summaries,
)
from candlemill.plans.ingest import ingest
from candlemill.plans.load import load
from candlemill.plans.warehouse import Warehouse
from candlemill.quality.constraints import summarize_null_failures
from candlemill.session import run_concurrently
from candlemill.sources.landing_folder import restore_folder
from candlemill.sources.scratch import scratch_path

_NO_DELAY_RETRY_POLICY = refresh.RetryPolicy(delay_seconds=0)


def _prepare_warehouse(data: DataFolder) -> Warehouse:
    warehouse = Warehouse.temporary(data.spark)
    run_concurrently(
        data.spark,
        lambda: warehouse.price_table.import_prices(data.keyed_prices),
        lambda: restore_folder(data.table("landing_files"), warehouse.landing),
    )
    return warehouse


def ingest_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest five years of history per ticker and return the rows written to the CSV files."""
    frames = DataFolder(spark, data_dir).table("vendor_frames")
    return ingest(frames, Warehouse.temporary(spark)).bars


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing files, upsert them into the price table and return the updated table."""
    warehouse = _prepare_warehouse(DataFolder(spark, data_dir))
    load(warehouse.landing, warehouse)
    return warehouse.price_table.prices()


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a load after its first commit, resume it, then rerun it.

    Returns control totals per ticker, which must match those of a single uninterrupted load.
    """
    warehouse = _prepare_warehouse(DataFolder(spark, data_dir))
    with contextlib.suppress(LoadStoppedError):
        load(warehouse.landing, warehouse, runs_per_commit=1, should_stop=lambda: True)
    load(warehouse.landing, warehouse)
    load(warehouse.landing, warehouse)
    return summaries.load_totals(warehouse.price_table)


def reload_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing files run by run in one flat folder and return each run's file report."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.keyed_prices)
    return drills.replay_loads(data.table("landing_files"), warehouse)


def import_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the prices and the download log, and return all stored and rejected rows."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    migration.import_history(
        warehouse, data.table("raw_prices"), data.table("bar_deliveries")
    )
    return migration.imported_rows(warehouse)


def repair_restated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale restated tickers, rebuild the models and return those tickers' stored bars."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.single_bars)
    return repair.repair_restated(data.table("vendor_frames"), warehouse)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five models and return control totals for each stored model."""
    models = build.build(
        DataFolder(spark, data_dir).prices, Warehouse.temporary(spark).models
    )
    return summaries.describe_models(models)


def build_recover_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery over four builds, two of which fail, and return the state after each."""
    return drills.simulate_build_failures(
        _prepare_warehouse(DataFolder(spark, data_dir))
    )


def standings_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the month-end standings, computed from the marts only."""
    data = DataFolder(spark, data_dir)
    models_path = Warehouse.temporary(spark).models
    build.build(data.prices, models_path)
    return monthly_standings(spark, models_path, data.table("market_calendar"))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the models, and return the stored test report, including failures."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    models = build.build(data.prices, warehouse.models)
    accepted = data.table("tracked_tickers")
    return build.store_test_report(
        data.prices, models, accepted, warehouse.report("test")
    )


def null_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the tickers and date ranges that fail each not-null test."""
    prices = DataFolder(spark, data_dir).prices
    models = build.build(prices, Warehouse.temporary(spark).models)
    return summarize_null_failures({"raw": prices, **models})


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on the stored prices and return each ticker's latest mart values."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.prices)
    frames = data.table("vendor_frames")
    accepted = data.table("tracked_tickers")
    refresh.refresh(
        frames, warehouse, accepted, "daily", retries=_NO_DELAY_RETRY_POLICY
    )
    models = build.read_built_models(warehouse.price_table.prices(), warehouse.models)
    return summaries.latest_measures(models)


def first_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse and summarize the stored history of each tracked ticker."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    tracked = data.table("tracked_tickers")
    refresh.backfill(
        data.table("vendor_frames"), warehouse, tracked, retries=_NO_DELAY_RETRY_POLICY
    )
    return summaries.summarize_stored_history(warehouse.price_table.prices(), tracked)


def rerun_with_new_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run on the tracked tickers' first responses, rerun on all, and return the changes per bar."""
    data = DataFolder(spark, data_dir)
    frames = data.table("vendor_frames")
    tracked = data.table("tracked_tickers")
    return drills.rerun_with_all_responses(
        frames, tracked, Warehouse.temporary(spark), _NO_DELAY_RETRY_POLICY
    )


def incremental_rolling_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bar deliveries to both rolling marts and return the changed moving averages."""
    data = DataFolder(spark, data_dir)
    marts = incremental.RollingMarts(spark, scratch_path(spark, "marts"))
    marts.rebuild(data.bars)
    return marts.update(data.table("bar_deliveries"))["moving_averages"]


def incremental_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bar deliveries to the performance mart and return the changed rows."""
    data = DataFolder(spark, data_dir)
    mart = incremental.PerformanceMart(spark, scratch_path(spark, "marts"))
    mart.rebuild(data.bars)
    return mart.update(data.table("bar_deliveries")).drop("cumulative_return_pct")
