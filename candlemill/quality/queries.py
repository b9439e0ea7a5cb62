"""Data quality queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.data_folder import DataFolder
from candlemill.quality import (
    constraints,
    coverage,
    landing_audit,
    plausibility,
    reconciliation,
    traffic,
)
from candlemill.sources.csv_bars import parse_lines
from candlemill.sources.landing import archive_lines
from candlemill.sources.scratch import scratch_path
from candlemill.sources.tables import read_table, replace_table
from candlemill.sources.vendor import get_latest_downloads


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date and the size of the price table."""
    return coverage.freshness(DataFolder(spark, data_dir).prices)


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked tickers that have no bar on the latest date."""
    data = DataFolder(spark, data_dir)
    tracked = data.table("tracked_tickers")
    calendar = data.table("market_calendar")
    return coverage.lagging_tickers(data.staged, tracked, calendar, data.as_of)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each ticker's history."""
    data = DataFolder(spark, data_dir)
    return coverage.history_gaps(data.bars, data.table("market_calendar"))


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every trading day in each ticker's history, forward-filling gaps."""
    data = DataFolder(spark, data_dir)
    return coverage.forward_fill_closes(data.bars, data.table("market_calendar"))


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, ticker) fact keys and report key violations in the price table."""
    report_path = scratch_path(spark, "key_violations")
    return constraints.find_duplicate_fact_keys(
        DataFolder(spark, data_dir).prices, report_path
    )


def unaccepted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and staged tickers that are not tracked."""
    data = DataFolder(spark, data_dir)
    return constraints.unknown_tickers(data.prices, data.table("tracked_tickers"))


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete or invalid stored bars, returning one row per rule violation."""
    data = DataFolder(spark, data_dir)
    return plausibility.find_rule_violations(data.prices, data.table("market_calendar"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that are more than twice or less than half the median of the surrounding bars."""
    return plausibility.detect_price_spikes(DataFolder(spark, data_dir).bars)


def landing_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts of the landing files and how the loader interprets each."""
    return landing_audit.header_layouts(read_table(spark, data_dir, "landing_files"))


def landing_value_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields that become null during type conversion, per run and column."""
    files = read_table(spark, data_dir, "landing_files")
    return landing_audit.count_parse_outcomes(parse_lines(archive_lines(files)))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per landing file: read, rejected, accepted, and not superseded by later files."""
    files = read_table(spark, data_dir, "landing_files")
    return landing_audit.archive_outcomes(
        files, parse_lines(archive_lines(files), ["close"])
    )


def upsert_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what upserting the landing files would insert, update or leave unchanged."""
    data = DataFolder(spark, data_dir)
    parsed = parse_lines(archive_lines(data.table("landing_files")))
    return landing_audit.load_preview(parsed, data.prices)


def reconcile_store_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that differ between the price table and the download log."""
    data = DataFolder(spark, data_dir)
    return reconciliation.find_mismatches(
        data.single_bars, data.table("bar_deliveries")
    )


def detect_restated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose latest one-year download no longer matches their stored history."""
    data = DataFolder(spark, data_dir)
    downloads = get_latest_downloads(data.table("vendor_frames"), years=1)
    return reconciliation.find_restated_tickers(data.bars, downloads)


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct bars and tickers downloaded per period from stored daily sketches."""
    sketches = traffic.daily_sketches(read_table(spark, data_dir, "bar_deliveries"))
    return traffic.period_estimates(
        replace_table(sketches, scratch_path(spark, "sketches"))
    )


def approx_most_fetched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for roughly 1% or more of a week's downloaded rows."""
    return traffic.weekly_heavy_hitters(read_table(spark, data_dir, "bar_deliveries"))
