"""Queries over the vendor frames and landing files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import BAR_COLUMNS
from candlemill.sources import csv_bars, exports, landing, vendor
from candlemill.sources.scratch import scratch_path
from candlemill.sources.tables import read_table, replace_table


def _read_latest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.get_latest_downloads(read_table(spark, data_dir, "vendor_frames"))


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.archive_lines(read_table(spark, data_dir, "landing_files"))


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's JSON export and read it back."""
    path = scratch_path(spark, "dashboard")
    exports.write_dashboard(_read_latest_downloads(spark, data_dir), path)
    return exports.read_dashboard(spark, path)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows an ingest would keep and drop, per ticker and in total."""
    return vendor.build_ingest_report(_read_latest_downloads(spark, data_dir))


def parse_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landing files and return accepted lines as typed bars with source file and line."""
    accepted_df = csv_bars.parse_lines(_read_landing_lines(spark, data_dir)).filter(
        csv_bars.is_accepted()
    )
    return accepted_df.select("file_id", "line_no", *BAR_COLUMNS)


def quarantine_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines and their rejection reasons to a quarantine table and return it."""
    rejected_df = csv_bars.rejected_lines(
        csv_bars.parse_lines(_read_landing_lines(spark, data_dir), ["close"])
    )
    return replace_table(rejected_df, scratch_path(spark, "quarantine")).drop(
        "batch_ts"
    )
