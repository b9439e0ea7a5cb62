"""Ingestion exports: one CSV file per ticker and the JSON data for the dashboard.

Both are built row by row from the output of `get_latest_downloads`, without a shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.text import quote_csv
from candlemill.schemas import BAR_COLUMNS, PRICE, VALUE_COLUMNS
from candlemill.sources.files import Folder, write_text_files

DASHBOARD_SCHEMA = (
    f"ticker string, dates array<string>, close array<{PRICE}>, volume array<bigint>"
)

_PLAIN_TICKER = r"^[A-Z0-9^][A-Z0-9.=-]{0,63}\z"


def ticker_file_name(ticker: Column) -> Column:
    """Build the CSV file name for a ticker, e.g. ``ABC_B.csv`` for ``ABC-B``.

    Tickers with special characters are sanitised and suffixed with their hash to prevent path
    traversal and file name collisions.
    """
    sanitized = F.substring(F.regexp_replace(ticker, "[^A-Z0-9]", ""), 1, 64)
    stem = F.when(ticker.rlike(_PLAIN_TICKER), F.translate(ticker, "-", "_")).otherwise(
        F.concat(sanitized, F.lit("~"), F.md5(ticker))
    )
    return F.concat(stem, F.lit(".csv"))


def write_ticker_files(downloads: DataFrame, output_dir: str) -> int:
    """Write one CSV file per ticker, overwriting any existing one, and return the file count."""

    def to_csv_line(bar: Column) -> Column:
        values = (
            F.coalesce(bar[name].cast("string"), F.lit("")) for name in VALUE_COLUMNS
        )
        return F.concat_ws(
            ",", bar["date"].cast("string"), quote_csv(F.col("ticker")), *values
        )

    header = F.lit(",".join(BAR_COLUMNS))
    files = downloads.filter(F.size("bars") > 0).select(
        ticker_file_name(F.col("ticker")).alias("path"),
        F.concat_ws("\n", header, F.transform("bars", to_csv_line), F.lit("")).alias(
            "content"
        ),
    )
    return write_text_files(files, output_dir)


def write_dashboard(downloads: DataFrame, path: str) -> None:
    """Overwrite the dashboard export.

    Writes one JSON line per ticker, with parallel arrays of dates, closes and volumes.
    """
    series = downloads.filter(F.size("bars") > 0).select(
        "ticker",
        F.col("bars.date").cast("array<string>").alias("dates"),
        # A double serialises as 10.5 rather than 10.5000 and still preserves all 14 digits.
        F.col("bars.close").cast("array<double>").alias("close"),
        F.transform("bars.volume", F.zeroifnull).alias("volume"),
    )
    with Folder(downloads.sparkSession, path).replacement() as staging_path:
        series.write.json(staging_path)


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with an explicit schema so that a ticker like ``00731`` stays a string."""
    return spark.read.schema(DASHBOARD_SCHEMA).json(path, mode="FAILFAST")


def dashboard_document(export_df: DataFrame, tickers: Sequence[str]) -> str:
    """Collect the export for a small set of tickers into one JSON object for a web page."""
    selected = export_df.filter(
        F.col("ticker").isin([ticker.upper() for ticker in tickers])
    )
    series = F.struct(
        "dates", F.col("close").cast("array<double>").alias("close"), "volume"
    )
    document = {
        ticker: row.asDict()
        for ticker, row in selected.select("ticker", series).collect()
    }
    return json.dumps(document, separators=(",", ":"))
