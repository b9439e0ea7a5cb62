"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from candlemill.cross_checks import statement
from candlemill.schemas import INPUT_SCHEMAS, PRICE_COLUMNS

FIRST_DAY = date(2024, 1, 1)
INGESTED_AT = datetime(2024, 12, 31, 2)

# Standard deviations are doubles rounded to six places, so engines may differ in the last digit.
_ROUNDED_VOLATILITY_COLUMNS = ("volatility_30d_pct", "annualised_volatility_pct")


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(number: int) -> date:
    """Return the date ``number`` days after `FIRST_DAY`, which is a Monday."""
    return FIRST_DAY + timedelta(days=number)


def price(value: object) -> Decimal | None:
    """Convert a value to a price with four decimal places, preserving None."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def make_bar(
    ticker: str | None, bar_date: date | int | None, close: object, **fields: object
) -> dict:
    """Build a bar for a date or `day` offset. Unspecified columns are null."""
    bar_date = day(bar_date) if isinstance(bar_date, int) else bar_date
    row = {"ticker": ticker, "date": bar_date, "close": close, **fields}
    return row | {name: price(row.get(name)) for name in PRICE_COLUMNS}


def series(ticker: str, closes: Iterable[object], start: int = 0) -> list[dict]:
    """Build bars for a ticker on consecutive days."""
    return [
        make_bar(ticker, offset, close, volume=100)
        for offset, close in enumerate(closes, start)
    ]


def stored(bars: Iterable[dict]) -> list[dict]:
    """Convert bars to ``raw_prices`` rows with sequential IDs and an ingestion timestamp."""
    return [
        {"id": row_id, "ingested_at": INGESTED_AT} | row
        for row_id, row in enumerate(bars)
    ]


def frame(
    frame_id: int,
    ticker: str,
    fetched_at: datetime,
    times: Sequence,
    metrics: Mapping[str, list],
) -> dict:
    """Build a ``vendor_frames`` row for a successful vendor response."""
    return {
        "frame_id": frame_id,
        "ticker": ticker,
        "fetched_at": fetched_at,
        "bar_times": [time and str(time) for time in times],
        "series": [
            {"metric": metric, "cells": values} for metric, values in metrics.items()
        ],
    }


def make_landing_file_row(
    file_id: int, batch_ts: datetime, file_name: str, content: str
) -> dict:
    """Build a ``landing_files`` row."""
    return {
        "file_id": file_id,
        "batch_ts": batch_ts,
        "file_name": file_name,
        "content": content,
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    ddl = (
        INPUT_SCHEMAS[table_name].replace("timestamp_ntz", "timestamp").replace(":", "")
    )
    ddl = ddl.replace("array<string>", "string[]").replace("array<double>", "double[]")
    ddl = ddl.replace("array<struct<", "struct(").replace(">>", ")[]")
    connection = duckdb.connect().execute(f"CREATE TABLE shape ({ddl})")
    return pa.Table.from_pylist(rows, pa.table(connection.table("shape")).schema)


def input_table(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_data_dir(data_path: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_path.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_path / f"{name}.parquet"
        )
    return str(data_path)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, the column itself."""
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]


def run_sql(sql: str, data_path: str) -> duckdb.DuckDBPyConnection:
    """Execute SQL in DuckDB with the input tables in ``data_path`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_path}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def read_local_bars(data_path: str) -> pd.DataFrame:
    """Read bars via DuckDB, sorted by ticker and date, including ``ticks`` and ``log_return``."""
    bars = run_sql(
        f"FROM ({statement('daily_bars')}) ORDER BY ticker, date", data_path
    ).df()
    positive_ticks = bars.ticks.where(bars.ticks > 0)
    growth = positive_ticks / positive_ticks.groupby(bars.ticker).shift()
    return bars.assign(date=bars.date.dt.date, growth=growth, log_return=np.log(growth))


def read_local_watchlists(data_path: str) -> dict[int, list[str]]:
    """Read each watchlist's sorted tickers via DuckDB."""
    members = run_sql(statement("watchlist_members"), data_path).df()
    return members.groupby("watchlist_id").ticker.agg(sorted).to_dict()


def assert_same_rows(
    actual: Iterable, expected: Iterable, columns: Sequence[str] = ()
) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            str(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return (
            exact,
            [value is None for value in row],
            [v for v in row if isinstance(v, float)],
        )

    def values_match(left: object, right: object, index: int) -> bool:
        if not (isinstance(left, float) and isinstance(right, float)):
            return left == right
        is_rounded = bool(columns) and columns[index] in _ROUNDED_VOLATILITY_COLUMNS
        return math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1.1e-6 if is_rounded else 1e-9
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        pairs = enumerate(zip(actual_row, expected_row, strict=True))
        assert all(values_match(left, right, i) for i, (left, right) in pairs), (
            actual_row,
            expected_row,
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_path: str) -> int:
    """Assert that a DataFrame matches the named reference SQL query and return its row count."""
    expected = run_sql(statement(query_name), data_path)
    assert result_df.columns == [description[0] for description in expected.description]
    rows = result_df.collect()
    assert_same_rows(rows, expected.fetchall(), result_df.columns)
    return len(rows)
