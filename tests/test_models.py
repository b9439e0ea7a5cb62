"""Test the models on small inputs with hand-calculated expected results."""

import math
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlemill.models.fact import fact_table
from candlemill.models.performance import leaderboard, performance_mart
from candlemill.models.rolling import MovingAverages, Volatility
from candlemill.models.staging import (
    daily_bars,
    history_window,
    latest_date,
    publish_staging,
    stage_prices,
)
from tests.support import (
    make_bar,
    collect_column,
    day,
    input_table,
    price,
    series,
    stored,
)


@pytest.fixture
def prices(spark):
    return lambda *bars: input_table(spark, "raw_prices", stored(bars))


def test_staging_view_cleans_rows_and_keeps_duplicates(spark, prices):
    rows = [
        make_bar(" fir", 0, 2),
        make_bar("FIR", 0, 3, adjusted_close=1),
        make_bar("FIR", 1, None),
    ]
    publish_staging(prices(*rows), "staged")
    staged_df = spark.sql(
        "SELECT ticker, close, adjusted_close FROM staged ORDER BY close"
    )
    assert staged_df.collect() == [("FIR", 2, 2), ("FIR", 3, 1)]


def test_daily_bars_keeps_latest_row_with_non_null_close(prices):
    raw_df = prices(
        make_bar("FIR", 0, 2, volume=5),
        make_bar("fir", 0, 1),
        make_bar("Fir", 0, None, volume=9),
    )
    assert daily_bars(raw_df).select("ticker", "close", "volume").collect() == [
        ("FIR", 1, None)
    ]


def test_intraday_measures(prices):
    raw_df = prices(
        make_bar("FIR", 0, 4, open=3, high="4.0001", low=3),
        make_bar("FIR", 1, 4, open=0, high=1, low=2),
        make_bar("FIR", 2, 4, open=-1, high=5),
    )
    fact_df = fact_table(stage_prices(raw_df)).orderBy("date")
    assert fact_df.select(
        "intraday_range", "mid_price", "intraday_return_pct"
    ).collect() == [
        (price("1.0001"), price("3.5001"), price("33.3333")),
        (-1, price("1.5"), None),
        (None, None, None),
    ]


def test_moving_averages_use_row_windows_and_round_half_up(prices):
    raw_df = prices(
        make_bar("FIR", 0, 100),
        make_bar("FIR", 50, "100.0001"),
        make_bar("FIR", 51, 7),
        make_bar("A", 1, 1),
    )
    mart_df = MovingAverages(lengths=(2, 3), counted_length=2).build(
        stage_prices(raw_df)
    )
    assert mart_df.orderBy("ticker", "date").drop(
        "ticker", "date", "close"
    ).collect() == [
        (1, 1, 1),
        (100, 100, 1),
        (price("100.0001"), price("100.0001"), 2),
        (price("53.5001"), 69, 2),
    ]


def test_null_return_counts_toward_volatility_window_size(prices):
    mart_df = Volatility(length=3).build(
        stage_prices(prices(*series("FIR", [10, 11, 0, 5, 6])))
    )
    stddevs = [None, *map(statistics.stdev, ([10, -100], [10, -100], [-100, 20]))]
    assert collect_column(mart_df, "daily_return_pct", "date") == [10, -100, None, 20]
    assert collect_column(mart_df, "avg_return_3d_pct", "date") == [10, -45, -45, -40]
    assert collect_column(mart_df, "volatility_3d_pct", "date") == [
        d and round(d, 6) for d in stddevs
    ]
    assert collect_column(mart_df, "annualised_volatility_pct", "date") == [
        d and round(d * math.sqrt(252), 6) for d in stddevs
    ]


def test_ranks_put_nulls_first_and_use_unrounded_ratio(prices):
    closes = {
        "ZERO": [0, 1],
        "TIE": [1, 2],
        "TIE2": [3, 6],
        "NEARLY": [1_000_000, "1999999.9999"],
        "MINUS": [-1, 1],
    }
    raw_df = prices(
        *(row for ticker, values in closes.items() for row in series(ticker, values))
    )
    mart_df = performance_mart(stage_prices(raw_df)).filter(F.col("date") == day(1))
    assert {
        row.ticker: (row.indexed_performance, row.rank_on_date)
        for row in mart_df.collect()
    } == {
        "ZERO": (None, 1),
        "TIE": (200, 2),
        "TIE2": (200, 2),
        "NEARLY": (200, 4),
        "MINUS": (-100, 5),
    }


def test_leaderboard_sorts_rounds_twice_and_excludes_stale_tickers(prices):
    raw_df = prices(
        *series("TWICE", [1_000, "1000.0496"]),
        *series("ZERO", [0, 1]),
        *series("BEST", [1, 3]),
        *series("STALE", [1]),
    )
    leaderboard_df = leaderboard(
        performance_mart(stage_prices(raw_df)), latest_date(raw_df)
    )
    assert leaderboard_df.collect() == [
        ("ZERO", None, None, 1),
        ("BEST", 300, 200, 2),
        ("TWICE", Decimal("100.01"), Decimal("0.01"), 3),
    ]


def test_history_window_includes_start_and_excludes_end(spark, prices):
    raw_df = prices(
        *(make_bar(" fir", n, None) for n in (0, 1, 365, 366)), make_bar("OTHER", 5, 1)
    )
    tracked_df = input_table(spark, "tracked_tickers", [{"ticker": "FIR"}])
    history_df = history_window(raw_df, tracked_df, F.lit(day(366)), years=1)
    assert collect_column(history_df, "date") == [day(1), day(365)]
