"""Test that approximate queries stay within their stated error bounds of the exact results."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill import settings
from candlemill.analytics import market, rankings
from candlemill.catalog import QUERIES
from candlemill.quality import traffic
from candlemill.schemas import PRICE
from tests.support import (
    FIRST_DAY,
    read_local_bars,
    run_sql,
    series,
    stored,
    write_data_dir,
)


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def wide_market(spark):
    """Return two days of closes for 50,000 tickers; ticker n goes from 100 to 100 + n / 100."""
    return spark.range(100_000).select(
        F.expr("id div 2").cast("string").alias("ticker"),
        F.date_add(F.lit(FIRST_DAY), (F.col("id") % 2).cast("int")).alias("date"),
        F.expr("100 + id % 2 * (id div 2) / 100").cast(PRICE).alias("close"),
    )


def test_return_quantiles(spark, folder):
    bars = read_local_bars(folder)
    prev_ticks = bars.groupby("ticker").ticks.shift()
    returns = (100 * (bars.ticks - prev_ticks) / prev_ticks)[prev_ticks > 0]
    returns_by_month = dict(
        list(returns.groupby(bars.date.map(lambda date: date.replace(day=1))))
    )
    rows = QUERIES["approx_return_quantiles"](spark, folder).collect()
    assert len(rows) == 7 * len(returns_by_month)
    for row in rows:
        values = returns_by_month[row.month_start]
        estimate = float(row.return_pct)
        quantile = row.percentile / 100
        assert row.return_count == len(values)
        assert (values < estimate - 1e-6).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= estimate + 1e-6).sum() >= (quantile - 0.001) * len(values) - 1


def test_return_quantiles_with_many_tickers(wide_market):
    for row in market.compute_monthly_return_quantiles(wide_market).collect():
        assert float(row.return_pct) == pytest.approx(5 * row.percentile, abs=0.5)


def check_percentiles(result):
    result = result.withColumn(
        "value", F.col("indexed_performance").cast("double")
    ).toPandas()
    values_by_date = result.groupby("date").value
    lower = (
        100 * (values_by_date.rank(method="min") - 1) / values_by_date.transform("size")
    )
    upper = 100 * values_by_date.rank(method="max") / values_by_date.transform("size")
    assert result.percentile.between(
        (lower - 1).clip(0), (upper + 1).clip(upper=100)
    ).all()
    assert (result.groupby(["date", "value"]).percentile.nunique() == 1).all()
    assert (
        result.sort_values("value")
        .groupby("date")
        .percentile.is_monotonic_increasing.all()
    )
    return len(result)


def test_performance_percentiles(spark, folder):
    base_ticks = read_local_bars(folder).groupby("ticker").ticks.transform("first")
    result = QUERIES["approx_performance_percentile"](spark, folder)
    assert check_percentiles(result) == (base_ticks != 0).sum()


def test_performance_percentiles_with_many_tickers(wide_market):
    check_percentiles(rankings.compute_performance_percentiles(wide_market))


def test_approx_distinct_bar_and_ticker_counts(spark, folder):
    exact_rows = run_sql(
        """
        WITH valid AS (
            SELECT upper(trim(ticker)) AS ticker, date, fetched_at::DATE AS day,
                   min(fetched_at::DATE) OVER () AS first_day
            FROM bar_deliveries WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
        ), periods AS (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                   unnest([day, date_trunc('month', day)::DATE, first_day]) AS period_start
            FROM valid
        )
        SELECT grain, period_start, count(*), count(DISTINCT (ticker, date)), count(DISTINCT ticker)
        FROM periods GROUP BY ALL ORDER BY ALL
        """,
        folder,
    ).fetchall()
    estimates = sorted(QUERIES["approx_distinct_bars"](spark, folder).collect())
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def check_heavy_hitters(deliveries_df):
    week = F.trunc("fetched_at", "week").alias("week")
    exact_df = deliveries_df.groupBy(
        week, F.upper(F.trim("ticker")).alias("ticker")
    ).count()
    counts = exact_df.dropna().toPandas().set_index(["week", "ticker"])["count"]
    totals = counts.groupby("week").transform("sum")
    rows = traffic.weekly_heavy_hitters(deliveries_df).collect()
    heavy_hitters = {(row.week_start, row.ticker): row for row in rows}
    assert set(counts[counts >= 0.01 * totals].index) <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.week_rows == totals[key] and counts[key] >= 0.005 * row.week_rows
        assert abs(row.estimated_rows - counts[key]) <= 0.005 * row.week_rows


def test_weekly_heavy_hitters(spark, folder):
    check_heavy_hitters(spark.read.parquet(f"{folder}/bar_deliveries.parquet"))


def test_heavy_hitters_with_more_tickers_than_counters(spark):
    row_id = F.col("id")
    ticker = F.when(row_id % 100 == 0, -1).when(row_id % 3 == 0, -2).otherwise(row_id)
    fetched_at = F.lit(datetime(2025, 4, 2).isoformat()).cast("timestamp_ntz")
    columns = {"ticker": ticker.cast("string"), "fetched_at": fetched_at}
    check_heavy_hitters(spark.range(60_000).withColumns(columns))


def compute_peer_recall(spark, data_dir):
    bars = read_local_bars(data_dir)
    bars = bars[bars.date > bars.date.max() - timedelta(days=365)]
    returns = bars.pivot(index="date", columns="ticker", values="log_return")
    returns = returns.loc[:, (returns.count() >= 120) & (returns.std() >= 1e-9)]
    vectors = (returns - returns.mean()).fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    cosine_matrix = vectors.T @ vectors

    result = (
        QUERIES["approx_correlated_peers"](spark, data_dir)
        .toPandas()
        .sort_values("peer_rank")
    )
    assert set(result.ticker) == set(cosine_matrix)
    hits = 0
    for ticker, rows in result.groupby("ticker"):
        similarities = cosine_matrix[ticker].drop(ticker)
        assert list(rows.peer_rank) == list(range(1, min(5, len(similarities)) + 1))
        assert rows.peer.is_unique and rows.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(rows.similarity, similarities[rows.peer], atol=1e-9)
        hits += (rows.similarity >= similarities.nlargest(5).min() - 1e-9).sum()
    return hits / len(result)


def write_market_from_returns(tmp_path, returns):
    closes = 100 * np.exp(np.cumsum(returns, axis=1))
    bars = [
        row
        for index, values in enumerate(closes)
        for row in series(f"T{index}", values)
    ]
    return write_data_dir(tmp_path, {"raw_prices": stored(bars)})


def test_correlated_peer_recall(spark, folder):
    assert compute_peer_recall(spark, folder) >= 0.8


def test_matrix_tickers_setting_does_not_change_peers(spark, sample, configure):
    def collect_peers():
        peers_df = QUERIES["approx_correlated_peers"](spark, sample)
        return sorted(peers_df.drop("similarity").collect())

    default_peers = collect_peers()
    configure(settings.MATRIX_TICKERS, 2)
    assert collect_peers() == default_peers


def test_peer_recall_with_sectors_and_many_identical_series(spark, tmp_path, configure):
    configure(settings.MATRIX_TICKERS, 10)
    rng = np.random.default_rng(2)
    returns = np.repeat(rng.normal(0, 0.01, (20, 130)), 15, axis=0)
    returns += rng.normal(0, 0.01, returns.shape)
    returns[:100] = returns[0]
    assert (
        compute_peer_recall(spark, write_market_from_returns(tmp_path, returns)) >= 0.8
    )


def test_returns_all_peers_with_only_three_tickers(spark, tmp_path):
    returns = np.random.default_rng(3).normal(0, 0.01, (3, 130))
    assert compute_peer_recall(spark, write_market_from_returns(tmp_path, returns)) == 1
