"""Test analytics that SQL cannot express against Python loops and dense linear algebra."""

import statistics
from datetime import timedelta

import numpy as np
import pytest

from candlemill import settings
from candlemill.analytics import queries
from tests.support import (
    assert_same_rows,
    read_local_bars,
    read_local_watchlists,
    price,
)


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def wilder(values):
    smoothed = [statistics.fmean(values[:14])]
    for value in values[14:]:
        smoothed.append((13 * smoothed[-1] + value) / 14)
    return smoothed


def test_rsi_and_average_true_range(spark, folder):
    expected = []
    for ticker, bars in read_local_bars(folder).groupby("ticker"):
        if len(bars) < 15:
            continue
        deltas = np.diff(bars.ticks) / 10_000
        range_prices = [
            bars.high.fillna(bars.close),
            bars.low.fillna(bars.close),
            bars.close.shift(),
        ]
        measures = (
            np.maximum(deltas, 0),
            np.maximum(-deltas, 0),
            np.ptp(range_prices, axis=0)[1:],
        )
        for date, gain, loss, atr in zip(bars.date[14:], *map(wilder, measures)):
            rsi = 100 * gain / (gain + loss) if gain + loss else None
            expected.append((ticker, date, rsi, atr))
    assert_same_rows(
        queries.smoothed_strength_and_range(spark, folder).collect(), expected
    )


def test_reversal_points(spark, folder):
    expected = []
    for ticker, bars in read_local_bars(folder).query("ticks > 0").groupby("ticker"):
        kind, extreme = "peak", next(bars.itertuples())
        for bar in bars.itertuples():
            if (
                bar.ticks > extreme.ticks
                if kind == "peak"
                else bar.ticks < extreme.ticks
            ):
                extreme = bar
            elif not 9 * extreme.ticks < 10 * bar.ticks < 11 * extreme.ticks:
                expected.append(
                    (ticker, extreme.date, kind, price(extreme.close), bar.date)
                )
                kind = "trough" if kind == "peak" else "peak"
                extreme = bar
    assert_same_rows(queries.trend_reversal_points(spark, folder).collect(), expected)


def test_portfolio_indexes(spark, folder):
    bars = read_local_bars(folder).query("ticks > 0")
    bars = bars.assign(growth=bars.ticks / bars.groupby("ticker").ticks.shift())
    expected = []
    for watchlist_id, tickers in read_local_watchlists(folder).items():
        growth_by_date = (
            bars[bars.ticker.isin(tickers) & bars.growth.notna()].groupby("date").growth
        )
        daily_index = growth_by_date.agg(["size", "mean"]).assign(
            index=100 * growth_by_date.mean().cumprod()
        )
        expected += [(watchlist_id, *row) for row in daily_index.itertuples()]
    assert_same_rows(
        queries.watchlist_portfolio_index(spark, folder).collect(), expected
    )


def check_factor(spark, folder):
    returns = read_local_bars(folder).pivot(
        index="date", columns="ticker", values="log_return"
    )
    returns = returns.loc[:, (returns.count() >= 60) & (returns.std() >= 1e-9)]
    matrix = ((returns - returns.mean()) / returns.std()).fillna(0).T
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    loadings = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
    variance_ratio = singular_values[0] ** 2 / np.sum(singular_values**2)
    expected = [
        (ticker, loading, variance_ratio)
        for ticker, loading in zip(matrix.index, loadings)
    ]
    assert_same_rows(queries.market_factor_loadings(spark, folder).collect(), expected)


def test_market_factor_matches_leading_singular_vector(spark, folder):
    check_factor(spark, folder)


def test_market_factor_when_history_exceeds_matrix_limit(spark, odd, configure):
    configure(settings.MATRIX_DAYS, 10)
    configure(settings.MATRIX_TICKERS, 3)
    check_factor(spark, odd)


def check_risk_parity(spark, folder):
    bars = read_local_bars(folder)
    bars = bars[bars.date > bars.date.max() - timedelta(days=365)]
    returns = bars.pivot(index="date", columns="ticker", values="log_return")
    returns = returns.loc[:, returns.count() >= 200]
    aligned_returns = {
        watchlist_id: returns.loc[:, returns.columns.isin(tickers)].dropna()
        for watchlist_id, tickers in read_local_watchlists(folder).items()
    }
    aligned_returns = {
        key: pdf for key, pdf in aligned_returns.items() if len(pdf) >= 60
    }
    aligned_returns = {
        key: pdf for key, pdf in aligned_returns.items() if pdf.std().min() >= 1e-9
    }

    result = (
        queries.watchlist_risk_parity(spark, folder).toPandas().sort_values("ticker")
    )
    assert set(result.watchlist_id) == set(aligned_returns) != set()
    for watchlist_id, rows in result.groupby("watchlist_id"):
        daily_returns = aligned_returns[watchlist_id]
        weights = rows.weight.to_numpy()
        covariance = 0.9 * daily_returns.cov().to_numpy() + 0.1 * np.diag(
            daily_returns.var()
        )
        contributions = weights * (covariance @ weights)
        assert list(rows.ticker) == list(daily_returns) and set(rows.common_days) == {
            len(daily_returns)
        }
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-8)


def test_risk_parity_gives_equal_risk_contributions(spark, folder):
    check_risk_parity(spark, folder)


def test_risk_parity_when_watchlist_exceeds_single_task_limit(spark, odd, configure):
    configure(settings.PORTFOLIO_TICKERS, 5)
    configure(settings.MATRIX_TICKERS, 2)
    check_risk_parity(spark, odd)
