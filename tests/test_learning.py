"""Test the ML models' deterministic columns, holdout accuracy and absence of look-ahead bias."""

import itertools
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.data_folder import DataFolder
from candlemill.learning import (
    outperformance,
    profiles,
    queries,
    regimes,
    volatility_forecast,
)
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    read_local_bars,
    series,
    stored,
    write_data_dir,
)


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_holdout(bars):
    return bars.date > bars.date.max() - timedelta(days=180)


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def simulate_market(tmp_path, volatilities, volumes=1_000, rebound=0.0):
    """Write synthetic bars with returns and ranges scaled by per-ticker, per-day volatilities."""
    rng = np.random.default_rng(11)
    shocks = rng.normal(0, volatilities)
    closes = 100 * np.exp(
        np.cumsum(shocks - rebound * np.roll(shocks, 1, axis=1), axis=1)
    )
    widths = volatilities * rng.lognormal(0, 0.3, volatilities.shape)
    volumes = volumes * rng.lognormal(0, 0.3, volatilities.shape)
    bars = [
        make_bar(
            f"T{t}", n, c, high=c * (1 + w), low=c * (1 - w), volume=int(volumes[t, n])
        )
        for ((t, n), c), w in zip(np.ndenumerate(closes), widths.flat)
    ]
    return write_data_dir(tmp_path, {"raw_prices": stored(bars)})


def test_volatility_forecast_beats_trailing_baseline(spark, folder):
    bars = read_local_bars(folder)
    returns = bars.assign(is_held_out=is_holdout(bars)).dropna(subset="log_return")
    expected = []
    for ticker, rows in returns.groupby("ticker"):
        values = 100 * math.sqrt(252) * rows.log_return.to_numpy()
        for n in range(29, len(rows) - 30):
            if rows.is_held_out.iloc[n]:
                windows = values[n - 29 : n + 31].reshape(2, 30)
                expected.append(
                    (ticker, rows.date.iloc[n], *windows.std(axis=1, ddof=1))
                )
    result = queries.forecast_volatility(spark, folder).toPandas()
    assert_same_rows(
        result.drop(columns="predicted_pct").itertuples(index=False), expected
    )
    assert np.isfinite(result.predicted_pct).all() and result.predicted_pct.min() >= 0
    mae = (
        result[["predicted_pct", "trailing_pct"]]
        .sub(result.actual_pct, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_pct <= 0.95 * mae.trailing_pct


def test_volatility_forecast_trains_on_all_labelled_rows(spark, odd, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        volatility_forecast, "fit_and_store", lambda *args: fit_calls.append(args)
    )
    features_df = volatility_forecast.build_volatility_features(
        DataFolder(spark, odd).bars
    )
    volatility_forecast.train(features_df, F.lit(day(9_999)), "unused")
    ((_, train_df, *_, weight),) = fit_calls
    assert (
        train_df.where(weight > 0).count()
        == features_df.dropna(subset="known_on").count()
    )


def test_fit_raises_on_non_convergence(spark, odd, monkeypatch):
    bars_df = DataFolder(spark, odd).bars
    with pytest.raises(ArithmeticError, match="regimes"):
        regimes.fit_regimes(regimes.build_regime_features(bars_df), max_passes=1)
    monkeypatch.setattr(profiles, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="clusters"):
        profiles.compute_risk_clusters(bars_df)


def test_outperformance_labels(spark, folder):
    bars = read_local_bars(folder)
    growth_by_date = bars.groupby("date").growth
    outperformed = 2 * (
        growth_by_date.rank(method="min") - 1
    ) >= growth_by_date.transform("count")
    bars["outperformed"] = (
        outperformed.where(bars.growth.notna()).groupby(bars.ticker).shift(-1)
    )
    expected = bars[is_holdout(bars)].dropna(subset=["growth", "outperformed"])
    result = queries.predict_outperformance(spark, folder).toPandas()
    deterministic_cols = ["ticker", "date", "outperformed"]
    assert_same_rows(
        result[deterministic_cols].to_numpy(), expected[deterministic_cols].to_numpy()
    )
    assert result.probability.between(0, 1).all()
    if len(scored := result.merge(bars[["ticker", "date", "growth"]])) >= 2_000:
        baseline_auc = compute_roc_auc(-scored.growth, scored.outperformed)
        assert (
            compute_roc_auc(scored.probability, scored.outperformed)
            >= baseline_auc - 0.01
        )


def test_outperformance_model_learns_mean_reversion(spark, tmp_path):
    data_dir = simulate_market(tmp_path, np.full((30, 400), 0.02), rebound=0.4)
    result = (
        queries.predict_outperformance(spark, data_dir)
        .toPandas()
        .merge(read_local_bars(data_dir))
    )
    baseline_auc = compute_roc_auc(-result.growth, result.outperformed)
    assert (
        compute_roc_auc(result.probability, result.outperformed)
        >= baseline_auc - 0.01
        > 0.6
    )


@pytest.mark.parametrize(
    "model, output",
    [(volatility_forecast, "predicted_pct"), (outperformance, "probability")],
)
def test_predictions_have_no_look_ahead_bias(spark, odd, tmp_path, model, output):
    bars_df = DataFolder(spark, odd).bars
    date = F.col("date")
    cutoff = day(400)
    noise = (F.pmod(F.xxhash64("ticker", "date"), F.lit(90)) + 1).cast("decimal(14,4)")
    altered_df = bars_df.withColumn(
        "close", F.when(date > cutoff, noise).otherwise(F.col("close"))
    )
    backtests = [
        model.backtest(df, F.lit(day(360)), str(tmp_path / name))
        for name, df in {"true": bars_df, "altered": altered_df}.items()
    ]
    predictions = [
        b.predictions.where(date <= cutoff).select("ticker", "date", output)
        for b in backtests
    ]
    assert_same_rows(predictions[0].collect(), predictions[1].collect())
    assert (tmp_path / "true" / "model").exists() and backtests[0].baseline_score > 0


def test_risk_clusters_converge_and_beat_volatility_bucket_baseline(spark, folder):
    returns = read_local_bars(folder).groupby("ticker").log_return
    moments = pd.DataFrame(
        {"mean": 252 * returns.mean(), "deviation": 252**0.5 * returns.std()}
    )
    result = queries.cluster_risk_profiles(spark, folder).toPandas()
    result = result.sort_values(["annual_volatility", "ticker"])
    assert_same_rows(
        result.iloc[:, :3].to_numpy(), moments[returns.count() >= 60].itertuples()
    )

    points = result[["annual_return", "annual_volatility"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.annual_volatility.is_monotonic_increasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_dist = distances[np.arange(len(points)), result.cluster_id - 1]
    assert np.mean(assigned_dist <= distances.min(axis=1)) >= 0.98
    buckets = np.array_split(points.to_numpy(), 5)
    assert np.sum(assigned_dist**2) <= sum(
        len(b) * b.var(axis=0).sum() for b in buckets
    )


def test_two_distinct_risk_profiles_produce_two_clusters(spark, tmp_path):
    bars = [row for n in range(7) for row in series(f"T{n}", [10, 11 + (n > 4)] * 35)]
    data_dir = write_data_dir(tmp_path, {"raw_prices": stored(bars)})
    result = queries.cluster_risk_profiles(spark, data_dir)
    assert [row.cluster_id for row in result.orderBy("ticker").collect()] == [1] * 5 + [
        2
    ] * 2


def garch_likelihood(returns, omega, alpha, beta):
    variance = np.mean(np.square(returns))
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(2 * math.pi * variance) + value**2 / variance) / 2
        variance = omega + alpha * value**2 + beta * variance
    return log_likelihood, math.sqrt(variance)


def test_garch_fits_are_valid_and_no_worse_than_grid_search(spark, folder):
    returns = (
        read_local_bars(folder).dropna(subset="log_return").groupby("ticker").log_return
    )
    histories = {t: list(100 * r) for t, r in returns if len(r) >= 250 and r.any()}
    fits = queries.fit_garch_per_ticker(spark, folder).collect()
    assert {fit.ticker for fit in fits} == set(histories)
    grid = itertools.product([0, 0.05, 0.1, 0.2], [0, 0.6, 0.75, 0.85, 0.92])
    grid = [(alpha, beta) for alpha, beta in grid if alpha + beta < 1]
    for fit in fits:
        history = histories[fit.ticker]
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        expected = garch_likelihood(history, fit.omega, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_volatility_pct) == pytest.approx(
            expected, rel=1e-9
        )
        variance = np.mean(np.square(history))
        grid_best = max(
            garch_likelihood(history, variance * (1 - a - b), a, b)[0] for a, b in grid
        )
        assert (
            fit.return_count == len(history) and fit.log_likelihood >= grid_best - 1e-6
        )


def test_detects_simulated_turbulent_regimes_at_any_base_volatility(spark, tmp_path):
    is_turbulent = (np.arange(300) + 7 * np.arange(12)[:, None]) % 150 > 105
    base_volatilities = np.linspace(0.005, 0.03, 12)[:, None]
    data_dir = simulate_market(
        tmp_path, base_volatilities * np.where(is_turbulent, 2.5, 1)
    )
    labels = {
        (f"T{t}", day(n)): value for (t, n), value in np.ndenumerate(is_turbulent)
    }
    rows = queries.volatility_regimes(spark, data_dir).collect()
    assert (
        np.mean([(r.regime == "turbulent") == labels[r.ticker, r.date] for r in rows])
        > 0.95
    )
    assert all(row.regime_start <= row.date for row in rows)


def test_simulated_news_days_score_highest(spark, tmp_path):
    is_news = (np.arange(300) + 7 * np.arange(12)[:, None]) % 60 == 59
    volatilities = np.linspace(0.005, 0.03, 12)[:, None] * np.where(is_news, 5, 1)
    data_dir = simulate_market(
        tmp_path, volatilities, volumes=np.where(is_news, 5_000, 1_000)
    )
    labels_by_key = {
        (f"T{t}", day(n)): value for (t, n), value in np.ndenumerate(is_news)
    }
    result = queries.score_news_days(spark, data_dir).toPandas()
    labels = pd.Series([labels_by_key[key] for key in zip(result.ticker, result.date)])
    assert compute_roc_auc(result.score, labels) > 0.99
    assert (
        result.is_news[labels].mean() > 0.9 and result.is_news[~labels].mean() < 0.002
    )


@pytest.mark.parametrize(
    "query, measure",
    [
        (queries.volatility_regimes, "turbulent_probability"),
        (queries.score_news_days, "score"),
    ],
)
def test_output_is_finite_for_every_edge_case_bar(spark, odd, query, measure):
    result = query(spark, odd).toPandas()
    key_cols = ["ticker", "date"]
    assert_same_rows(
        result[key_cols].to_numpy(), read_local_bars(odd)[key_cols].to_numpy()
    )
    assert np.isfinite(result[measure]).all()
