"""Detect calm and turbulent regimes with one two-state hidden Markov model for all tickers.

Each day's features are its absolute return and its range, log-scaled and normalised by the
ticker's mean. Regimes are therefore relative to each ticker, and tickers with a short history
benefit from the pooled parameters. Labels use future as well as past observations, so they carry
look-ahead bias and must not be used as a trading signal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.returns import with_log_return
from candlemill.functions.bars import log_range
from candlemill.functions.windows import ticker_window, expanding_window
from candlemill.learning.backtest import clip
from candlemill.operators.dense import iter_chunks, pack_series, sum_over_rows
from candlemill.settings import MATRIX_TICKERS
from candlemill.sources.scratch import materialize

_FEATURES = ("move", "range")
_MIN_VARIANCE = 1e-3
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class TransitionPrior:
    """Sticky prior favouring regimes that last weeks, so the state does not flip on every move.

    Adds ``weight`` pseudo-observations per observed day, with transition probability ``chance``.
    """

    chance: float = 0.02
    weight: float = 3.0


def _build_observations(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a (ticker, day, feature) array, NaN where missing, and a mask of non-padding days."""
    lengths = np.asarray(chunk["date"].value_lengths())
    mask = np.arange(lengths.max()) < lengths[:, None]
    values = np.full((*mask.shape, len(_FEATURES)), np.nan)
    values[mask] = np.column_stack(
        [np.asarray(chunk[name].flatten()) for name in _FEATURES]
    )
    return values, mask


@dataclass(frozen=True)
class RegimeModel:
    """Per-state feature means (calm first), shared variances and per-state exit probabilities."""

    means: np.ndarray
    variances: np.ndarray
    switch: np.ndarray

    def posterior(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get P(turbulent at t) and P(turbulent at both t and t + 1)."""
        calm, turbulent = self.means
        # Return and range are highly correlated, so average their log odds instead of summing.
        log_odds = (
            (values - (calm + turbulent) / 2) * (turbulent - calm) / self.variances
        )
        odds = np.exp(np.nansum(log_odds, axis=2).clip(-50, 50) / len(_FEATURES))
        p_enter = self.switch[0]
        p_stay = 1 - self.switch[1]

        filtered = np.empty_like(odds)
        predicted = np.empty_like(odds)
        prior = p_enter / self.switch.sum()
        for day in range(odds.shape[1]):
            predicted[:, day] = prior
            filtered[:, day] = prior * odds[:, day] / (prior * odds[:, day] + 1 - prior)
            prior = p_enter + filtered[:, day] * (p_stay - p_enter)

        smoothed = filtered.copy()
        joint = np.zeros_like(odds)
        for day in reversed(range(odds.shape[1] - 1)):
            next_smoothed = smoothed[:, day + 1]
            next_predicted = predicted[:, day + 1]
            joint[:, day] = filtered[:, day] * p_stay * next_smoothed / next_predicted
            p_exit = (
                filtered[:, day]
                * (1 - p_stay)
                * (1 - next_smoothed)
                / (1 - next_predicted)
            )
            smoothed[:, day] = joint[:, day] + p_exit
        return smoothed.clip(0, 1), joint

    def statistics(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Compute the sufficient statistics of a chunk (E-step).

        Per state: expected day and exit counts, then each feature's weight, sum and sum of squares.
        """
        values, mask = _build_observations(chunk)
        p_turbulent, joint = self.posterior(values)
        has_next = mask[:, 1:]
        exit_probs = (
            p_turbulent[:, 1:] - joint[:, :-1],
            p_turbulent[:, :-1] - joint[:, :-1],
        )
        is_observed = ~np.isnan(values[mask])
        filled = np.nan_to_num(values[mask])
        powers = np.hstack([is_observed, filled, filled**2])
        return np.concatenate(
            [
                [
                    p_state[:, :-1][has_next].sum(),
                    p_exit[has_next].sum(),
                    *(p_state[mask] @ powers),
                ]
                for p_state, p_exit in zip((1 - p_turbulent, p_turbulent), exit_probs)
            ]
        )

    def refitted(self, statistics: np.ndarray, prior: TransitionPrior) -> "RegimeModel":
        """Return a model re-estimated from the summed `statistics` (M-step).

        The current parameters count as one pseudo-observation.
        """
        by_state = statistics.reshape(2, -1)
        day_counts = by_state[:, 0]
        exit_counts = by_state[:, 1]
        weights, sums, sum_squares = np.hsplit(by_state[:, 2:], 3)
        means = (sums + self.means) / (weights + 1)
        scatter = (sum_squares - 2 * means * sums + means**2 * weights).sum(axis=0)
        variances = (scatter + self.variances) / (weights.sum(axis=0) + 1)
        observed_rates = (exit_counts + self.switch) / (day_counts + 1)
        exit_probs = (observed_rates + prior.weight * prior.chance) / (1 + prior.weight)
        return RegimeModel(means, variances.clip(_MIN_VARIANCE), exit_probs)


def build_regime_features(bars: DataFrame) -> DataFrame:
    """Build the normalised features, packed into one row per ticker."""

    def normalise(name: str) -> Column:
        ticker_mean = F.avg(name).over(Window.partitionBy("ticker"))
        # The offset avoids log(0) on days with no price movement.
        return F.log(F.col(name) / F.greatest(ticker_mean, F.lit(1e-6)) + 0.25)

    raw_cols = {"move": F.abs(clip(F.col("log_return"))), "range": clip(log_range())}
    df = (
        with_log_return(bars)
        .withColumns(raw_cols)
        .withColumns({n: normalise(n) for n in _FEATURES})
    )
    return pack_series(df, *_FEATURES)


def fit_regimes(
    features: DataFrame,
    prior: TransitionPrior = TransitionPrior(),
    max_passes: int = 500,
) -> RegimeModel:
    """Fit the model by expectation-maximisation, running one Spark job per iteration.

    Raises `ArithmeticError` if it does not converge within ``max_passes`` iterations.
    """
    model = RegimeModel(
        means=np.array([[-0.1, 0.0], [0.4, 0.5]]),
        variances=np.full(2, 0.2),
        switch=np.full(2, prior.chance),
    )
    if features.isEmpty():
        return model
    for _ in range(max_passes):
        previous = model
        model = model.refitted(sum_over_rows(features, model.statistics), prior)
        if np.abs(model.means - previous.means).max() < _TOLERANCE:
            return model
    raise ArithmeticError(f"the regimes did not converge in {max_passes} passes")


def label_regimes(features: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each bar's regime, its probability of being turbulent and the regime's start date."""
    chunk_rows = MATRIX_TICKERS.of(features.sparkSession)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows):
            values, mask = _build_observations(chunk)
            probs = [
                row[row_mask] for row, row_mask in zip(model.posterior(values)[0], mask)
            ]
            yield chunk.select(["ticker", "date"]).append_column(
                "chance", pa.array(probs)
            )

    is_regime_start = ~F.col("regime").eqNullSafe(F.lag("regime").over(ticker_window()))
    return (
        features.mapInArrow(
            predict_batches, "ticker string, date array<date>, chance array<double>"
        )
        # Repartition before exploding: packed series are much cheaper to shuffle than daily rows.
        .repartition("ticker")
        .select("ticker", F.inline(F.arrays_zip("date", "chance")))
        .withColumn(
            "regime", F.when(F.col("chance") > 0.5, "turbulent").otherwise("calm")
        )
        .withColumn("start", F.when(is_regime_start, F.col("date")))
        .select(
            "ticker",
            "date",
            "regime",
            F.round("chance", 6).alias("turbulent_probability"),
            F.max("start")
            .over(expanding_window(ticker_window()))
            .alias("regime_start"),
        )
    )


def detect_daily_regimes(
    bars: DataFrame, prior: TransitionPrior = TransitionPrior()
) -> DataFrame:
    """Fit the regime model on all bars and label each bar."""
    features = materialize(build_regime_features(bars))
    return label_regimes(features, fit_regimes(features, prior))
