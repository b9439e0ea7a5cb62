"""A GARCH(1,1) model of each ticker's variance: ``next v = omega + alpha r^2 + beta v``.

The model is fitted to squared returns scaled to a mean of 1. It is parameterised by omega,
*persistence* (``alpha + beta``) and alpha's *share* of it, so only box constraints are needed.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import compute_log_returns, build_return_series
from candlemill.operators.dense import decayed_sums

_LOWER = np.array([1e-6, 0.0, 0.0])
_UPPER = np.array([np.inf, 0.9999, 1.0])
_START_ALPHAS = (0, 0.05, 0.1, 0.2)
_START_BETAS = (0, 0.6, 0.75, 0.85, 0.92)
_MIN_IMPROVEMENT = 1e-4

_FIT_COLUMNS = ("omega", "alpha", "beta", "log_likelihood", "next_volatility_pct")


def _to_coefficients(params: np.ndarray) -> tuple[float, float, float]:
    omega, persistence, share = params
    return omega, persistence * share, persistence * (1 - share)


def _conditional_variances(
    squared_returns: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Compute the conditional variance of each return, plus the one-step-ahead forecast."""
    omega, alpha, beta = _to_coefficients(params)
    return decayed_sums(np.concatenate([[1.0], omega + alpha * squared_returns]), beta)


def _log_likelihood(squared_returns: np.ndarray, params: np.ndarray) -> float:
    variances = _conditional_variances(squared_returns, params)[:-1]
    return -0.5 * np.sum(np.log(2 * np.pi * variances) + squared_returns / variances)


def _fisher_scoring_step(squared_returns: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Compute one Fisher scoring step, holding parameters at an active bound fixed."""
    _, persistence, share = params
    variances = _conditional_variances(squared_returns, params)[:-1]
    residuals = squared_returns - variances
    partials = np.stack(
        [
            np.ones_like(squared_returns),
            variances + share * residuals,
            persistence * residuals,
        ]
    )
    jacobian = decayed_sums(partials[:, :-1], persistence * (1 - share)) / variances[1:]
    gradient = jacobian @ (residuals / variances)[1:]
    is_free = np.where(gradient > 0, params < _UPPER, params > _LOWER)
    jacobian[~is_free] = 0
    return np.linalg.lstsq(jacobian @ jacobian.T, gradient * is_free)[0] * is_free


def fit_garch(returns_pct: np.ndarray) -> tuple[float, ...]:
    """Fit from the best grid point; return omega, alpha, beta, log-likelihood, next volatility."""
    scale = np.mean(returns_pct**2)
    squared_returns = returns_pct**2 / scale
    param_grid = [
        np.array([1 - alpha - beta, alpha + beta, alpha / (alpha + beta or 1)])
        for alpha, beta in itertools.product(_START_ALPHAS, _START_BETAS)
        if alpha + beta < 1
    ]
    best_params = max(
        param_grid, key=lambda params: _log_likelihood(squared_returns, params)
    )
    log_likelihood = _log_likelihood(squared_returns, best_params)
    # Terminates: each step adds at least _MIN_IMPROVEMENT and omega's floor bounds the likelihood.
    while True:
        step = _fisher_scoring_step(squared_returns, best_params)
        candidates = (
            np.clip(best_params + step / 2**halvings, _LOWER, _UPPER)
            for halvings in range(10)
        )
        improved = (
            c
            for c in candidates
            if _log_likelihood(squared_returns, c) > log_likelihood + _MIN_IMPROVEMENT
        )
        if (candidate := next(improved, None)) is None:
            break
        best_params, log_likelihood = candidate, _log_likelihood(
            squared_returns, candidate
        )

    omega, alpha, beta = _to_coefficients(best_params)
    next_volatility = np.sqrt(
        scale * _conditional_variances(squared_returns, best_params)[-1]
    )
    log_likelihood -= len(squared_returns) * np.log(scale) / 2
    return omega * scale, alpha, beta, log_likelihood, next_volatility


def fit_garch_models(bars: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit a model to each ticker's percent returns, given ``min_returns`` or more, not all zero."""

    @F.pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_garch_udf(return_series: pd.Series) -> pd.DataFrame:
        fits = [fit_garch(100 * returns) for returns in return_series]
        return pd.DataFrame(fits, columns=_FIT_COLUMNS)

    return (
        build_return_series(compute_log_returns(bars), min_returns)
        .where(F.exists("log_return", lambda value: value != 0))
        .withColumn("fit", fit_garch_udf("log_return"))
        .select(
            "ticker", F.size("log_return").cast("bigint").alias("return_count"), "fit.*"
        )
    )
