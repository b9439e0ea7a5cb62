"""Forecast each ticker's volatility.

Trailing volatility is a poor predictor: it is noisy and mean-reverting, and one bad closing price
inflates it for weeks. The model starts from a robust long-run level and fits one regression,
pooled across tickers, to predict the deviation from that level using recent returns and ranges.
"""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import compute_log_returns
from candlemill.functions.bars import log_range
from candlemill.functions.periods import annualise_volatility
from candlemill.functions.windows import ticker_window, trailing_window
from candlemill.learning.backtest import (
    BacktestResult,
    clip,
    fit_and_store,
    record_backtest_scores,
    trailing_mean,
    with_feature_vector,
)
from candlemill.sources.scratch import materialize

HORIZON = 30
# In units of log(actual volatility / the ticker's long-run level).
RESIDUAL_SCALE = 0.4

_LONG_RUN_WINDOW = 250
_FEATURES = {
    f"{name}_{n}": (name, n) for name in ("move", "range") for n in (5, 15, 30, 90)
}
# Keeps logarithms finite for tickers with a constant price.
_EPSILON = 1e-6
# Clip features to within a factor of two of the long-run level to prevent extreme forecasts.
_MAX_LOG_RATIO = math.log(2)


def _log_ratio(value: Column, level: Column) -> Column:
    return clip(F.log((value + _EPSILON) / (level + _EPSILON)), _MAX_LOG_RATIO)


def build_volatility_features(bars: DataFrame) -> DataFrame:
    """Build trailing features and forward targets, starting at each ticker's `HORIZON`th return.

    ``actual_pct`` is the volatility of the next `HORIZON` returns, and ``known_on`` is the date
    of the last of those returns.
    """
    window = ticker_window()
    trailing_pct = 100 * annualise_volatility(
        F.stddev_samp("log_return").over(trailing_window(window, HORIZON))
    )
    means = {
        feature: trailing_mean(name, n) for feature, (name, n) in _FEATURES.items()
    }
    levels = {
        f"{name}_level": trailing_mean(name, _LONG_RUN_WINDOW)
        for name in ("move", "range")
    }
    # For Gaussian returns, the standard deviation is sqrt(pi / 2) times the mean absolute return.
    level_pct = 100 * annualise_volatility(math.sqrt(math.pi / 2) * F.abs("move_level"))
    return (
        compute_log_returns(bars)
        .withColumns(
            {"move": F.abs(clip(F.col("log_return"))), "range": clip(log_range())}
        )
        .withColumns(
            {
                "row": F.row_number().over(window),
                "trailing_pct": trailing_pct,
                **means,
                **levels,
            }
        )
        .filter(F.col("row") >= HORIZON)
        .select(
            "ticker",
            "date",
            "trailing_pct",
            level_pct.alias("level_pct"),
            *(
                F.zeroifnull(_log_ratio(F.col(feature), F.col(f"{name}_level"))).alias(
                    feature
                )
                for feature, (name, _) in _FEATURES.items()
            ),
            F.lead("trailing_pct", HORIZON).over(window).alias("actual_pct"),
            F.lead("date", HORIZON).over(window).alias("known_on"),
        )
    )


def train(
    features: DataFrame,
    cutoff: Column,
    model_path: str,
    residual_scale: float = RESIDUAL_SCALE,
) -> None:
    """Fit and save the model using all rows whose target was known by the cutoff.

    Stock splits and stale quotes produce outliers far from a ticker's long-run level. Rows are
    therefore weighted as in a Cauchy loss: 0.5 at ``residual_scale``, and decreasing beyond it.
    """
    label = F.log((F.col("actual_pct") + _EPSILON) / (F.col("level_pct") + _EPSILON))
    weight = 1 / (1 + (label / residual_scale) ** 2)
    train_df = features.filter(F.col("known_on") <= cutoff).withColumn("label", label)
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    fit_and_store(
        regression, train_df, list(_FEATURES), (-0.1, 0.1), model_path, weight
    )


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and add its forecast as ``predicted_pct``."""
    model = LinearRegressionModel.load(model_path)
    return model.transform(with_feature_vector(features, list(_FEATURES))).select(
        *features.columns,
        (F.col("level_pct") * F.exp("prediction")).alias("predicted_pct"),
    )


def backtest(bars: DataFrame, cutoff: Column, output_dir: str) -> BacktestResult:
    """Train up to the cutoff and score later forecasts against a trailing-volatility baseline."""
    features = materialize(build_volatility_features(bars).withColumn("cutoff", cutoff))
    train(features, F.col("cutoff"), f"{output_dir}/model")
    holdout_df = features.filter(
        (F.col("date") > F.col("cutoff")) & F.col("known_on").isNotNull()
    )
    predictions = predict(holdout_df, f"{output_dir}/model").select(
        "ticker", "date", "trailing_pct", "actual_pct", "predicted_pct"
    )
    errors = predictions.agg(
        F.avg(F.abs(F.col("predicted_pct") - F.col("actual_pct"))).alias("model"),
        F.avg(F.abs(F.col("trailing_pct") - F.col("actual_pct"))).alias("baseline"),
    )
    return record_backtest_scores(
        predictions, "mean absolute error", errors, f"{output_dir}/scores"
    )
