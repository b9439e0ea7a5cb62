"""Shared forecasting utilities: time-based train/test split, training and evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.windows import ticker_window, trailing_sum
from candlemill.sources.files import Folder
from candlemill.sources.tables import replace_table

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 180

# A larger daily log return is far more often a split or a bad close than a real move.
_MAX_ABS_RETURN = 0.2


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions, with scores for the model and a naive baseline."""

    predictions: DataFrame
    model_score: float | None
    baseline_score: float | None


def holdout_cutoff(as_of: Column) -> Column:
    """Return the last training date for a holdout period ending on ``as_of``."""
    return F.date_sub(as_of, HOLDOUT_DAYS)


def clip(value: Column, limit: float = _MAX_ABS_RETURN) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def trailing_mean(col_name: str, length: int) -> Column:
    """Average a column's non-null values over the ticker's last ``length`` rows."""
    total = trailing_sum(F.zeroifnull(col_name), ticker_window(), length)
    count = trailing_sum(
        F.col(col_name).isNotNull().cast("int"), ticker_window(), length
    )
    return F.try_divide(total, count)


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column expected by MLlib models."""
    return df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def fit_and_store(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    neutral_labels: Sequence[float],
    path: str,
    weight: Column | float = 1.0,
) -> None:
    """Fit a model to the examples' ``label`` column, weighted by ``weight``, and save it.

    Synthetic rows with all-zero features and ``neutral_labels`` act as a weak prior, so
    insufficient training data yields a neutral model instead of an error.
    """
    label = F.explode(F.lit(list(neutral_labels))).alias("label")
    prior = examples.sparkSession.range(1).select(
        label, F.lit(1.0), *[F.lit(0.0)] * len(feature_cols)
    )
    weighted = examples.select("label", F.lit(weight).alias("weight"), *feature_cols)
    training = with_feature_vector(weighted.union(prior), feature_cols)
    with Folder(examples.sparkSession, path).replacement() as staging_path:
        estimator.fit(training).save(staging_path)


def record_backtest_scores(
    predictions: DataFrame, metric: str, scores: DataFrame, path: str
) -> BacktestResult:
    """Store and log one row of ``model`` and ``baseline`` scores."""
    score_row = replace_table(scores.withColumn("metric", F.lit(metric)), path).first()
    log.info("%s: model %s, baseline %s", metric, score_row.model, score_row.baseline)
    return BacktestResult(predictions, score_row.model, score_row.baseline)
