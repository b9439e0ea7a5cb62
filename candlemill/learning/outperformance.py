"""Predict the probability that a ticker's next return exceeds the cross-sectional median.

Daily returns have a low signal-to-noise ratio, so the model is a logistic regression on a few
bounded features to limit overfitting.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import compute_log_returns
from candlemill.functions.arithmetic import ratio_sort_key
from candlemill.functions.windows import ticker_window
from candlemill.learning.backtest import (
    BacktestResult,
    clip,
    fit_and_store,
    record_backtest_scores,
    trailing_mean,
    with_feature_vector,
)
from candlemill.operators.groups import GROUP_SIZE
from candlemill.operators.ranking import RANK, with_rank
from candlemill.sources.scratch import materialize

_FEATURES = ("standing", "move", "trend_7", "trend_30", "volatility_30", "win_rate_90")


def build_outperformance_features(bars: DataFrame) -> DataFrame:
    """Build trailing features for each return, labelled by whether the next bar ``outperformed``.

    ``known_on`` is the date of the ticker's next bar. The label is null if that bar has no return.
    """
    window = ticker_window()
    returns = compute_log_returns(
        bars.withColumn("known_on", F.lead("date").over(window))
    )
    returns = materialize(
        returns.select(
            "ticker", "date", "known_on", "close", "previous_close", "log_return"
        )
    )
    count_below = F.col(RANK) - 1
    group_size = F.col(GROUP_SIZE)
    is_above_median = 2 * count_below >= group_size
    next_row_is_next_bar = F.lead("date").over(window) == F.col("known_on")
    return (
        with_rank(
            returns, ["date"], [ratio_sort_key(F.col("close"), F.col("previous_close"))]
        )
        .withColumns(
            {
                "move": clip(F.col("log_return")),
                "win": is_above_median.cast("double") - 0.5,
            }
        )
        .withColumn("swing", F.abs("move"))
        .select(
            "ticker",
            "date",
            "log_return",
            ((count_below + 0.5) / group_size - 0.5).alias("standing"),
            "move",
            trailing_mean("move", 7).alias("trend_7"),
            trailing_mean("move", 30).alias("trend_30"),
            trailing_mean("swing", 30).alias("volatility_30"),
            trailing_mean("win", 90).alias("win_rate_90"),
            F.when(next_row_is_next_bar, F.lead(is_above_median).over(window)).alias(
                "outperformed"
            ),
            "known_on",
        )
    )


def train(features: DataFrame, cutoff: Column, model_path: str) -> None:
    """Fit and save the model using only labels known by the cutoff."""
    examples = features.withColumn(
        "label", F.col("outperformed").cast("double")
    ).filter((F.col("known_on") <= cutoff) & F.col("label").isNotNull())
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
    fit_and_store(estimator, examples, _FEATURES, (0.0, 1.0), model_path)


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` of outperformance predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    return model.transform(with_feature_vector(features, _FEATURES)).select(
        *features.columns, vector_to_array("probability")[1].alias("probability")
    )


def _area_under_roc(predictions: DataFrame, score: Column) -> float:
    label = F.col("outperformed").cast("double")
    score_and_labels = predictions.select(
        score.alias("rawPrediction"), label.alias("label")
    )
    return BinaryClassificationEvaluator().evaluate(score_and_labels)


def backtest(bars: DataFrame, cutoff: Column, output_dir: str) -> BacktestResult:
    """Train up to the cutoff and compare holdout predictions with a mean-reversion baseline."""
    features = materialize(
        build_outperformance_features(bars).withColumn("cutoff", cutoff)
    )
    train(features, F.col("cutoff"), f"{output_dir}/model")
    holdout = features.filter(
        (F.col("date") > F.col("cutoff")) & F.col("outperformed").isNotNull()
    )
    predictions = predict(holdout, f"{output_dir}/model")
    auc_scores = bars.sparkSession.range(1).select(
        F.lit(_area_under_roc(predictions, F.col("probability"))).alias("model"),
        F.lit(_area_under_roc(predictions, -F.col("log_return"))).alias("baseline"),
    )
    result = predictions.select("ticker", "date", "outperformed", "probability")
    return record_backtest_scores(
        result, "area under the ROC curve", auc_scores, f"{output_dir}/scores"
    )
