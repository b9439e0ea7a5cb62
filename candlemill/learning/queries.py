"""Queries that fit machine learning models to the bars in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.data_folder import DataFolder
from candlemill.learning import (
    anomalies,
    garch,
    outperformance,
    profiles,
    regimes,
    volatility_forecast,
)
from candlemill.learning.backtest import holdout_cutoff
from candlemill.sources.scratch import scratch_path


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual volatility of the next 30 returns for the last six months."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "volatility_forecast")
    return volatility_forecast.backtest(
        data.bars, holdout_cutoff(data.as_of), output_dir
    ).predictions


def predict_outperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of outperforming the next day's median.

    Returns predictions and actual outcomes for the last six months.
    """
    data = DataFolder(spark, data_dir)
    output_dir = scratch_path(spark, "outperformance")
    return outperformance.backtest(
        data.bars, holdout_cutoff(data.as_of), output_dir
    ).predictions


def cluster_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by annualised return and volatility."""
    return profiles.compute_risk_clusters(DataFolder(spark, data_dir).bars)


def fit_garch_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast its next-day volatility."""
    return garch.fit_garch_models(DataFolder(spark, data_dir).bars)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with its volatility regime, calm or turbulent."""
    return regimes.detect_daily_regimes(DataFolder(spark, data_dir).bars)


def score_news_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bar relative to its ticker."""
    return anomalies.compute_anomaly_scores(DataFolder(spark, data_dir).bars)
