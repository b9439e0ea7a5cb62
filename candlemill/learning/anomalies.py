"""Per-ticker multivariate anomaly scores based on each bar's return, range and volume.

A ticker's baseline is the median and robust scale of each feature, plus their correlations.
Each bar is scored by its Mahalanobis distance from that baseline over its non-null features, so
a wide range contributes less when high volume already explains it.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.returns import with_log_return
from candlemill.functions.bars import log_range
from candlemill.functions.windows import ticker_window
from candlemill.learning.backtest import clip

# Prior scale of each feature. A ticker's own estimate dominates once it has more than a few bars.
_PRIOR_SPREADS = {"return": 0.02, "range": 0.4, "volume": 0.4}
_PRIOR_BARS = 10
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Shrinkage keeps the correlation matrix invertible.
_CORRELATION_WEIGHT = 0.9
_VOLUME_LOOKBACK = 20


def _with_features(bars: DataFrame) -> DataFrame:
    # Volume drifts over the years and jumps at splits, so compare it with its trailing average.
    avg_log_volume = F.avg("log_volume").over(
        ticker_window().rowsBetween(-_VOLUME_LOOKBACK, -1)
    )
    return (
        with_log_return(bars)
        .withColumn("log_volume", F.when(F.col("volume") > 0, F.log("volume")))
        .select(
            "ticker",
            "date",
            F.col("log_return").alias("return"),
            F.when(log_range() > 0, F.log(log_range())).alias("range"),
            (F.col("log_volume") - avg_log_volume).alias("volume"),
        )
    )


def _with_z_scores(features: DataFrame) -> DataFrame:
    window = Window.partitionBy("ticker")

    def z_score(name: str) -> Column:
        count = F.count(name).over(window)
        sample_spread = F.median(F.abs(name)).over(window) / _NORMAL_MAD
        prior = _PRIOR_SPREADS[name]
        spread = (count * sample_spread + _PRIOR_BARS * prior) / (count + _PRIOR_BARS)
        return F.col(name) / F.greatest(spread, F.lit(prior / 5))

    centred = {
        name: F.col(name) - F.median(name).over(window) for name in _PRIOR_SPREADS
    }
    return features.withColumns(centred).withColumns(
        {n: z_score(n) for n in _PRIOR_SPREADS}
    )


def _with_correlations(z_scores: DataFrame) -> DataFrame:
    """Add pairwise feature correlations, using 0 for bars where either feature is null."""

    def moment(a: str, b: str) -> Column:
        product = clip(F.col(a), 3) * clip(F.col(b), 3)
        return F.sum(product).over(Window.partitionBy("ticker")) + _PRIOR_BARS * (
            a == b
        )

    def correlation(a: str, b: str) -> Column:
        value = _CORRELATION_WEIGHT * moment(a, b) / F.sqrt(moment(a, a) * moment(b, b))
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), value).otherwise(0.0)

    pairs = itertools.combinations(_PRIOR_SPREADS, 2)
    return z_scores.withColumns({f"{a}_{b}": correlation(a, b) for a, b in pairs})


def _squared_mahalanobis_distance() -> Column:
    x, y, z = (F.zeroifnull(name) for name in _PRIOR_SPREADS)
    xy, xz, yz = (
        F.col(f"{a}_{b}") for a, b in itertools.combinations(_PRIOR_SPREADS, 2)
    )
    # Each feature contributes its residual after regressing on the preceding features.
    y_residual, y_variance = y - xy * x, 1 - xy * xy
    slope = (yz - xy * xz) / y_variance
    z_residual = z - xz * x - slope * y_residual
    z_variance = 1 - xz * xz - slope * slope * y_variance
    return (
        x * x
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )


def compute_anomaly_scores(bars: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return each bar's z-scores, overall ``score`` (about 1 on a normal day) and ``is_news`` flag.

    News affects several features at once and increases trading activity. A high score without
    a wide range or high volume suggests a bad close or a split, and is not flagged as ``is_news``.
    """
    feature_count = sum(F.col(name).isNotNull().cast("int") for name in _PRIOR_SPREADS)
    score = F.sqrt(
        _squared_mahalanobis_distance() / F.greatest(feature_count, F.lit(1))
    )
    magnitudes = (
        F.struct(F.abs(n).alias("size"), F.lit(n).alias("name")) for n in _PRIOR_SPREADS
    )
    is_high_activity = F.zeroifnull(F.greatest("range", "volume")) >= 2
    return (
        _with_correlations(_with_z_scores(_with_features(bars)))
        .withColumn("score", score)
        .select(
            "ticker",
            "date",
            *(F.col(name).alias(f"{name}_z") for name in _PRIOR_SPREADS),
            "score",
            F.when(feature_count > 0, F.greatest(*magnitudes)["name"]).alias(
                "main_cause"
            ),
            ((F.col("score") >= threshold) & is_high_activity).alias("is_news"),
        )
    )
