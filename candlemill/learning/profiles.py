"""Cluster tickers by annualised return and volatility."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import compute_log_returns
from candlemill.functions.periods import TRADING_DAYS_PER_YEAR, annualise_volatility
from candlemill.operators.ranking import POSITION, with_position
from candlemill.sources.scratch import materialize

Point = tuple[float, float]

_AXES = {"x": "annual_return", "y": "annual_volatility"}
# Only rounding errors among near-duplicate points can cause this many iterations.
_MAX_PASSES = 200


def _centroid_distances(centroids: Sequence[Point]) -> Column:
    xs, ys = (F.lit(list(axis)) for axis in zip(*centroids))
    return F.zip_with(xs, ys, lambda x, y: F.hypot(F.col("x") - x, F.col("y") - y))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _standardise_features(profiles: DataFrame) -> DataFrame:
    moments = profiles.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(axis)
            for axis, name in _AXES.items()
        )
    ).first()
    return profiles.withColumns(
        {
            axis: (F.col(_AXES[axis]) - mean) / stddev if stddev else F.lit(0.0)
            for axis, (mean, stddev) in moments.asDict().items()
        }
    )


def _init_centroids_by_volatility(points: DataFrame, total: int, k: int) -> list[Point]:
    """Return the centroids of ``k`` near-equal volatility bands; extra rows go to the first ones."""
    band_size, remainder = divmod(total, k)
    band_ends = [band * band_size + min(band, remainder) for band in range(1, k + 1)]
    band = F.size(F.filter(F.lit(band_ends), lambda end: end < F.col(POSITION)))
    ranked = with_position(points, [], ["annual_volatility", "ticker"])
    band_means = (
        ranked.groupBy(band.alias("band")).agg(F.avg("x"), F.avg("y")).collect()
    )
    return [(x, y) for _, x, y in sorted(band_means)]


def _fit_centroids(
    points: DataFrame, centroids: list[Point], max_reassigned: float
) -> list[Point]:
    """Run Lloyd's algorithm until at most ``max_reassigned`` points change cluster.

    Each iteration is a single aggregation.
    """
    previous = None
    for _ in range(_MAX_PASSES):
        nearest = _nearest_centroid(centroids)
        cluster_stats = (
            points.groupBy(nearest.alias("cluster"))
            .agg(
                F.struct(F.avg("x"), F.avg("y")).alias("mean"),
                F.count_if(nearest != _nearest_centroid(previous or centroids)).alias(
                    "moves"
                ),
                F.max(
                    F.struct(F.array_min(_centroid_distances(centroids)), "x", "y")
                ).alias("farthest"),
            )
            .collect()
        )
        if previous and sum(row.moves for row in cluster_stats) <= max_reassigned:
            return previous
        previous = centroids if len(cluster_stats) == len(centroids) else None
        # Reinitialise empty clusters at the point farthest from its nearest centroid.
        farthest_point = max(row.farthest for row in cluster_stats)[1:]
        means = {row.cluster: tuple(row.mean) for row in cluster_stats}
        centroids = [
            means.get(index, farthest_point) for index in range(len(centroids))
        ]
    raise ArithmeticError(f"the risk clusters did not settle in {_MAX_PASSES} passes")


def compute_risk_clusters(
    bars: DataFrame,
    n_clusters: int = 5,
    min_returns: int = 60,
    tolerance: float = 0.005,
) -> DataFrame:
    """Run k-means on standardised return and volatility; ``cluster_id`` increases with volatility.

    Centroids are initialised from equal-sized volatility bands rather than randomly as in MLlib,
    so the result is deterministic and never worse than those bands. At most a ``tolerance``
    fraction of the tickers end up closer to another cluster's mean than to their own.
    """
    profiles = materialize(
        compute_log_returns(bars)
        .groupBy("ticker")
        .agg(
            (F.avg("log_return") * TRADING_DAYS_PER_YEAR).alias("annual_return"),
            annualise_volatility(F.stddev_samp("log_return")).alias(
                "annual_volatility"
            ),
            F.count("*").alias("returns"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )
    points = _standardise_features(profiles)
    total, n_distinct = points.agg(F.count("*"), F.count_distinct("x", "y")).first()
    if not total:
        return profiles.withColumn("cluster_id", F.lit(1))
    initial_centroids = _init_centroids_by_volatility(
        points, total, min(n_clusters, n_distinct)
    )
    centroids = _fit_centroids(points, initial_centroids, tolerance * total)
    assigned = points.withColumn("cluster", _nearest_centroid(centroids))
    means = (
        assigned.groupBy("cluster")
        .agg(F.avg("annual_volatility").alias("mean"))
        .collect()
    )
    cluster_order = [
        row.cluster for row in sorted(means, key=lambda row: (row.mean, row.cluster))
    ]
    cluster_id = F.array_position(F.lit(cluster_order), F.col("cluster")).cast("int")
    return assigned.select(*profiles.columns, cluster_id.alias("cluster_id"))
