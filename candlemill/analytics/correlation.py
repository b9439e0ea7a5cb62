"""Pairwise correlations within watchlists, and groups of correlated tickers.

Joining series to ticker pairs would shuffle each series once per pair. Instead, each series is
shuffled once per watchlist and correlated with the other members by matrix multiplication. Large
watchlists are split into blocks, and each pair of blocks forms a *tile* processed by one task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import (
    MIN_STDDEV,
    compute_log_returns,
    build_return_series,
)
from candlemill.analytics.watchlists import watchlist_members
from candlemill.operators.dense import day_numbers, to_matrix
from candlemill.operators.fan_out import FanOutJoiner
from candlemill.operators.graphs import component_roots, local_roots
from candlemill.operators.groups import GROUP_SIZE, find_oversized_groups
from candlemill.operators.salting import salted_join
from candlemill.settings import MATRIX_TICKERS
from candlemill.sources.scratch import materialize

MIN_COMMON_DAYS = 60

_PAIR_SCHEMA = (
    "ticker_a string, ticker_b string, common_days bigint, correlation double"
)
# A centred sum of squares below this fraction of the raw sum has lost precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def compute_pairwise_correlations(
    bars: DataFrame, watchlists: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Compute the correlation of log returns for each pair of tickers that share a watchlist."""

    def compute_pairs(tile: pa.Table) -> pa.Table:
        left_idx, right_idx, common_days, correlation = _correlate_tile_pairs(
            tile, min_days
        )
        return pa.table(
            {
                "ticker_a": tile["ticker"].take(left_idx),
                "ticker_b": tile["ticker"].take(right_idx),
                "common_days": common_days,
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )

    return (
        _map_tiles(bars, watchlists, min_days, compute_pairs, _PAIR_SCHEMA)
        .groupBy(
            F.least("ticker_a", "ticker_b").alias("ticker_a"),
            F.greatest("ticker_a", "ticker_b").alias("ticker_b"),
        )
        .agg(
            F.count("*").alias("watchlist_count"),
            F.min("common_days").alias("common_days"),
            F.min("correlation").alias("correlation"),
        )
    )


def find_correlated_groups(
    bars: DataFrame,
    watchlists: DataFrame,
    min_correlation: float = 0.6,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Group watched tickers into connected components of strongly correlated pairs.

    Each group is labelled with its first ticker. A tile emits one edge per ticker rather than one
    per pair, regardless of how many pairs are correlated.
    """

    def compute_edges(tile: pa.Table) -> pa.Table:
        left_idx, right_idx, _, correlation = _correlate_tile_pairs(tile, min_days)
        is_strong = correlation >= min_correlation
        roots = local_roots(tile.num_rows, left_idx[is_strong], right_idx[is_strong])
        return pa.table({"ticker": tile["ticker"], "root": tile["ticker"].take(roots)})

    edges = _map_tiles(
        bars, watchlists, min_days, compute_edges, "ticker string, root string"
    )
    roots = component_roots(edges).toDF("ticker", "root")
    sizes = roots.groupBy(F.col("root").alias("group_ticker")).agg(
        F.count("*").alias("others")
    )
    assignments = (
        bars.select("ticker")
        .distinct()
        .join(watchlist_members(watchlists).select("ticker").distinct(), "ticker")
        .join(roots, "ticker", "left")
        .withColumn("group_ticker", F.coalesce("root", "ticker"))
    )
    with_sizes = salted_join(
        assignments, sizes, "group_ticker", "ticker", "left", roots.count()
    )
    return with_sizes.select(
        "ticker", "group_ticker", (F.zeroifnull("others") + 1).alias("group_size")
    )


def _map_tiles(
    bars: DataFrame,
    watchlists: DataFrame,
    min_days: int,
    tile_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    series = materialize(
        build_return_series(compute_log_returns(bars), min_days).drop("deviation")
    )
    members = watchlist_members(watchlists).join(series, "ticker", "left_semi")
    block_size = (MATRIX_TICKERS.of(bars.sparkSession) + 1) // 2
    num_blocks = F.coalesce(F.ceil(F.col(GROUP_SIZE) / block_size), F.lit(1))
    large_watchlists = find_oversized_groups(members, ["watchlist_id"], block_size)
    tile_assignments = members.join(large_watchlists, "watchlist_id", "left").select(
        "watchlist_id",
        "ticker",
        F.pmod(F.xxhash64("ticker"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner_block"),
    )
    return (
        FanOutJoiner(materialize(tile_assignments), "ticker")
        .join(series)
        .withColumn("tile", F.sort_array(F.array("block", "partner_block")))
        .groupBy("watchlist_id", "tile")
        .applyInArrow(tile_fn, schema)
    )


def _correlate_tile_pairs(tile: pa.Table, min_days: int) -> tuple[np.ndarray, ...]:
    """Return both row indices, common days and correlation for pairs with enough common days."""
    returns = to_matrix(tile, "log_return", np.unique(day_numbers(tile)))
    returns -= np.asarray(tile["mean"])[:, None]
    block = np.asarray(tile["block"])
    partner_block = np.asarray(tile["partner_block"])
    left = np.flatnonzero(block <= partner_block)
    right = np.flatnonzero(block >= partner_block)
    common_days, correlation = _correlate(returns[left], returns[right], min_days)
    has_min_days = common_days >= min_days
    i, j = np.nonzero(
        np.triu(has_min_days, k=1) if block[0] == partner_block[0] else has_min_days
    )
    return left[i], right[j], common_days[i, j], correlation[i, j]


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return common days and Pearson correlation per left/right row pair; NaN means missing."""
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    common_days = has_x @ has_y.T
    count = np.maximum(common_days, 2)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    xx = sum_sq_x - sum_x**2 / count
    yy = sum_sq_y - sum_y**2 / count
    xy = x @ y.T - sum_x * sum_y / count

    is_unstable = (xx < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        yy < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for i, j in np.argwhere(is_unstable & (common_days >= min_days)):
        common_mask = (has_x[i] * has_y[j]) > 0
        scatter = (
            np.cov(x[i, common_mask], y[j, common_mask], ddof=0) * common_days[i, j]
        )
        xx[i, j], xy[i, j], _, yy[i, j] = scatter.flat

    has_variance = np.minimum(xx, yy) >= MIN_STDDEV**2 * (count - 1)
    return common_days.astype(np.int64), xy / np.sqrt(
        np.where(has_variance, xx * yy, np.nan)
    )
