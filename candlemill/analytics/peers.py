"""Approximate nearest neighbour search for similar tickers, avoiding an all-pairs comparison.

As in an inverted file (IVF) index, tickers are clustered into *cells* by their returns, and each
probes only its nearest cells. The number of probes needed depends on the data, so it is tuned to
reach a target recall against an exact search on a fixed-size sample of tickers.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.returns import (
    MIN_STDDEV,
    compute_log_returns,
    build_return_series,
)
from candlemill.functions.periods import in_year_up_to
from candlemill.operators.dense import (
    ArrowRows,
    day_axis,
    iter_chunks,
    sum_over_rows,
    to_matrix,
)
from candlemill.settings import MATRIX_TICKERS
from candlemill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Rows on each side of a tile (candidates and queries), as a multiple of MATRIX_TICKERS.
_TILE_MATRICES = 4

_MATCH_SCHEMA = "ticker string, peer string, similarity double, cell int"


@dataclass(frozen=True)
class PeerSearchConfig:
    """Parameters that determine the search results. Memory settings only affect task sizing.

    An index of n tickers has ``cells_per_root * sqrt(n)`` cells, so selecting a ticker's cells and
    probing one both cost about ``sqrt(n)``. Centroids take 3 KB each and are trained for
    ``training_passes`` iterations. A sample of ``trial_tickers`` tickers is used to tune the
    number of probes to the target ``recall``.
    """

    recall: float = 0.88
    cells_per_root: float = 1.0
    training_passes: int = 3
    trial_tickers: int = 500


def _to_unit_vectors(series: ArrowRows, days: np.ndarray) -> np.ndarray:
    centred = (
        to_matrix(series, "log_return", days) - np.asarray(series["mean"])[:, None]
    )
    centred = np.nan_to_num(centred, copy=False)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Centroids:
    """Unit-length cell centroids with one dimension per day."""

    days: np.ndarray
    centres: np.ndarray

    def by_nearness(self, series: ArrowRows) -> np.ndarray:
        """Return all cell indices for each ticker, sorted by descending cosine similarity."""
        similarity = _to_unit_vectors(series, self.days) @ self.centres.T
        return np.argsort(-similarity, axis=1, kind="stable").astype(np.int32)

    def totals(self, series: ArrowRows) -> np.ndarray:
        """Return each cell's vector sum followed by its ticker count, as one flat array."""
        vectors = _to_unit_vectors(series, self.days)
        totals = np.zeros((len(self.centres), len(self.days) + 1))
        assignments = (vectors @ self.centres.T).argmax(axis=1)
        np.add.at(
            totals, assignments, np.column_stack([vectors, np.ones(len(vectors))])
        )
        return totals.ravel()


def _train_centroids(
    series: DataFrame, centroids: _Centroids, min_size: int, passes: int
) -> _Centroids:
    """Train centroids with spherical k-means, dropping cells too small to supply enough peers."""
    for passes_left in reversed(range(passes)):
        totals = sum_over_rows(series, centroids.totals).reshape(
            len(centroids.centres), -1
        )
        sizes = totals[:, -1]
        centres = (
            centroids.centres + totals[:, :-1] if passes_left else centroids.centres
        )
        centres = centres[sizes >= min_size] if sizes.max() >= min_size else centres[:1]
        norms = np.linalg.norm(centres, axis=1, keepdims=True)
        centroids = _Centroids(centroids.days, centres / np.maximum(norms, MIN_STDDEV))
    return centroids


def _find_nearest_neighbours(
    queries: ArrowRows, candidates: ArrowRows, days: np.ndarray, k: int
) -> pa.Table:
    """Return each query's ``k`` most similar candidates, plus one to allow for a self-match."""
    similarity = _to_unit_vectors(queries, days) @ _to_unit_vectors(candidates, days).T
    num_matches = min(k + 1, candidates.num_rows)
    candidate_idx = np.argpartition(similarity, -num_matches, axis=1)[
        :, -num_matches:
    ].ravel()
    query_idx = np.repeat(np.arange(queries.num_rows), num_matches)
    return pa.table(
        {
            "ticker": queries["ticker"].take(query_idx),
            "peer": candidates["ticker"].take(candidate_idx),
            "similarity": similarity[query_idx, candidate_idx],
            "cell": candidates["cell"].take(candidate_idx),
        }
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("similarity"), "peer")
    return (
        matches.filter(F.col("ticker") != F.col("peer"))
        .withColumn("peer_rank", F.row_number().over(rank_window))
        .filter(F.col("peer_rank") <= k)
    )


def _tune_num_probes(
    series: DataFrame, sample: pa.Table, centroids: _Centroids, k: int, recall: float
) -> int:
    """Return the number of cells to probe to reach the target ``recall`` on the sample."""
    chunk_rows = MATRIX_TICKERS.of(series.sparkSession)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows):
            candidates = chunk.append_column(
                "cell", pa.array(centroids.by_nearness(chunk)[:, 0])
            )
            yield from _find_nearest_neighbours(
                sample, candidates, centroids.days, k
            ).to_batches()

    probe_order = dict(
        zip(sample["ticker"].to_pylist(), centroids.by_nearness(sample).tolist())
    )
    true_peers = _select_top_matches(
        series.mapInArrow(search_exact, _MATCH_SCHEMA), k
    ).collect()
    probes_needed = [
        probe_order[match.ticker].index(match.cell) + 1 for match in true_peers
    ]
    return math.ceil(np.quantile(probes_needed, recall)) if probes_needed else 1


def _assign_probe_cells(
    series: DataFrame, centroids: _Centroids, num_probes: int
) -> DataFrame:
    """Return one row per ticker and probed ``cell``; ``stop`` is the probe rank (0 = own cell)."""
    chunk_rows = MATRIX_TICKERS.of(series.sparkSession)

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows):
            yield chunk.append_column(
                "route", pa.array(list(centroids.by_nearness(chunk)[:, :num_probes]))
            )

    with_probes = materialize(
        series.mapInArrow(add_probes, f"{series.schema.toDDL()}, route array<int>")
    )
    return with_probes.select(
        *series.columns, F.posexplode("route").alias("stop", "cell")
    )


def _search_cells(queries: DataFrame, days: np.ndarray, k: int) -> DataFrame:
    """Match each cell's queries (role ``visitor``) to its members, sharding large cells into tiles."""
    tile_rows = _TILE_MATRICES * MATRIX_TICKERS.of(queries.sparkSession)
    is_member = F.col("stop") == 0
    shard_counts = queries.groupBy("cell").agg(
        F.ceil(F.count_if(is_member) / tile_rows).alias("member_shards"),
        F.ceil(F.count("*") / tile_rows).alias("visitor_shards"),
    )
    # Safe to broadcast: there is one row per cell, and every task already holds all centroids.
    queries = queries.join(
        F.broadcast(shard_counts.filter(F.col("member_shards") > 0)), "cell"
    )

    def assign_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        other_shard = F.explode(F.sequence(F.lit(0), F.col(f"{other_role}_shards") - 1))
        return df.select(
            "*",
            F.lit(role).alias("role"),
            F.pmod(F.xxhash64("ticker"), f"{role}_shards").alias(f"{role}_shard"),
            other_shard.alias(f"{other_role}_shard"),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = np.asarray(tile["role"]) == "visitor"
        return _find_nearest_neighbours(
            tile.filter(is_query), tile.filter(~is_query), days, k
        )

    return (
        assign_tiles(queries, "visitor", "member")
        .unionByName(assign_tiles(queries.filter(is_member), "member", "visitor"))
        .groupBy("cell", "member_shard", "visitor_shard")
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )


def _search_peers(
    series: DataFrame, num_tickers: int, k: int, config: PeerSearchConfig
) -> DataFrame:
    def sample(size: int, seed: int) -> pa.Table:
        return series.orderBy(F.xxhash64("ticker", F.lit(seed))).limit(size).toArrow()

    days = day_axis(series)
    seed_series = sample(
        math.ceil(config.cells_per_root * math.sqrt(num_tickers)), seed=1
    )
    initial_centroids = _Centroids(days, _to_unit_vectors(seed_series, days))
    centroids = _train_centroids(
        series, initial_centroids, 2 * (k + 1), config.training_passes
    )
    num_probes = _tune_num_probes(
        series, sample(config.trial_tickers, seed=2), centroids, k, config.recall
    )
    log.info(
        "each of %d tickers searches %d of %d cells",
        num_tickers,
        num_probes,
        len(centroids.centres),
    )
    return _search_cells(_assign_probe_cells(series, centroids, num_probes), days, k)


def find_similar_tickers(
    bars: DataFrame,
    as_of: Column,
    k: int = 5,
    min_returns: int = 120,
    config: PeerSearchConfig = PeerSearchConfig(),
) -> DataFrame:
    """Find each ticker's ``k`` nearest peers by cosine similarity over a year of centred returns.

    Similarities are exact, but the search is approximate, with a recall of about ``config.recall``.
    """
    returns = compute_log_returns(bars).filter(in_year_up_to(F.col("date"), as_of))
    series = build_return_series(returns, min_returns).filter(
        F.col("deviation") >= MIN_STDDEV
    )
    series = materialize(series.drop("deviation"))
    if num_tickers := series.count():
        matches = _search_peers(series, num_tickers, k, config)
    else:
        matches = bars.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    return _select_top_matches(matches, k).select(
        "ticker", "peer_rank", "peer", "similarity"
    )
