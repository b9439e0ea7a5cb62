"""The market factor: the first principal component of all tickers' returns.

The matrix ``X`` of standardised returns has one row per ticker and stays on the executors. Its
leading right singular vector has only one entry per date, so it is computed first, as the leading
eigenvector of ``X'X``. Loadings are then obtained by projecting each row onto that vector.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import (
    MIN_STDDEV,
    compute_log_returns,
    build_return_series,
)
from candlemill.operators.dense import day_axis, iter_chunks, sum_over_rows, to_matrix
from candlemill.settings import MATRIX_DAYS, MATRIX_TICKERS
from candlemill.sources.scratch import materialize

MatMulFn = Callable[[np.ndarray], np.ndarray]

_BLOCK_WIDTH = 8
_RESIDUAL_TOLERANCE = 1e-10


def compute_leading_eigenpair(matmul: MatMulFn, size: int) -> tuple[float, np.ndarray]:
    """Compute the leading eigenpair of a symmetric operator using matrix-free block Lanczos."""
    basis = np.empty((size, 0))
    products = np.empty((size, 0))
    block = np.random.default_rng(0).standard_normal((size, min(_BLOCK_WIDTH, size)))
    while True:
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        block = matmul(block)
        products = np.hstack([products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalue = eigenvalues[-1]
        eigenvector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            products @ eigenvectors[:, -1] - eigenvalue * eigenvector
        )
        if residual <= _RESIDUAL_TOLERANCE * eigenvalue or basis.shape[1] == size:
            return float(eigenvalue), eigenvector


def _standardise_returns(chunk: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    mean, stddev = (np.asarray(chunk[name])[:, None] for name in ("mean", "deviation"))
    return np.nan_to_num(
        (to_matrix(chunk, "log_return", days) - mean) / stddev, copy=False
    )


def _build_gram_operator(series: DataFrame, days: np.ndarray) -> MatMulFn:
    """Return a function that multiplies by ``X'X``.

    A small Gram matrix is precomputed in one pass; otherwise each call makes a pass over the data.
    """

    def gram_product(block: np.ndarray | None = None) -> np.ndarray:
        def partial_product(chunk: pa.RecordBatch) -> np.ndarray:
            returns = _standardise_returns(chunk, days)
            return (returns.T @ (returns if block is None else returns @ block)).ravel()

        return sum_over_rows(series, partial_product).reshape(days.size, -1)

    return (
        gram_product().dot
        if days.size <= MATRIX_DAYS.of(series.sparkSession)
        else gram_product
    )


def compute_market_factor(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each ticker's market factor loading and the factor's explained variance ratio."""
    series = build_return_series(compute_log_returns(bars), min_returns)
    series = materialize(series.filter(F.col("deviation") >= MIN_STDDEV))
    days = day_axis(series)
    if not days.size:
        return series.select("ticker").withColumns(
            {"loading": F.lit(0.0), "explained_share": F.lit(0.0)}
        )

    variance, factor = compute_leading_eigenpair(
        _build_gram_operator(series, days), days.size
    )
    chunk_rows = MATRIX_TICKERS.of(bars.sparkSession)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows):
            loading = pa.array(
                _standardise_returns(chunk, days) @ factor / np.sqrt(variance)
            )
            yield chunk.select(["ticker", "squares"]).append_column("loading", loading)

    # The sum of squares of n standardised returns is n - 1.
    loadings = materialize(
        series.withColumn("squares", F.size("date") - 1).mapInArrow(
            project, "ticker string, squares int, loading double"
        )
    )
    loading_sum, total_variance = loadings.agg(
        F.sum("loading"), F.sum("squares")
    ).first()
    return loadings.select(
        "ticker",
        (F.col("loading") * (-1 if loading_sum < 0 else 1)).alias("loading"),
        F.lit(variance / total_variance).alias("explained_share"),
    )
