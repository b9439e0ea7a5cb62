"""NumPy helpers for recurrences and matrix products that cannot be expressed in SQL.

Spark packs each ticker's series into arrays on one row, with at most one element per day. Tasks
then process these rows in bounded chunks.
"""

import math
import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.session import task_count
from candlemill.settings import MATRIX_TICKERS

ArrowRows = pa.Table | pa.RecordBatch

_TREE_FAN_IN = 10


def pack_series(df: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
    """Return one row per ticker, with ``date`` and the columns as parallel arrays in date order."""
    series = F.sort_array(F.collect_list(F.struct("date", *columns)))
    return (
        df.groupBy("ticker")
        .agg(
            series.alias("_series"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(
            "ticker", *(f"_series.{name}" for name in ("date", *columns)), *aggregates
        )
    )


def day_axis(packed: DataFrame) -> np.ndarray:
    """Collect the sorted distinct `day_numbers` of all series. The date range bounds the size."""
    days = (
        packed.select(F.explode("date").alias("date"))
        .select(F.unix_date("date"))
        .distinct()
    )
    return np.sort([day for (day,) in days.collect()])


def day_numbers(packed: ArrowRows) -> np.ndarray:
    """Flatten the dates of all packed rows into an array of days since the Unix epoch."""
    return np.asarray(pc.list_flatten(packed["date"]).cast(pa.int32()))


def to_matrix(packed: ArrowRows, column: str, days: np.ndarray) -> np.ndarray:
    """Convert packed series to a matrix with a column per day in sorted ``days``; gaps are NaN."""
    matrix = np.full((packed.num_rows, len(days)), np.nan)
    row_idx = np.repeat(
        np.arange(packed.num_rows), pc.list_value_length(packed[column])
    )
    matrix[row_idx, np.searchsorted(days, day_numbers(packed))] = pc.list_flatten(
        packed[column]
    )
    return matrix


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of at most ``chunk_size`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)


def sum_over_rows(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size 1-D arrays that ``map_fn`` returns for each chunk of a non-empty table.

    Each task sums its own chunks, and a tree reduction combines the partial sums into one array.
    """
    spark = df.sparkSession
    chunk_size = MATRIX_TICKERS.of(spark)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map_fn(chunk) for chunk in iter_chunks(batches, chunk_size))
        yield pa.record_batch(
            {"total": [np.asarray(total, dtype=np.float64).tobytes()]}
        )

    partial_sums = (
        df.coalesce(task_count(spark)).mapInArrow(sum_partition, "total binary").rdd
    )
    depth = max(1, math.ceil(math.log(partial_sums.getNumPartitions(), _TREE_FAN_IN)))
    return partial_sums.map(lambda row: np.frombuffer(row.total)).treeReduce(
        operator.add, depth
    )


def decayed_sums(values: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``result[t] = values[t] + decay * result[t - 1]`` along the last axis.

    ``decay`` must be in [0, 1). Each pass doubles the summed span, so a series needs only about a
    dozen array operations.
    """
    result = np.array(values, dtype=np.float64)
    span = 1
    while span < result.shape[-1]:
        result[..., span:] += decay**span * result[..., :-span]
        span *= 2
    return result
