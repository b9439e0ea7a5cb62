"""Small relational helpers."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key with all its columns, plus any extra per-key aggregates.

    Uses an aggregation rather than a window, so map-side partial aggregation reduces a hot key
    to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_by, *value_cols)).alias("_last"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .select(*keys, "_last.*", *aggregates)
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that Spark evaluates each only once per row.

    Catalyst's predicate pushdown inlines a projected expression into a filter once for every
    reference. It does not do so across a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_once", F.array(values)).select(
        *df.columns, F.inline_outer("_once")
    )
