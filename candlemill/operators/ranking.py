"""Exact ranks, row numbers and medians within groups of any size.

A window function processes each group in one task. That is cheapest for small groups, but a group
such as all tickers on a date grows with the market, so group sizes are checked first. If a group
is too large, the rows are range-partitioned into slices by sort key. A row's position is then its
position within its slice plus the row counts of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.windows import expanding_window
from candlemill.operators.groups import GROUP_SIZE, find_oversized_groups
from candlemill.session import task_count
from candlemill.settings import RANKING_ROWS
from candlemill.sources.scratch import materialize

RANK = "_rank"
POSITION = "_position"

Order = Sequence[Column | str]

# Boundaries are randomly sampled, so keep the average slice well below the per-task row limit.
_BOUNDARIES_PER_LIMIT = 4


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add `RANK` and `GROUP_SIZE`. Ties share a rank and leave a gap after them.

    Sorts ascending, nulls first. Key values must not be null; empty ``keys`` gives a global rank.
    ``sized_like`` is a DataFrame with the same groups that is cheaper to count than ``df``.
    """
    if _groups_fit_one_task(df if sized_like is None else sized_like, keys):
        # Repartition explicitly, or the window would compute its sort key first and shuffle it too.
        return number_in_window(df.repartition(*keys), keys, order, RANK, F.rank())
    return _rank_in_slices(df, keys, order)


def with_position(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add `POSITION`, a 1-based row number, and `GROUP_SIZE`. See `with_rank` for the arguments."""
    if _groups_fit_one_task(df, keys):
        return number_in_window(df, keys, order, POSITION, F.row_number())
    return position_in_slices(df, keys, order)


def median_by_position(value: Column) -> Column:
    """Return an exact median aggregate for rows that `with_position` has ordered by ``value``."""
    distance_from_middle = F.abs(2 * F.col(POSITION) - F.col(GROUP_SIZE) - 1)
    return F.avg(F.when(distance_from_middle <= 1, value))


def number_in_window(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, rank_expr: Column
) -> DataFrame:
    """Add a window ranking column and `GROUP_SIZE`, for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: rank_expr.over(window).cast("bigint"),
            GROUP_SIZE: F.count("*").over(full_window),
        }
    )


def position_in_slices(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add `POSITION` and `GROUP_SIZE`, for groups known to be too large for one task."""
    sliced, keys = _slice(df, keys, order)
    offsets = _slice_offsets(sliced, keys, F.min("_row").alias("_first_row"))
    position = F.col("_rows_before") + F.col("_row") - F.col("_first_row") + 1
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns, position.alias(POSITION), GROUP_SIZE
    )


def _rank_in_slices(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    keyed, keys = _with_sort_key(materialize(df), keys, order)
    sliced = _assign_range_slices(keyed, keys).drop("_order")
    # Rows on a boundary all tie for first in their slice, so they can be salted across tasks.
    salt = F.pmod(F.xxhash64(*df.columns), task_count(df.sparkSession))
    partition_cols = [*keys, "_slice", "_lane"]
    return (
        sliced.withColumn("_lane", F.when(F.col("_slice") % 2 == 1, salt))
        .repartition(*partition_cols)
        .withColumn(
            RANK, F.rank().over(Window.partitionBy(*partition_cols).orderBy(*order))
        )
        .join(F.broadcast(_slice_offsets(sliced, keys)), [*keys, "_slice"])
        .select(
            *df.columns, (F.col("_rows_before") + F.col(RANK)).alias(RANK), GROUP_SIZE
        )
    )


def _assign_range_slices(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_slice`` without shuffling the input rows. Tied rows always share a slice.

    Boundaries are the sort keys of a few sampled rows per `RANKING_ROWS`. Even slices lie between
    boundaries and odd slices on a boundary. A frequent value is almost certain to be a boundary.
    """
    fraction = min(0.5, _BOUNDARIES_PER_LIMIT / RANKING_ROWS.of(keyed.sparkSession))
    sorted_values = F.sort_array(F.collect_set("_order")).alias("_cuts")
    boundaries = materialize(
        keyed.sample(fraction, seed=0).groupBy(*keys).agg(sorted_values)
    )
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 0

    num_below = F.col("_below")
    sort_key = F.col("_order")
    df = keyed.join(F.broadcast(boundaries), keys, "left").withColumn(
        "_below", F.lit(0)
    )
    # Binary search for the number of boundaries below each row's sort key, one bit at a time.
    for bit in reversed(range(max_boundaries.bit_length())):
        is_above_boundary = F.try_element_at("_cuts", num_below + 2**bit) < sort_key
        df = df.withColumn(
            "_below", num_below + F.when(is_above_boundary, 2**bit).otherwise(0)
        )
    is_boundary = F.get("_cuts", num_below).eqNullSafe(sort_key)
    return df.withColumn("_slice", 2 * num_below + is_boundary.cast("int")).drop(
        "_cuts", "_below"
    )


def _groups_fit_one_task(df: DataFrame, keys: Sequence[str]) -> bool:
    return (
        bool(keys)
        and find_oversized_groups(df, keys, RANKING_ROWS.of(df.sparkSession)).isEmpty()
    )


def _with_sort_key(
    df: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, list[str]]:
    """Add the ``_order`` struct and return the group keys, using a constant key if none exist."""
    sort_cols = [
        F.col(column) if isinstance(column, str) else column for column in order
    ]
    keyed = df.withColumn(
        "_order", F.struct(*(c.alias(f"_{i}") for i, c in enumerate(sort_cols)))
    )
    return (
        (keyed, list(keys))
        if keys
        else (keyed.withColumn("_group", F.lit(0)), ["_group"])
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, list[str]]:
    """Range-partition, sort and materialize the rows so every reader sees the same slices."""
    keyed, keys = _with_sort_key(df, keys, order)
    # The hash is a tiebreaker that lets a long run of ties be split across partitions.
    sliced = (
        keyed.repartitionByRange(*keys, "_order", F.xxhash64(*df.columns))
        .sortWithinPartitions(*keys, "_order")
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    return materialize(sliced), keys


def _slice_offsets(
    sliced: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Materialize one row per group and slice, with its ``_rows_before`` and `GROUP_SIZE`."""
    slice_counts = sliced.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), *aggregates
    )
    window = Window.partitionBy(*keys)
    rows_before = F.sum("_rows").over(
        expanding_window(window.orderBy("_slice"))
    ) - F.col("_rows")
    totals = {"_rows_before": rows_before, GROUP_SIZE: F.sum("_rows").over(window)}
    return materialize(slice_counts.withColumns(totals).drop("_rows"))
