"""Bounded window functions over ordered series of any length.

Regular series need one shuffle and a plain window. A series too large for one task is numbered
across tasks and split into blocks, each padded with the neighboring rows its window frames need.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import integer_divide
from candlemill.operators.groups import find_oversized_groups, try_repartition_by_keys
from candlemill.operators.ranking import POSITION, number_in_window, position_in_slices
from candlemill.settings import SERIES_ROWS
from candlemill.sources.scratch import materialize

AddColumns = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class SeriesScanner:
    """Applies window functions to whole series, or block by block if ``block_rows`` is set."""

    keys: Sequence[str]
    block_rows: int | None = None

    def scan(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        add_columns: AddColumns,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``add_columns(df, window)`` to each series.

        The function must preserve all rows and columns, and read at most ``before`` preceding
        and ``after`` following rows. Its input also has each row's `POSITION` and `GROUP_SIZE`
        relative to the whole series.
        """
        if self.block_rows is None:
            numbered = number_in_window(
                df, self.keys, order_by, POSITION, F.row_number()
            )
            return add_columns(
                numbered, Window.partitionBy(*self.keys).orderBy(*order_by)
            )

        # A materialized row ID lets even exact duplicates be spread across tasks.
        with_ids = materialize(
            df.withColumn("_identity", F.monotonically_increasing_id())
        )
        numbered = position_in_slices(with_ids, self.keys, order_by).drop("_identity")
        first_block, own_block, last_block = (
            integer_divide(F.col(POSITION) + offset, self.block_rows)
            for offset in (-after, 0, before)
        )
        padded = numbered.withColumn(
            "_block", F.explode(F.sequence(first_block, last_block))
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy(POSITION)
        return (
            add_columns(padded, window)
            .filter(F.col("_block") == own_block)
            .drop("_block")
        )


def apply_over_series(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, SeriesScanner], DataFrame],
) -> DataFrame:
    """Run ``compute`` on regular and oversized series separately, each with a suitable scanner."""
    limit = SERIES_ROWS.of(df.sparkSession)
    if (regular := try_repartition_by_keys(df, keys, limit)) is not None:
        return compute(regular, SeriesScanner(keys))
    oversized_keys = materialize(find_oversized_groups(df, keys, limit).select(*keys))
    regular = df.join(oversized_keys, list(keys), "left_anti").repartition(*keys)
    oversized = df.join(oversized_keys, list(keys), "left_semi")
    return compute(regular, SeriesScanner(keys)).unionByName(
        compute(oversized, SeriesScanner(keys, limit))
    )
