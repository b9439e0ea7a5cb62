"""Group size checks that operators use to decide whether a group fits in a single task.

Counting reads only the key columns, and each task shuffles one partial count per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.session import task_count
from candlemill.settings import TASK_ROWS

GROUP_SIZE = "_group_size"


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys and `GROUP_SIZE` of groups with more than ``max_rows`` rows."""
    return _group_sizes(df, keys).filter(F.col(GROUP_SIZE) > max_rows)


def try_repartition_by_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Repartition by ``keys``, or return None if any group has more than ``max_rows`` rows.

    The partition count is based on the row count. Adaptive query execution uses size in bytes, and
    this data compresses so well that most cores would be idle during window operations.
    """
    num_rows, max_group_size = (
        _group_sizes(df, keys)
        .agg(F.sum(GROUP_SIZE), F.max(GROUP_SIZE))
        .fillna(0)
        .first()
    )
    if max_group_size > max_rows:
        return None
    spark = df.sparkSession
    return df.repartition(
        min(task_count(spark), 1 + num_rows // TASK_ROWS.of(spark)), *keys
    )


def _group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(GROUP_SIZE))
