"""Salted join for arbitrarily skewed keys, such as the root of a giant connected component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.session import task_count
from candlemill.settings import JOINED_ROWS


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_col: str,
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Inner or left join a skewed DataFrame to a lookup table with few rows per key.

    Each key's rows are hashed into salt buckets by ``salt_col``, and lookup rows are replicated
    only to the buckets that need them. Salting is skipped if ``row_count`` fits in one task.
    """
    spark = df.sparkSession
    if row_count is not None and row_count <= JOINED_ROWS.of(spark):
        return df.join(lookup_df, join_key, how)
    salted = df.withColumn("_lane", F.pmod(F.xxhash64(salt_col), task_count(spark)))
    salted_lookup = (
        salted.select(join_key, "_lane").distinct().join(lookup_df, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_lane"], how).drop("_lane")
