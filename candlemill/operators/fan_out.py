"""A salted join for hot keys with many subscribers, such as a ticker on most watchlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.groups import GROUP_SIZE, find_oversized_groups
from candlemill.settings import JOIN_FAN_OUT
from candlemill.sources.scratch import materialize


class FanOutJoiner:
    """Joins rows to the subscribers of their key, detecting and salting hot keys.

    Adaptive query execution misses this skew because it is in the join's output, not its input.
    Subscribers of a hot key are salted into buckets, and its rows are replicated to each bucket.
    """

    def __init__(self, subscribers: DataFrame, key: str):
        self._subscribers = subscribers
        self._key = key
        max_fan_out = JOIN_FAN_OUT.of(subscribers.sparkSession)
        hot_keys = find_oversized_groups(subscribers, [key], max_fan_out)
        salt_counts = hot_keys.select(
            key, F.ceil(F.col(GROUP_SIZE) / max_fan_out).alias("_lanes")
        )
        self._lanes = None if hot_keys.isEmpty() else materialize(salt_counts)

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join the subscribers with ``df`` on the join key."""
        subscribers, key = self._subscribers, self._key
        if self._lanes is None:
            return subscribers.join(df, key)
        num_salts = F.coalesce("_lanes", F.lit(1))
        salted = subscribers.join(self._lanes, key, "left").select(
            *subscribers.columns,
            F.pmod(F.xxhash64(*subscribers.columns), num_salts).alias("_lane")
        )
        replicated = df.join(self._lanes, key, "left").select(
            *df.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_lane")
        )
        return salted.join(replicated, [key, "_lane"]).drop("_lane")
