"""Join helpers that avoid shuffle skew from hot keys and shuffle as little text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.bloom import BloomFilter
from candlemill.llm.corpus import stored, sanitise_text
from candlemill.operators.salting import salted_join

GROUP_ROWS_COLUMN = "group_rows"
MAX_HOT_GROUPS = 10_000


def skew_join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    max_hot_groups: int = MAX_HOT_GROUPS,
) -> DataFrame:
    """Inner join rows to their groups, broadcasting hot groups to avoid skew.

    ``groups_df`` has one row per group, with its row count in `GROUP_ROWS_COLUMN`. A group is hot
    if it holds more than ``1 / max_hot_groups`` of all rows, so at most ``max_hot_groups`` are
    broadcast. Only the rows of the remaining groups are shuffled. Both inputs are read more than once.
    """
    total_rows = groups_df.agg(F.sum(GROUP_ROWS_COLUMN)).first()[0] or 0
    is_hot = F.col(GROUP_ROWS_COLUMN) > total_rows / max_hot_groups
    hot_groups_df = F.broadcast(groups_df.filter(is_hot))
    non_skewed_df = df.join(hot_groups_df, join_key, "left_anti").join(
        groups_df.filter(~is_hot), join_key
    )
    return df.join(hot_groups_df, join_key).unionByName(non_skewed_df)


def prefilter_by_bucket_size(entries_df: DataFrame, min_bucket_size: int) -> DataFrame:
    """Keep entries whose ``bucket`` has at least ``min_bucket_size`` rows.

    Uses a Bloom filter to avoid shuffling the entries, so the result may include false positives.
    """
    sizes_df = entries_df.groupBy("bucket").count()
    buckets_df = stored(
        sizes_df.filter(F.col("count") >= min_bucket_size).select("bucket")
    )
    bucket_hash = F.xxhash64("bucket")
    return stored(
        BloomFilter(buckets_df, bucket_hash).possible(entries_df, bucket_hash)
    )


def with_bucket_leader(entries_df: DataFrame) -> DataFrame:
    """Add the minimum ``member`` of each ``bucket`` as ``leader`` and drop the leader's own rows."""
    leaders_df = entries_df.groupBy("bucket").agg(F.min("member").alias("leader"))
    joined_df = salted_join(entries_df, leaders_df, "bucket", "member")
    return joined_df.filter(F.col("leader") != F.col("member"))


def with_pair_texts(
    pairs_df: DataFrame, source_df: DataFrame, key_col: Column, text_col: Column
) -> DataFrame:
    """Add ``earlier_text`` and ``later_text`` to materialized pairs of ``earlier`` and ``later`` keys.

    ``source_df`` is scanned once. ``text_col``, the text or a representation of it, is computed and
    shuffled only for keys that pass a Bloom filter of the pairs. The join on ``earlier`` is salted
    because that key may be skewed.
    """
    keys_df = pairs_df.select(F.explode(F.array("earlier", "later")).alias("key"))
    candidates_df = BloomFilter(keys_df, F.xxhash64("key")).possible(
        source_df, F.xxhash64(key_col)
    )
    texts_df = stored(
        candidates_df.select(key_col.alias("key"), text_col.alias("text")).distinct()
    )
    with_earlier_df = salted_join(
        pairs_df, texts_df.toDF("earlier", "earlier_text"), "earlier", "later"
    )
    return with_earlier_df.join(texts_df.toDF("later", "later_text"), "later")


def text_hash() -> Column:
    """Hash the sanitised text, to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(sanitise_text())


def drop_rejected(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents that match a rejected ``doc_id`` and ``text_hash``, preserving all columns.

    Only documents that match a Bloom filter of the rejected ids are shuffled for the anti join.
    """
    rejected_df = stored(
        rejected_df.select("doc_id", "text_hash").distinct().toDF("gone", "gone_hash")
    )
    bloom_filter = BloomFilter(rejected_df, F.xxhash64("gone"))
    doc_id = F.col("doc_id").cast("bigint")
    is_rejected = doc_id.eqNullSafe(rejected_df["gone"]) & (
        text_hash() == rejected_df["gone_hash"]
    )
    false_positives_df = bloom_filter.possible(docs_df, F.xxhash64(doc_id)).join(
        rejected_df.hint("shuffle_hash"), is_rejected, "left_anti"
    )
    return bloom_filter.absent(docs_df, F.xxhash64(doc_id)).union(false_positives_df)
