"""Per-line signatures for the similarity join, computed using only built-in functions.

A signature contains the `LINE_KEY` columns; the ``size`` of the line's word set; the `BITMAPS`; the
``prefix`` of its words, sorted rarest first; and ``n_rare``, the number of prefix words that occur
in fewer than roughly `FREQUENT_COUNT` lines.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import integer_divide
from candlemill.llm.corpus import stored
from candlemill.session import default_settings
from candlemill.sources.scratch import Materialize, cached

# A word's frequency level increases by this much each time its count doubles.
LEVELS_PER_DOUBLING = 2
FREQUENT_COUNT = 256
FREQUENT_LEVEL = int(LEVELS_PER_DOUBLING * math.log2(FREQUENT_COUNT))

# 64-bit parity bitmaps per line, as name -> (hash mask, minimum size class that uses the bitmap).
# The first covers all words. The others cover only words whose hash has the mask bits set.
BITMAPS = {
    "bitmap_all": (0, 0),
    "bitmap_a": (64, 6),
    "bitmap_b": (128, 8),
    "bitmap_ab": (192, 8),
}
LINE_KEY = ["doc_id", "line_no", "line_crc"]

# Selects the lines that need a signature. Its input has `LINE_KEY`, ``size``, and two independent
# hashes of the word set, ``set_hash`` and ``check_hash``.
LineSelector = Callable[[DataFrame], DataFrame]

_OTHER_WHITESPACE = "\t\v\f\r"

# Spark's fast aggregation hash map holds 65,536 keys by default, far too few for a vocabulary.
_HASH_AGGREGATE_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds for the Jaccard threshold ``p / q``. Integer math avoids losing pairs to rounding."""

    p: int
    q: int

    def allows(self, diff_size: Column, total_size: Column) -> Column:
        """Return whether two lines with this symmetric difference size meet the threshold."""
        return diff_size.cast("bigint") * (self.q + self.p) <= total_size * (
            self.q - self.p
        )

    def reach(self, size: Column, position: Column | int = 0) -> Column:
        """Return the maximum size of a match, given the position of the first shared word."""
        return integer_divide((size - position) * (self.p + self.q), self.p) - size

    def prefix_as_larger(self, size: Column) -> Column:
        """Return the prefix length guaranteed to share a word with any smaller match."""
        return (integer_divide(size * (self.q - self.p), self.q) + 1).cast("int")

    def prefix_as_smaller(self, size: Column) -> Column:
        """Return the prefix length for matches of equal or larger size, which need more overlap."""
        return (integer_divide(size * (self.q - self.p), self.q + self.p) + 1).cast(
            "int"
        )


def size_class_of(size: Column) -> Column:
    """Return the log2 size class. Sizes within a class differ by less than a factor of two."""
    return F.floor(F.log2(size)).cast("int")


def explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``text`` for each line, skipping rows with a null id."""
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    return docs.select(F.col("doc_id").cast("bigint"), exploded).dropna(subset="doc_id")


def word_hashes() -> Column:
    """Return the 64-bit hashes of the distinct words in a line's text."""
    # Splitting on a single character is four times as fast as splitting on a regex.
    text = normalized = F.col("text")
    has_other_whitespace = F.lit(False)
    for character in _OTHER_WHITESPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
        has_other_whitespace |= text.contains(character)
    # Checking for a character is much cheaper than a replace that finds nothing.
    lowercased = F.lower(F.when(has_other_whitespace, normalized).otherwise(text))
    hashes = F.transform(F.split(lowercased, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def every_line(lines: DataFrame) -> DataFrame:
    """Return all lines, including those with no words. This is the identity `LineSelector`."""
    return lines


def _build_word_frequency_levels(lines: DataFrame, bucket_bits: int) -> Column:
    """Return an array with the frequency level (log-scaled word count) of each hash bucket.

    Any fixed word order keeps the join exact. This lookup has a bounded size, so every task can
    hold it in memory and sort a line's words without a shuffle.
    """
    # Each task shuffles a partial count for most buckets, so coalesce to one task per core.
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    words = (
        lines.select("words").coalesce(n_cores).select(F.explode("words").alias("word"))
    )
    buckets = words.select(F.col("word").bitwiseAND(2**bucket_bits - 1).alias("id"))
    counts = buckets.groupBy("id").count()
    all_buckets = lines.sparkSession.range(2**bucket_bits).join(
        counts.hint("shuffle_hash"), "id", "left"
    )
    entry = F.shiftleft("id", 7) + F.zeroifnull(
        F.floor(LEVELS_PER_DOUBLING * F.log2("count"))
    )
    levels = F.transform(
        F.sort_array(F.collect_list(entry)), lambda e: (e % 128).cast("tinyint")
    )
    return all_buckets.agg(levels).scalar()


def native_signatures(
    docs: DataFrame,
    jaccard: JaccardBounds,
    rarity_bits: int,
    keep: Materialize = stored,
    choose: LineSelector = every_line,
) -> DataFrame:
    """Compute signatures for the lines selected by ``choose`` and materialize them with ``keep``.

    Texts are tokenized once, and the word hashes are cached on executor disks during line
    selection. Only the words of the selected lines are counted and sorted.
    """
    words = F.sort_array(word_hashes())
    lines = explode_lines(docs).withColumns(
        {"line_crc": F.crc32("text"), "words": words}
    )
    word_sets = lines.drop("text").withColumns(
        {
            "size": F.size("words"),
            "set_hash": F.xxhash64("words"),
            "check_hash": F.hash("words"),
        }
    )
    with cached(word_sets, StorageLevel.DISK_ONLY):
        selected = choose(word_sets)
        with default_settings(docs.sparkSession, _HASH_AGGREGATE_CONF):
            return keep(_signatures(selected, jaccard, rarity_bits))


def _signatures(
    lines: DataFrame, jaccard: JaccardBounds, rarity_bits: int
) -> DataFrame:
    shifted_levels = _table(level << 56 for level in range(128))

    def to_sort_key(word: Column) -> Column:
        level = shifted_levels[F.col("rarities")[word.bitwiseAND(2**rarity_bits - 1)]]
        return F.coalesce(level, F.lit(0)).bitwiseOR(word.bitwiseAND(2**56 - 1))

    size = F.size("words").cast("bigint")
    max_class = size_class_of(jaccard.reach(size))
    bitmaps = (
        F.when(max_class >= min_class, _parity_bitmap(mask)).otherwise(0).alias(name)
        for name, (mask, min_class) in BITMAPS.items()
    )
    truncated_hashes = F.transform("prefix", lambda word: word.bitwiseAND(2**31 - 1))
    min_frequent_key = FREQUENT_LEVEL << 56
    return (
        # Lambdas cannot contain subqueries. Catalyst inlines this one because it is used only once.
        lines.withColumn("rarities", _build_word_frequency_levels(lines, rarity_bits))
        .select(
            *LINE_KEY, F.sort_array(F.transform("words", to_sort_key)).alias("words")
        )
        # As a separate column, the slice uses codegen instead of being interpreted with the lambdas.
        .withColumn("prefix", F.slice("words", 1, jaccard.prefix_as_larger(size)))
        .select(
            *LINE_KEY,
            *bitmaps,
            size.alias("size"),
            F.size(F.filter("prefix", lambda word: word < min_frequent_key)).alias(
                "n_rare"
            ),
            truncated_hashes.cast("array<int>").alias("prefix"),
        )
    )


def _parity_bitmap(mask: int) -> Column:
    """Build a bitmap where each hash matching ``mask`` flips the bit indexed by its low six bits."""
    index_mask = mask | 63
    bit_lookup = _table(
        (byte & mask == mask) << byte % 64 for byte in range(index_mask + 1)
    )
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        "words",
        zero,
        lambda acc, word: acc.bitwiseXOR(bit_lookup[word.bitwiseAND(index_mask)]),
    )


def _table(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit values. In a lambda, a lookup is cheaper than computing."""
    signed = (value - (value >> 63 << 64) for value in values)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")
