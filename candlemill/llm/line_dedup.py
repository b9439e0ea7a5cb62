"""Near-duplicate line removal across a corpus, using an exact set similarity join.

Each line is lower-cased and split on ASCII whitespace into a set of words. A line is removed if its
Jaccard similarity with any earlier line, ordered by ``doc_id`` and then position, meets the
threshold. The join follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008), and by default uses only built-in functions:

1. Deduplicate lines with identical word sets, keeping the first, so exact duplicates skip the join.
2. Count word frequencies over the remaining lines and sort each line's words rarest first.
3. Join on prefixes only, since two similar lines must share a word early in that order. Length,
   positional and bitmap filters then prune nearly all false positives.
4. Verify the remaining candidate pairs against their full word sets.

One earlier match is enough to remove a line. When many lines share a prefix word, each is first
compared only with the earliest (the bucket leader). Two lines resolved this way are never paired.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm import joins
from candlemill.llm.bloom import BloomFilter
from candlemill.llm.corpus import stored
from candlemill.llm.line_signatures import (
    BITMAPS,
    FREQUENT_COUNT,
    LINE_KEY,
    LineSelector,
    JaccardBounds,
    native_signatures,
    explode_lines,
    size_class_of,
    word_hashes,
)
from candlemill.operators.rows import union_by_name
from candlemill.session import default_settings
from candlemill.sources.scratch import Materialize, cached_tables

THRESHOLD = 0.8
RARITY_BITS = 20

# Minimum bucket size for comparing with the leader first. Only frequent words reach this size.
_CROWD = FREQUENT_COUNT

# Join short and long lines in separate passes to halve the shuffle files on disk at any one time.
_ALL_SIZE_CLASSES = range(32)
_SIZE_CLASS_TIERS = (_ALL_SIZE_CLASSES[:6], _ALL_SIZE_CLASSES[6:])

_ENTRY_COLUMNS = ["doc_id", "line_no", "size", "position", *BITMAPS]
_POSITION_BITS = 26

# Hashes do not compress, and small batches limit memory usage on long lines.
_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "500",
}


def duplicate_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    rarity_bits: int = RARITY_BITS,
    sign: Callable[
        [DataFrame, JaccardBounds, int, Materialize, LineSelector], DataFrame
    ] = native_signatures,
) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``line_crc`` and ``match`` for lines with an earlier match.

    Line numbers are zero-based, and ``match`` holds the ``doc_id`` and ``line_no`` of one earlier
    matching line. The threshold is inclusive. Lines with no words and rows with a null id are
    ignored. When rows share an id, lines with the same number do not precede each other.

    Words are counted in ``2 ** rarity_bits`` hash buckets and sorted by ``sign``. If executors can
    run Python, `arrow_signatures` is cheaper. Both options affect performance, never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    jaccard = JaccardBounds(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    exact_matches = []

    def drop_exact_duplicates(lines: DataFrame) -> DataFrame:
        non_empty = lines.filter(F.col("size") > 0)
        exact_matches.append(stored(_find_exact_duplicates(non_empty)))
        return _drop_matched_lines(non_empty, exact_matches[-1], materialize)

    with default_settings(
        docs.sparkSession, _CACHE_CONF
    ), cached_tables() as materialize:
        signatures = sign(
            docs, jaccard, rarity_bits, materialize, drop_exact_duplicates
        )
        leader_matches = _verified(
            _find_leader_pairs(signatures, jaccard), docs, jaccard
        )
        other_matches = _verified(
            _find_unresolved_pairs(signatures, leader_matches, jaccard), docs, jaccard
        )
    return (
        union_by_name([*exact_matches, leader_matches, other_matches])
        .groupBy(LINE_KEY)
        .agg(F.min("match").alias("match"))
    )


def remove_duplicate_lines(
    docs: DataFrame, drop_emptied: bool = False, **options
) -> DataFrame:
    """Remove the `duplicate_lines` from each document's ``text``, preserving all columns.

    Texts with no duplicate lines, including nulls, are unchanged. With ``drop_emptied``, documents
    that lose all their words are dropped. Only potentially affected documents are shuffled.
    """
    duplicate_keys = F.collect_list(_line_key(F.col("line_no"), F.col("line_crc")))
    removals = duplicate_lines(docs, **options).groupBy("doc_id").agg(duplicate_keys)
    removals = stored(removals.toDF("cut_doc_id", "cut_marks"))
    doc_id = F.col("doc_id").cast("bigint")
    bloom = BloomFilter(removals, F.xxhash64("cut_doc_id"))

    def rebuild_text(lines: Column) -> Column:
        line_keys = F.transform(
            lines, lambda line, line_no: _line_key(line_no, F.crc32(line))
        )
        retained_keys = F.array_except(line_keys, "cut_marks")
        return F.array_join(
            F.transform(retained_keys, lambda key: lines[F.shiftright(key, 32)]), "\n"
        )

    rewritten = (
        bloom.possible(docs, F.xxhash64(doc_id))
        .select(F.struct("*").alias("row"), doc_id.alias("cut_doc_id"))
        .join(removals.hint("shuffle_hash"), "cut_doc_id", "left")
        # The single-element array makes Spark split and rejoin the text once, not per reference.
        .withColumn(
            "rest",
            F.explode(F.transform(F.array(F.split("row.text", "\n")), rebuild_text)),
        )
    )
    if drop_emptied:
        rewritten = rewritten.filter(
            F.col("rest").isNull() | F.col("rest").rlike(r"\S")
        )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    unaffected = bloom.absent(docs, F.xxhash64(doc_id))
    return unaffected.union(rewritten.select(row.alias("row")).select("row.*"))


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Find lines with the same word set as an earlier line by comparing two hashes of the set."""
    set_hashes = lines.select(
        F.col("set_hash").alias("bucket"), "check_hash", *LINE_KEY
    )
    candidates = joins.prefilter_by_bucket_size(set_hashes, 2)
    first = F.min(F.struct("doc_id", "line_no", "check_hash")).alias("first")
    first_per_bucket = candidates.groupBy("bucket").agg(
        first, F.count("*").alias(joins.GROUP_ROWS_COLUMN)
    )
    is_duplicate = (_line_struct("first") < _line_struct()) & (
        F.col("first.check_hash") == F.col("check_hash")
    )
    joined = joins.skew_join_groups(candidates, stored(first_per_bucket), "bucket")
    return joined.filter(is_duplicate).select(
        *LINE_KEY, _line_struct("first").alias("match")
    )


def _drop_matched_lines(
    lines: DataFrame, matches: DataFrame, materialize: Materialize
) -> DataFrame:
    """Return only unmatched lines. Prefer to `_split_by_match` when too many match to store."""
    key_hash = F.xxhash64(*LINE_KEY)
    bloom = BloomFilter(matches, key_hash)
    # A Parquet round trip would make array elements nullable, adding a null check for every word.
    false_positives = materialize(
        bloom.possible(lines, key_hash).join(matches, LINE_KEY, "left_anti")
    )
    return union_by_name([bloom.absent(lines, key_hash), false_positives])


def _split_by_match(
    signatures: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into matched and unmatched. Only Bloom filter hits are shuffled."""
    key_hash = F.xxhash64(*LINE_KEY)
    bloom = BloomFilter(matches, key_hash)
    joined = stored(
        bloom.possible(signatures, key_hash).join(matches, LINE_KEY, "left")
    )
    false_positives = joined.filter(F.col("match").isNull()).drop("match")
    return joined.dropna(subset="match"), union_by_name(
        [bloom.absent(signatures, key_hash), false_positives]
    )


def _build_prefix_index(
    lines: DataFrame,
    jaccard: JaccardBounds,
    as_smaller: bool,
    size_classes: range = _ALL_SIZE_CLASSES,
) -> DataFrame:
    """Explode prefixes into rows. ``bucket`` combines the word and the larger line's size class."""
    size = F.col("size")
    size_class = F.col("size_class")
    position = F.col("position")
    max_size = jaccard.reach(size) if as_smaller else size
    prefix_length = (
        jaccard.prefix_as_smaller(size)
        if as_smaller
        else jaccard.prefix_as_larger(size)
    )
    candidate_classes = F.sequence(size_class_of(size), size_class_of(max_size))
    bitmaps = {
        name: F.when(size_class >= min_class, F.col(name)).otherwise(0)
        for name, (_, min_class) in BITMAPS.items()
    }
    return (
        lines.filter(
            (max_size >= 2**size_classes.start) & (size < 2**size_classes.stop)
        )
        .withColumn("size_class", F.explode(candidate_classes))
        .filter(size_class.between(size_classes[0], size_classes[-1]))
        .withColumns(bitmaps)
        .select(
            "*",
            F.posexplode(F.slice("prefix", 1, prefix_length)).alias("position", "word"),
        )
        # Prune positions too late in the prefix to produce a match in the next size class.
        .filter(
            jaccard.reach(size, position) >= _bit_mask(size_class)
            if as_smaller
            else F.lit(True)
        )
        .select(
            (F.shiftleft(F.col("word").cast("bigint"), 6) + size_class).alias("bucket"),
            (position >= F.col("n_rare")).alias("is_frequent"),
            *_ENTRY_COLUMNS,
        )
    )


def _may_match(
    left: dict[str, Column], right: dict[str, Column], jaccard: JaccardBounds
) -> Column:
    """Check the length and positional filters (a single size bound) and the bitmap filter."""
    max_right_size, max_left_size = (
        jaccard.reach(line["size"], line["position"]) for line in (left, right)
    )
    sizes_compatible = (right["size"] <= max_right_size) & (
        left["size"] <= max_left_size
    )
    # Each word in the symmetric difference flips one bit in one of four disjoint bitmap parts.
    diff_all, a, b, ab = (left[name].bitwiseXOR(right[name]) for name in BITMAPS)
    diff_rest = diff_all.bitwiseXOR(a).bitwiseXOR(b).bitwiseXOR(ab)
    min_diff_size = sum(
        map(F.bit_count, (a.bitwiseXOR(ab), b.bitwiseXOR(ab), ab)),
        F.bit_count(diff_rest),
    )
    total_size = left["size"] + right["size"]
    # Check the first bitmap first because it is the most selective filter.
    return (
        jaccard.allows(F.bit_count(diff_all), total_size)
        & sizes_compatible
        & jaccard.allows(min_diff_size, total_size)
    )


def _find_leader_pairs(signatures: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    frequent_entries = _build_prefix_index(signatures, jaccard, as_smaller=True).filter(
        "is_frequent"
    )
    hot_buckets = joins.prefilter_by_bucket_size(frequent_entries, _CROWD).select(
        "bucket", F.struct(*_ENTRY_COLUMNS).alias("member")
    )
    is_candidate = _may_match(_entry_fields("leader"), _entry_fields("member"), jaccard)
    candidates = joins.with_bucket_leader(hot_buckets).filter(is_candidate)
    return candidates.select(
        _line_struct("leader").alias("earlier"), _line_struct("member").alias("later")
    )


def _find_unresolved_pairs(
    signatures: DataFrame, leader_matches: DataFrame, jaccard: JaccardBounds
) -> DataFrame:
    """Return all pairs that pass the filters, except those where both lines are resolved."""
    resolved, unresolved = _split_by_match(signatures, leader_matches)

    def join_on_prefix(
        smaller_index: DataFrame, larger_lines: DataFrame, size_classes: range
    ) -> DataFrame:
        larger_index = _build_prefix_index(larger_lines, jaccard, False, size_classes)
        smaller, larger = (
            _unpack_entry(side, size_classes) for side in ("smaller", "larger")
        )
        line_ids = smaller["line"], larger["line"]
        same_bucket = smaller["bucket"] == larger["bucket"]
        is_ordered = (smaller["size"] < larger["size"]) | (
            smaller["size"] == larger["size"]
        ) & (line_ids[0] < line_ids[1])
        condition = same_bucket & _may_match(smaller, larger, jaccard) & is_ordered
        pairs = (
            _pack_entries(larger_index)
            .alias("larger")
            .join(_pack_entries(smaller_index).alias("smaller"), condition)
        )
        return stored(
            pairs.select(F.least(*line_ids), F.greatest(*line_ids)).toDF(
                "earlier", "later"
            )
        )

    tier_pairs = [
        join_on_prefix(
            _build_prefix_index(signatures, jaccard, True, tier), unresolved, tier
        )
        for tier in _SIZE_CLASS_TIERS
    ]
    bucket_hash = F.xxhash64("bucket")
    resolved_bloom = BloomFilter(
        _build_prefix_index(resolved, jaccard, as_smaller=False), bucket_hash
    )
    overlapping_entries = resolved_bloom.possible(
        _build_prefix_index(unresolved, jaccard, as_smaller=True), bucket_hash
    )
    return union_by_name(
        [*tier_pairs, join_on_prefix(overlapping_entries, resolved, _ALL_SIZE_CLASSES)]
    )


def _verified(pairs: DataFrame, docs: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Verify pairs on their full word sets and return each later line with its earliest match."""
    pairs = stored(pairs.distinct())
    doc_id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    bloom = BloomFilter(
        pairs.select(F.inline(F.array("earlier", "later"))), doc_id_hash
    )
    payload = F.struct(F.crc32("text").alias("line_crc"), word_hashes().alias("words"))
    with_words = joins.with_pair_texts(
        pairs, explode_lines(bloom.possible(docs, doc_id_hash)), _line_struct(), payload
    )

    earlier_words = F.col("earlier_text.words")
    later_words = F.col("later_text.words")
    total_size = F.size(earlier_words).cast("bigint") + F.size(later_words)
    overlap = F.size(earlier_words) - F.size(F.array_except(earlier_words, later_words))
    matches = with_words.filter(jaccard.allows(total_size - 2 * overlap, total_size))
    key_columns = ("later.doc_id", "later.line_no", "later_text.line_crc")
    return stored(matches.groupBy(*key_columns).agg(F.min("earlier").alias("match")))


def _line_struct(owner: str | None = None) -> Column:
    names = ("doc_id", "line_no")
    return F.struct(
        *(F.col(f"{owner}.{name}" if owner else name).alias(name) for name in names)
    )


def _entry_fields(owner: str) -> dict[str, Column]:
    return {name: F.col(f"{owner}.{name}") for name in _ENTRY_COLUMNS}


def _pack_entries(entries: DataFrame) -> DataFrame:
    """Bit-pack entries into fewer columns, since each column adds eight bytes to a shuffled row.

    Positions that overflow their bit field are capped, which only sends more pairs to verification.
    """
    position = F.least("position", F.lit(2**_POSITION_BITS - 1))
    return entries.select(
        F.shiftleft("bucket", _POSITION_BITS)
        .bitwiseOR(position)
        .alias("bucket_position"),
        F.shiftleft("size", 32).bitwiseOR(F.col("line_no")).alias("size_line_no"),
        "doc_id",
        *BITMAPS,
    )


def _unpack_entry(owner: str, size_classes: range) -> dict[str, Column]:
    """Unpack a `_pack_entries` row. Bitmaps unused by these size classes are not shuffled."""
    bucket_position = F.col(f"{owner}.bucket_position")
    size_line_no = F.col(f"{owner}.size_line_no")
    line_no = size_line_no.bitwiseAND(2**32 - 1).cast("int")
    return {
        "bucket": F.shiftright(bucket_position, _POSITION_BITS),
        "position": bucket_position.bitwiseAND(2**_POSITION_BITS - 1),
        "size": F.shiftright(size_line_no, 32),
        "line": F.struct(
            F.col(f"{owner}.doc_id").alias("doc_id"), line_no.alias("line_no")
        ),
    } | {
        name: F.col(f"{owner}.{name}") if min_class <= size_classes[-1] else F.lit(0)
        for name, (_, min_class) in BITMAPS.items()
    }


def _line_key(line_no: Column, crc: Column) -> Column:
    """Build a key that identifies a line among the rows sharing a ``doc_id``."""
    return F.shiftleft(line_no.cast("bigint"), 32) + crc


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
