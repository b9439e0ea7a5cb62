"""Quality rules with adaptive thresholds per language and source.

A fixed threshold on word length or symbol ratio only suits one language and source type. Instead,
each metric is summarised per language and source in a quantile sketch of logarithmic bucket counts
(Masson, Rim and Lee, "DDSketch", 2019). Sketches merge by summing counts, which is
order-independent, so they can be combined across tasks, shards and days, and a small source can
fall back to its language's sketch. A document is rejected if a metric is an outlier relative to its
group's quartiles. Unlike a percentile cutoff, this rejects nothing from a clean group.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm import arrays
from candlemill.llm.arrays import Batches, Words
from candlemill.llm.corpus import stored, select_texts
from candlemill.llm.joins import (
    GROUP_ROWS_COLUMN,
    skew_join_groups,
    text_hash,
    drop_rejected,
)
from candlemill.operators.rows import union_by_name

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Ratio of a bucket's upper to lower bound. Limits the relative quantile error to 1%.
_BUCKET_RATIO = 1.02
# Smaller values are clamped to the lowest bucket.
_SMALLEST = 1e-6

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE_COUNTS = ("n_lines", "n_upper_words")
_SKETCH_KEY_COLUMNS = ("lang", "source", "rule", "bucket")
_IS_SYMBOL = arrays.build_byte_lookup(SYMBOLS.encode())


@dataclass(frozen=True)
class QualityRule:
    """A rule on a non-negative metric derived from the `compute_document_metrics` columns.

    ``resolution`` is a floor on the interquartile range. Without it, a group in which most
    documents have no symbols would reject every document that has one.
    """

    name: str
    measure: Callable[[], Column]
    resolution: float
    has_lower_limit: bool = False


RULES = (
    QualityRule(
        "word_length",
        lambda: F.try_divide("word_chars", "n_words"),
        0.8,
        has_lower_limit=True,
    ),
    QualityRule("symbols", lambda: F.try_divide("n_symbols", "n_words"), 0.04),
    QualityRule(
        "duplicate_lines", lambda: F.try_divide("n_dup_lines", "n_lines"), 0.15
    ),
    QualityRule("upper_case", lambda: F.try_divide("n_upper_words", "n_words"), 0.12),
)


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source`` and text metrics for each row.

    Words are split on ASCII whitespace to compute ``n_words``, ``word_chars`` (in code points),
    ``n_upper_words`` and ``n_repeat_words`` (words covered by a repeated 5-gram). ``n_symbols``
    counts `SYMBOLS`, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``base_failed`` flags texts too short or repetitive for any group.
    """
    group_cols = (F.col(name).cast("string") for name in ("lang", "source"))
    texts = select_texts(docs, text_hash().alias("text_hash"), *group_cols)
    counts_ddl = ", ".join(f"{name} bigint" for name in (*_COUNTS, *_MORE_COUNTS))
    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    metrics = texts.mapInArrow(_compute_metrics, f"{passthrough_ddl}, {counts_ddl}")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return metrics.withColumn("base_failed", base_failed)


def build_metric_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build sketches as document counts ``n`` per ``lang``, ``source``, ``rule`` and ``bucket``.

    Documents that fail the base rules go in a null bucket, so they do not affect the quantiles.
    """

    def build_entry(rule: QualityRule) -> Column:
        value = F.greatest(rule.measure(), F.lit(_SMALLEST))
        bucket = F.ceil(F.log(value) / math.log(_BUCKET_RATIO))
        bucket_or_null = F.when(~F.col("base_failed"), bucket)
        return F.struct(F.lit(rule.name).alias("rule"), bucket_or_null.alias("bucket"))

    entries = metrics.select(
        "lang", "source", F.inline(F.array(*map(build_entry, rules)))
    )
    return entries.groupBy(*_SKETCH_KEY_COLUMNS).agg(F.count("*").alias("n"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    return (
        union_by_name(sketches).groupBy(*_SKETCH_KEY_COLUMNS).agg(F.sum("n").alias("n"))
    )


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return the row count and per-rule ``limits`` for each (language, source) ``group``.

    Each limit is ``spreads`` interquartile ranges beyond the nearer quartile, which is robust while
    outliers make up less than 25% of the group. If fewer than ``min_documents`` pass the base
    rules, the group falls back to language-level quartiles, then to corpus-level quartiles.
    """
    by_source = _quartiles(sketches, F.struct("lang", "source"), "own")
    by_language = _quartiles(sketches, F.struct("lang"), "language")
    overall = _quartiles(sketches, F.lit(0), "corpus").drop("group")
    all_levels = (
        by_source.withColumn("lang", F.struct("group.lang"))
        .join(by_language.withColumnRenamed("group", "lang"), ["lang", "rule"])
        .join(F.broadcast(overall), "rule")
    )
    stats = (
        F.when(F.col("own.passed") >= min_documents, F.col("own"))
        .when(F.col("language.passed") >= min_documents, F.col("language"))
        .otherwise(F.col("corpus"))
    )
    min_iqrs = F.create_map(
        *(F.lit(x) for r in rules for x in (r.name, float(r.resolution)))
    )
    margin = spreads * F.greatest(
        stats["upper"] - stats["lower"], min_iqrs[F.col("rule")]
    )
    low = stats["lower"] - margin
    high = stats["upper"] + margin
    limit = F.struct(low.alias("low"), high.alias("high"))
    return all_levels.groupBy("group").agg(
        F.max("own.rows").alias(GROUP_ROWS_COLUMN),
        F.map_from_entries(F.collect_list(F.struct("rule", limit))).alias("limits"),
    )


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 3.0,
    min_documents: int = 100,
    previous_sketches: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the `compute_document_metrics` columns plus ``failed_rules`` and a ``kept`` flag.

    Limits are inclusive and are computed from these documents and any ``previous_sketches``. Every
    row is evaluated and counted in the sketches, including duplicates and rows with a null id. A
    null language or source forms its own group. An empty or null text fails the base rules.
    """
    metrics = stored(compute_document_metrics(docs))
    sketches = build_metric_sketches(metrics, rules)
    if previous_sketches:
        sketches = merge_sketches(sketches, *previous_sketches)
    limits = stored(compute_adaptive_limits(sketches, rules, spreads, min_documents))

    def check_rule(rule: QualityRule) -> Column:
        value = rule.measure()
        limit = F.col("limits")[rule.name]
        too_low = F.lit(rule.has_lower_limit) & (value < limit["low"])
        return F.when(too_low | (value > limit["high"]), F.lit(rule.name))

    failed_rules = F.array_compact(F.array(*map(check_rule, rules))).alias(
        "failed_rules"
    )
    return (
        skew_join_groups(
            metrics.withColumn("group", F.struct("lang", "source")), limits, "group"
        )
        .select(*metrics.columns, failed_rules)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Drop the documents rejected by `evaluate_documents`, matching rows on id and text."""
    return drop_rejected(
        docs, evaluate_documents(docs, **options).filter(~F.col("kept"))
    )


def _quartiles(sketches: DataFrame, group_key: Column, output_col: str) -> DataFrame:
    """Merge sketches by group and compute their quartiles.

    Each window partition holds a single sketch, which is only a few thousand buckets.
    """
    merged = sketches.groupBy(group_key.alias("group"), "rule", "bucket").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy("group", "rule")
    n_passed = F.when(F.col("bucket").isNotNull(), F.col("n"))
    cdf = F.sum(n_passed).over(window.orderBy("bucket")) / F.sum(n_passed).over(window)
    bucket_value = 2 * F.pow(F.lit(_BUCKET_RATIO), "bucket") / (1 + _BUCKET_RATIO)
    summary = F.struct(
        F.sum("n").alias("rows"),
        F.sum(n_passed).alias("passed"),
        F.min(F.when(F.col("share") >= 0.25, bucket_value)).alias("lower"),
        F.min(F.when(F.col("share") >= 0.75, bucket_value)).alias("upper"),
    )
    return (
        merged.withColumn("share", cdf)
        .groupBy("group", "rule")
        .agg(summary.alias(output_col))
    )


def _compute_metrics(batches: Batches) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text"):
        words = Words.between_whitespace(batch["text"])
        data, offsets = arrays.contents(words.vocabulary)
        lines_per_doc = [
            [line for line in text.split(b"\n") if line.strip()]
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        counts = {
            "n_words": np.diff(words.offsets),
            "word_chars": words.total(pc.utf8_length(words.vocabulary)),
            "n_symbols": words.total(
                pa.array(arrays.row_sums(_IS_SYMBOL.take(data), offsets))
            ),
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": [len(lines) for lines in lines_per_doc],
            "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        }
        passthrough_cols = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(passthrough_cols | counts)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams, found by hash and then compared exactly."""
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    starts = arrays.window_starts(words.offsets, REPEAT_WINDOW)
    row_word_hashes = arrays.splitmix64(
        (row_indices << 32 | words.codes).view(np.uint64)
    )
    hashes = arrays.window_hashes(row_word_hashes, REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = starts[np.flatnonzero(pc.is_in(hashes, duplicate_hashes))]

    word_indices = candidates[:, None] + np.arange(REPEAT_WINDOW)
    ngrams = np.column_stack(
        [row_indices[candidates].astype(np.int32), words.codes[word_indices]]
    )
    offsets = np.arange(len(candidates) + 1) * (REPEAT_WINDOW + 1)
    encoded = arrays.from_byte_buffer(
        ngrams.ravel(), offsets, pa.binary()
    ).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[word_indices[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return arrays.row_sums(is_repeated, words.offsets)
