"""Detect benchmark questions in a corpus, even when their numbers, names or units were changed.

Documents and questions are converted to `Templates` and hash-joined on sliding windows of template
words. A Bloom filter of the benchmark windows is applied during the scan, so only candidate matches
are emitted as rows. Matches with the same offset between document and question form an alignment.
Slots must be consistent within an alignment: each question value maps to one document value, and no
two names in the question map to the same value. Windows with an inconsistent slot are discarded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm import arrays
from candlemill.llm.arrays import Batches
from candlemill.llm.bloom import BloomBits, BloomFilter
from candlemill.llm.corpus import (
    limit_arrow_batch_size,
    broadcast_with_code,
    stored,
    sanitise_text,
)
from candlemill.llm.joins import text_hash, drop_rejected
from candlemill.llm.templates import VIEWS, Slot, Templates

_WINDOW_SCHEMA = (
    "owner struct<id: bigint, text_hash: bigint>, n_words bigint, position bigint, width bigint, "
    "template bigint, slots array<bigint>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding that a document contains a benchmark question.

    Matching windows of ``window_words`` words must cover at least ``min_words`` words of the
    question, or the fraction ``min_share`` of a short one. A question shorter than the window size
    is treated as a single window. Windows with fewer than ``min_literals`` non-placeholder words
    are ignored because they match too much ordinary prose.
    """

    window_words: int = 8
    min_literals: int = 4
    min_words: int = 13
    min_share: float = 0.8


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per matching document and question. Questions have ``item_id`` and ``text``.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_words``, ``coverage``
    (the fraction of question words matched) and ``changed_slots`` (the number of values replaced in
    the document). Both inputs are keyed by id and text, so ids may be null or non-unique, and
    duplicate rows count once. Empty texts and questions under ``min_literals`` words never match.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    items_df = _select_keyed_texts(benchmark_df, "item_id").distinct()
    windows_df = stored(
        items_df.mapInArrow(
            lambda batches: _extract_question_windows(batches, config), _WINDOW_SCHEMA
        )
    )
    widths = [row.width for row in windows_df.select("width").distinct().collect()]
    bloom_bits = broadcast_with_code(
        docs_df.sparkSession, BloomFilter(windows_df, F.col("template")).bits()
    )
    candidates_df = _select_keyed_texts(docs_df, "doc_id").mapInArrow(
        lambda batches: _extract_candidate_windows(batches, widths, bloom_bits.value),
        _WINDOW_SCHEMA,
    )

    build_side_df = windows_df.hint("shuffle_hash").alias("item")
    matches_df = candidates_df.distinct().alias("doc").join(build_side_df, "template")
    slot_pairs = F.arrays_zip(
        F.col("item.slots").alias("asked"), F.col("doc.slots").alias("found")
    )
    window_start = F.col("item.position")
    aligned_df = matches_df.select(
        F.col("doc.owner").alias("doc"),
        F.col("item.owner").alias("item"),
        "item.n_words",
        (F.col("doc.position") - window_start).alias("shift"),
        "template",
        F.sequence(window_start, window_start + F.col("item.width") - 1).alias(
            "covered"
        ),
        F.inline_outer(slot_pairs).alias("asked", "found"),
    )

    changed_slot = F.when(F.col("asked") != F.col("found"), F.col("asked"))
    matched_words = F.col("matched_words")
    n_words = F.col("n_words")
    return (
        _filter_consistent_slots(aligned_df.repartition("doc", "item"))
        .groupBy("doc", "item", "n_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias(
                "matched_words"
            ),
            F.size(F.collect_set(changed_slot)).alias("changed_slots"),
        )
        .filter(
            (matched_words >= config.min_words)
            | (matched_words / n_words >= config.min_share)
        )
        .select(
            F.col("doc.id").alias("doc_id"),
            "doc.text_hash",
            F.col("item.id").alias("item_id"),
            matched_words,
            (matched_words / n_words).alias("coverage"),
            "changed_slots",
        )
    )


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and maximum ``coverage`` per input row."""
    doc_key = F.struct(F.col("doc_id").alias("id"), "text_hash").alias("owner")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, config)
        .groupBy(doc_key)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        _select_keyed_texts(docs_df, "doc_id")
        .drop("text")
        .join(leaks_df, "owner", "left")
        .select(
            F.col("owner.id").alias("doc_id"),
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    return drop_rejected(docs_df, find_leaks(docs_df, benchmark_df, config))


def _select_keyed_texts(df: DataFrame, id_col: str) -> DataFrame:
    row_key = F.struct(
        F.col(id_col).cast("bigint").alias("id"), text_hash().alias("text_hash")
    )
    return df.select(row_key.alias("owner"), sanitise_text().alias("text"))


def _filter_consistent_slots(slots_df: DataFrame) -> DataFrame:
    """Keep the slots of conflict-free windows. Alignment size is bounded by the question length."""
    alignment_keys = ("doc", "item", "shift")

    def has_multiple_values(value_col: str, key_col: str):
        window_spec = Window.partitionBy(*alignment_keys, key_col)
        return F.min(value_col).over(window_spec) != F.max(value_col).over(window_spec)

    is_name = F.col("asked").bitwiseAND(3) == int(Slot.NAME)
    slot_conflict = (
        has_multiple_values("found", "asked")
        | is_name & has_multiple_values("asked", "found")
    ).eqNullSafe(True)
    window_conflict = F.max("conflict").over(
        Window.partitionBy(*alignment_keys, "template", "covered")
    )
    return (
        slots_df.withColumn("conflict", slot_conflict)
        .withColumn("spoilt", window_conflict)
        .filter("NOT spoilt")
    )


def _extract_question_windows(batches: Batches, config: OverlapConfig) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text"):
        widths = range(config.min_literals, config.window_words + 1)
        for windows in _extract_windows(
            batch, widths, lambda hashes: np.arange(len(hashes))
        ):
            width = windows["width"].to_numpy()
            is_full_width = width == np.minimum(
                windows["n_words"].to_numpy(), config.window_words
            )
            n_literals = width - pc.list_value_length(windows["slots"]).to_numpy()
            yield windows.filter(is_full_width & (n_literals >= config.min_literals))


def _extract_candidate_windows(
    batches: Batches, widths: Sequence[int], bloom_bits: BloomBits
) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text"):
        yield from _extract_windows(batch, widths, bloom_bits.possible)


def _extract_windows(
    batch: pa.RecordBatch, widths: Sequence[int], select_starts
) -> Iterator[pa.RecordBatch]:
    """Yield windows for each width and view, at the positions ``select_starts`` picks from the hashes."""
    templates = Templates.of(batch["text"])
    offsets = templates.offsets
    for width in widths:
        for view in VIEWS:
            hashes = templates.window_hashes(view, width)
            starts = select_starts(hashes)
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + width <= offsets[row_idx + 1]
            starts = starts[in_bounds]
            row_idx = row_idx[in_bounds]
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(row_idx),
                    "n_words": offsets[row_idx + 1] - offsets[row_idx],
                    "position": starts - offsets[row_idx],
                    "width": np.full(len(starts), width),
                    "template": hashes[starts],
                    "slots": templates.slots(view, width, starts),
                }
            )
