"""Vectorized Arrow implementation of the signatures in `candlemill.llm.line_signatures`.

Spark interprets a lambda once per word. Vectorized operations take about half the time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm import arrays
from candlemill.llm.arrays import Batches, Words
from candlemill.llm.corpus import stored, select_texts
from candlemill.llm.line_signatures import (
    BITMAPS,
    FREQUENT_LEVEL,
    LEVELS_PER_DOUBLING,
    LINE_KEY,
    LineSelector,
    JaccardBounds,
    every_line,
    explode_lines,
    size_class_of,
)
from candlemill.sources.scratch import Materialize

# Per-task partial counts are merged in this many independent slices.
_NUM_SLICES = 64

_SIGNATURE_SCHEMA = ", ".join(
    [
        "doc_id bigint, line_no int, line_crc bigint, size bigint, n_rare bigint, prefix array<int>"
    ]
    + [f"{name} bigint" for name in ("set_hash", *BITMAPS)]
)


def arrow_signatures(
    docs: DataFrame,
    jaccard: JaccardBounds,
    rarity_bits: int,
    keep: Materialize = stored,
    choose: LineSelector = every_line,
) -> DataFrame:
    """Materialize signatures for all lines with ``keep`` and return those ``choose`` selects."""
    levels = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(docs, 2**rarity_bits)
    )

    def compute_batch_signatures(batches: Batches) -> Batches:
        return (
            _compute_signatures(batch, levels.value, jaccard)
            for batch in arrays.split_batches_by_bytes(batches, "text")
        )

    lines = explode_lines(docs).withColumns(
        {"line_crc": F.crc32("text"), "text": F.lower("text")}
    )
    max_class = size_class_of(jaccard.reach(F.col("size")))
    bitmaps = {
        name: F.when(max_class >= min_class, F.col(name)).otherwise(0)
        for name, (_, min_class) in BITMAPS.items()
    }
    signatures = keep(
        lines.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA).withColumns(
            bitmaps
        )
    )
    selected = choose(signatures.withColumn("check_hash", F.col("bitmap_all")))
    return selected.drop("set_hash", "check_hash")


def _compute_frequency_levels(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Compute each hash bucket's frequency level from its corpus-wide word count."""
    n_slices = min(_NUM_SLICES, n_buckets)

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in arrays.split_batches_by_bytes(batches, "text"):
            words = Words.between_whitespace(batch["text"])
            hashes = arrays.hash_strings(pc.utf8_lower(words.vocabulary))
            np.add.at(
                counts, hashes.view(np.int64) & n_buckets - 1, np.bincount(words.codes)
            )
        slices = [part.tobytes() for part in np.split(counts, n_slices)]
        yield pa.record_batch({"slice": np.arange(n_slices), "counts": slices})

    def reduce_to_levels(batches: Batches) -> Batches:
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["slice"]] = totals.get(row["slice"], 1) + np.frombuffer(
                row["counts"], "<i8"
            )
        for slice_id, counts in totals.items():
            levels = (LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)
            yield pa.record_batch({"slice": [slice_id], "levels": [levels.tobytes()]})

    partial_counts = select_texts(docs).mapInArrow(
        count_words, "slice bigint, counts binary"
    )
    slices = partial_counts.repartition("slice").mapInArrow(
        reduce_to_levels, "slice bigint, levels binary"
    )
    level_bytes = b"".join(levels for _, levels in sorted(slices.collect()))
    return np.frombuffer(level_bytes or bytes(n_buckets), np.uint8)


def _compute_signatures(
    batch: pa.RecordBatch, levels: np.ndarray, jaccard: JaccardBounds
) -> pa.RecordBatch:
    words, offsets = _sort_words_by_rarity(
        Words.between_whitespace(batch["text"]), levels
    )
    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(sizes * (jaccard.q - jaccard.p) // jaccard.q + 1, sizes)
    prefix_offsets = arrays.sizes_to_offsets(prefix_lengths)
    prefix = words[
        np.repeat(offsets[:-1], prefix_lengths) + arrays.places(prefix_offsets)
    ]

    def xor_by_row(values: np.ndarray) -> np.ndarray:
        cumulative_xor = np.append(0, np.bitwise_xor.accumulate(values))[offsets]
        return cumulative_xor[1:] ^ cumulative_xor[:-1]

    bits = 1 << (words & 63)
    columns = {name: batch[name] for name in LINE_KEY} | {
        "size": sizes,
        "n_rare": arrays.row_sums(prefix >> 56 < FREQUENT_LEVEL, prefix_offsets),
        "prefix": pa.ListArray.from_arrays(
            prefix_offsets, (prefix & 2**31 - 1).astype(np.int32)
        ),
        "set_hash": arrays.row_sums(
            arrays.splitmix64(words.view(np.uint64)), offsets
        ).view(np.int64),
    }
    for name, (mask, _) in BITMAPS.items():
        columns[name] = xor_by_row(bits * (words & mask == mask))
    return pa.record_batch(columns)


def _sort_words_by_rarity(
    words: Words, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's sorted distinct word hashes (level in the top byte) and the row offsets."""
    hashes = arrays.hash_strings(words.vocabulary).view(np.int64) & 2**56 - 1
    sort_keys = levels[hashes % len(levels)].astype(np.int64) << 56 | hashes
    unique_keys, ranks = np.unique(sort_keys, return_inverse=True)
    row_ranks = np.sort(
        arrays.offsets_to_row_indices(words.offsets) << 32 | ranks[words.codes]
    )
    row_ranks = row_ranks[np.diff(row_ranks, prepend=-1) != 0]
    return unique_keys[row_ranks & 2**32 - 1], np.searchsorted(
        row_ranks, np.arange(len(words.offsets)) << 32
    )
