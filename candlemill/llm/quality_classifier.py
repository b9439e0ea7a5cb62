"""Document quality classifier using ordinal regression on hashed text features.

Features are binary: the hashes of the words and punctuation runs present in a text. A single
informative word therefore has the same weight regardless of text length. Additional features
encode the repetition ratio and the uppercase ratio, which word features cannot capture.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm import arrays, ordinal
from candlemill.llm.arrays import Batches, Words
from candlemill.llm.corpus import broadcast_with_code, select_texts
from candlemill.llm.ordinal import OrdinalModel

MAX_RATINGS = 20_000

_FEATURE_BITS = 31
# Number of bins per ratio. A text gets one feature for each bin threshold it exceeds.
_SHARE_STEPS = 10

_IS_PUNCTUATION = arrays.build_byte_lookup(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_BYTE_KINDS = np.select([arrays.WHITESPACE, _IS_PUNCTUATION], [0, 2], 1).astype(
    np.uint8
)


def fit_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_ratings: int = MAX_RATINGS,
    l1: float = 1.0,
) -> OrdinalModel:
    """Train on (``doc_id``, ``grade``) ratings, with grades from 0 (worst) to ``n_grades - 1``.

    Spark extracts the features, and the model is fitted in a single process on at most
    ``max_ratings`` ratings, sampled by id hash. Ratings are deduplicated, and those with a null,
    an unknown document or an out-of-range grade are ignored. Only one document per id is used.
    """
    if n_grades < 2:
        raise ValueError(f"a scale has at least two grades, not {n_grades}")
    valid = ratings.select(F.col("doc_id").cast("bigint"), F.col("grade").cast("int"))
    valid = valid.filter(F.col("grade").between(0, n_grades - 1)).distinct()
    matched = valid.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched.orderBy(F.xxhash64("doc_id"), "grade").limit(max_ratings)

    def extract_features(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_bytes(batches, "text"):
            features, offsets = text_features(batch["text"])
            feature_lists = pa.ListArray.from_arrays(offsets, features)
            yield batch.drop_columns("text").append_column("features", feature_lists)

    examples = (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .mapInArrow(extract_features, "doc_id bigint, grade int, features array<int>")
        .groupBy("doc_id", "grade")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    features = pc.list_flatten(examples["features"]).to_numpy()
    offsets = arrays.sizes_to_offsets(
        pc.list_value_length(examples["features"]).to_numpy()
    )
    return ordinal.fit(features, offsets, examples["grade"].to_numpy(), n_grades, l1)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` per row.

    The tail probability is P(grade >= ``min_grade``). A row is kept if it is at least
    ``min_probability``. Rows are scored independently, regardless of id. An empty or null text
    has no features and scores zero.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"min_grade must be from 1 to {len(model.thresholds)}, not {min_grade}"
        )
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def score_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_bytes(batches, "text"):
            scores = broadcast_model.value.scores(*text_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    tail_probs = [1 / (1 + F.exp(float(t) - F.col("score"))) for t in model.thresholds]
    return (
        select_texts(docs)
        .mapInArrow(score_batches, "doc_id bigint, score double")
        .withColumns(
            {
                "expected_grade": sum(tail_probs[1:], tail_probs[0]),
                "tail_probability": tail_probs[min_grade - 1],
                "kept": tail_probs[min_grade - 1] >= min_probability,
            }
        )
    )


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct features of each text as a ragged array."""
    data, offsets = arrays.contents(texts)
    words = Words.from_runs(data, offsets, _BYTE_KINDS.take(data))
    hashes = arrays.hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    rows = arrays.offsets_to_row_indices(words.offsets)
    n_texts = len(texts)
    n_words = np.maximum(np.diff(words.offsets), 1)

    starts = arrays.window_starts(words.offsets, 3)
    _, distinct = _distinct_per_row(
        rows[starts], arrays.window_hashes(hashes, 3)[starts], n_texts
    )
    repeat_ratio = (
        np.bincount(rows[starts], minlength=n_texts) - np.diff(distinct)
    ) / n_words
    uppercase_ratio = words.total(pc.utf8_is_upper(words.vocabulary)) / n_words
    thresholds = np.arange(1, _SHARE_STEPS) / _SHARE_STEPS
    exceeds = np.hstack(
        [ratio[:, None] > thresholds for ratio in (repeat_ratio, uppercase_ratio)]
    )
    ratio_rows, ratio_bins = np.nonzero(exceeds)

    all_hashes = np.append(hashes, arrays.splitmix64(ratio_bins.astype(np.uint64)))
    return _distinct_per_row(np.append(rows, ratio_rows), all_hashes, n_texts)


def _distinct_per_row(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(
        rows << _FEATURE_BITS | (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) << _FEATURE_BITS)
    return (keys & 2**_FEATURE_BITS - 1).astype(np.int32), offsets
