"""Tests that prefix token counts match encoding each prefix separately with SentencePiece."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from candlemill.llm.corpus import get_tokenizer_path
from candlemill.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_counts,
    tokens_in_prefix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)

MODEL = get_tokenizer_path("piece_bpe_32k.model")
SENTENCE = (
    "Internationalization and misunderstandings notwithstanding, the function returns."
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=MODEL)


def count_tokens_per_prefix(model, text):
    return [len(model.encode(text[:end])) for end in range(len(text) + 1)]


def test_prefix_counts_match_sentencepiece(model):
    rng = random.Random(2)
    pieces = [model.id_to_piece(n).replace("▁", " ") for n in range(259, len(model))]
    texts = [*EDGE_CASE_TEXTS[1:], SENTENCE]
    texts += ["".join(rng.choices(pieces, k=12)) for _ in range(300)]
    texts += ["".join(rng.choices("ae  =-*\r\ntn.", k=60)) for _ in range(200)]
    deltas, offsets = PrefixCounter(MODEL).steps(pa.array(texts))
    assert (deltas < 0).any()
    for text, (start, stop) in zip(texts, itertools.pairwise(offsets), strict=True):
        assert [0, *np.cumsum(deltas[start:stop])] == count_tokens_per_prefix(
            model, text
        ), repr(text)


def test_edge_case_rows_are_counted_independently(spark, model):
    rows = [*make_edge_case_rows(), (70, "ab" * 100_000)]
    counts_df = prefix_counts(
        with_conflicting_columns(documents(spark, rows)), MODEL
    ).drop("steps")
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    )


def test_token_budget_lookups_on_persisted_counts(spark, model, tmp_path):
    prefix_counts(documents(spark, [SENTENCE, None]), MODEL).write.parquet(
        path := f"{tmp_path}/t"
    )
    df = spark.read.parquet(path).withColumn(
        "n", F.explode(F.lit([None, -1, *range(20), 999]))
    )
    result_df = df.select(
        "doc_id", "n", tokens_in_prefix(df.n), longest_prefix_within(df.n)
    )
    for doc_id, n, token_count, prefix_length in result_df.collect():
        counts = count_tokens_per_prefix(model, [SENTENCE, ""][doc_id])
        if n is None or n < 0:
            assert (token_count, prefix_length) == (n and 0, None)
        else:
            assert token_count == counts[: n + 1][-1]
            assert prefix_length == max(
                end for end, count in enumerate(counts) if count <= n
            )


def test_empty_input_returns_no_rows(spark):
    assert prefix_counts(documents(spark, []), MODEL).collect() == []
