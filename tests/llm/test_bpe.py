"""Tests for BPE encoding via word-table joins, with full-text tokenization as the reference."""

import mmap
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlemill.llm import arrays, bpe
from candlemill.llm.corpus import get_tokenizer_path
from candlemill.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 30_000),
        ("word_bpe_49k.json", bpe.BROADCAST_BYTES),
        ("byte_bpe_50k.json", 30_000),
    ],
)
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, name, broadcast_bytes
):
    path = get_tokenizer_path(name)
    rows = make_edge_case_rows()
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), path, broadcast_bytes
    )
    decoded = bpe.decode(encoded, path).withColumn("ids", bpe.unpack_ids("ids"))
    tokenizer = Tokenizer.from_file(path)
    expected = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    assert sort_rows(decoded.collect()) == sort_rows(
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_word_table_has_one_row_per_word(spark):
    table = bpe.build_word_table(
        documents(spark, ["to be or\nnot to be", "be"]), WORD_BPE
    )
    counts = sorted(map(tuple, table.select("word", "count").collect()))
    assert counts == [("be", 3), ("not", 1), ("or", 1), ("to", 2)]


def test_decode_skips_unknown_and_null_ids(spark):
    rows = [(1, np.array([320, 99_999, 49_407], "<u4").tobytes()), (2, None)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids binary"), WORD_BPE
    )
    assert [row.text for row in decoded.orderBy("doc_id").collect()] == [
        "a</w> <|endoftext|>",
        "",
    ]


def test_empty_input(spark):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), WORD_BPE), WORD_BPE).collect() == []
    )


@pytest.mark.parametrize("broadcast_bytes", [30, bpe.BROADCAST_BYTES])
def test_no_extra_python_worker_with_few_or_no_rare_words(spark, broadcast_bytes):
    encoded = bpe.encode(
        documents(spark, ["to be or not to be"]), WORD_BPE, broadcast_bytes
    )
    decoded = bpe.decode(encoded, WORD_BPE).select("text")
    assert decoded.collect() == [("to</w> be</w> or</w> not</w> to</w> be</w>",)]
    last_stage, *_ = (
        decoded._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert last_stage.count("MapInArrow") == 2


def test_decode_does_not_serialize_tokenizer_without_decoder(spark, monkeypatch):
    monkeypatch.setattr(
        Vocabulary, "__getstate__", lambda _: pytest.fail("it was sent")
    )
    rows = [(1, np.array([320, 49_407], "<u4").tobytes())]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids binary"), WORD_BPE
    )
    assert [row.text for row in decoded.collect()] == ["a</w> <|endoftext|>"]


def test_release_memory_returns_fragmented_free_memory_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    blocks = [b"x" * size for size in [2**16] * 1024]
    blocks = blocks[::-64]
    rss_before = get_rss_bytes()
    arrays.release_memory()
    assert rss_before - get_rss_bytes() > 2**25
