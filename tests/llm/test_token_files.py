"""Tests for Simple-8b encoding and for token files against the reference tokenizer."""

import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import simple8b
from candlemill.llm.arrays import PieceCache, Words
from candlemill.llm.corpus import get_tokenizer_path
from candlemill.llm.token_files import read_token_files, write_token_files
from candlemill.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


def unpack_word_by_word(packed):
    escapes = iter(packed.escapes.tolist())
    for word in packed.words.tolist():
        count = simple8b.SLOT_COUNTS[word >> 60]
        bits = int(simple8b.SLOT_BITS[word >> 60])
        for slot_index in range(count):
            slot = word >> (slot_index * bits) & (2**bits - 1) if bits else 1
            yield slot - 1 if slot else next(escapes)


@given(RUNS_STRATEGY, st.data())
@settings(deadline=None, database=None)
def test_simple8b_round_trips_arbitrary_slices(runs, data):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, 2**bits, size, np.uint32) for bits, size in [(0, 0), *runs]
    ]
    ids = np.concatenate(parts)
    packed = simple8b.pack(ids)
    assert list(unpack_word_by_word(packed)) == ids.tolist()
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_chooses_selectors_by_bit_width_and_escapes_outliers():
    packed = simple8b.pack(
        np.array([0] * 240 + [6] * 19 + [2**32 - 1] + [1] * 30, np.uint32)
    )
    assert simple8b.SLOT_COUNTS[packed.words >> 60].tolist() == [240, 20, 30]
    assert packed.escapes.tolist() == [2**32 - 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_preserves_token_ids(name):
    rng = random.Random(1)
    parts = [*" \n\t\r.,;!?'<|>aAsZ19é  \u0085", "  ", "'s", "'ll", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(parts, k=25)) for _ in range(3000)
    ]
    ids, offsets = Vocabulary(get_tokenizer_path(name)).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for text, (start, stop) in zip(texts, itertools.pairwise(offsets), strict=True):
        assert ids[start:stop].tolist() == tokenizer.encode(text).ids, repr(text)


def test_tokenizer_with_add_prefix_space_encodes_unsplit_text(tmp_path):
    config = json.loads(Path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(config))
    ids, _ = Vocabulary(str(path)).encode(pa.array(["one, two."]))
    assert ids.tolist() == Tokenizer.from_file(str(path)).encode("one, two.").ids


def test_cache_resets_when_full_and_returns_correct_values():
    cache_misses = []

    def encode_uppercase(words):
        cache_misses.extend(words)
        return [word.upper().encode() for word in words]

    cache = PieceCache(encode_uppercase, max_bytes=45)
    for text in ["a b a", "b c", "d e a", "b"]:
        values, _ = cache.translate(Words.between_whitespace(pa.array([text])))
        assert values.tobytes().decode() == text.upper().replace(" ", "")
    assert cache_misses == list("abcdeb")


def test_edge_case_rows_round_trip_in_order_across_files_and_frames(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *((999 - n, generate_text(n, 400)) for n in range(40)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs_df, str(tmp_path), BYTE_BPE, end_id=2, frame_text_bytes=20_000
    )
    # Orphan files from failed tasks are not in the index, so they are never read.
    (tmp_path / "part-00000000-lost.s8b").write_bytes(b"S8B1")
    assert len(list(tmp_path.glob("*.s8b"))) > 2

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    assert sort_rows(
        (r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in actual
    ) == (
        sort_rows(
            (doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text in rows
        )
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None] * 3 + non_null_ids
    expected_offsets = itertools.accumulate(
        (row.n_tokens for row in actual[:-1]), initial=0
    )
    assert [row.start for row in actual] == list(expected_offsets)

    subset = (
        read_token_files(spark, str(tmp_path), between=(0, 971))
        .orderBy("start")
        .collect()
    )
    assert subset == [row for row in actual[3:] if row.doc_id <= 971]


def test_rejects_existing_output_and_corrupt_files(spark, tmp_path):
    docs_df = documents(spark, ["some words"])
    write_token_files(docs_df, str(tmp_path), BYTE_BPE, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), BYTE_BPE, end_id=2)
    (token_file,) = tmp_path.glob("*.s8b")
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
