"""Tests for the named queries and corpus pipeline, using sample tables and synthetic cases."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.llm import queries
from candlemill.llm.corpus import SCHEMAS, read_table, stored, get_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(
        sorted(
            read_table(spark, sample, "documents").select("doc_id", "text").collect()
        )
    )


def test_packed_token_ids_match_reference_tokenizer(spark, sample, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    start = 0
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.packed_token_ids(spark, sample).collect()) == expected


def test_bpe_round_trip_matches_reference_tokenizer(spark, sample, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text).ids
        contents = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert sorted(queries.bpe_round_trip(spark, sample).collect()) == expected


def test_contamination_flags_only_documents_containing_benchmark_questions(
    spark, sample, texts
):
    questions = [
        row.text.lower() for row in read_table(spark, sample, "benchmark").collect()
    ]
    expected_ids = {
        n for n, text in texts.items() if any(q in text.lower() for q in questions)
    }
    report = queries.benchmark_contamination(spark, sample).collect()
    assert (
        expected_ids
        and {row.doc_id for row in report if row.contaminated} == expected_ids
    )


def test_each_stage_drops_its_target_document_and_keeps_clean_documents(
    spark, tmp_path
):
    question = generate_text(200, 20)
    footer = generate_text(201, 12)
    benchmark_df = spark.createDataFrame([(1, question)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    cases = {
        100: f"{generate_text(100, 90)}\n{footer}",
        101: f"{generate_text(101, 90)}\n{footer} too",
        102: generate_text(102, 90).replace(" ", " ### "),
        103: f"{generate_text(100, 90)}\n{footer}",
        104: generate_text(101, 90)[:270] + "\n" + generate_text(101, 90)[270:],
        105: f"{generate_text(105, 50)} {question}",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(5000), *cases.items()])
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    remaining_ids = []
    for _, stage in filter_stages:
        filtered_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes
        remaining_ids.append(
            {row.doc_id for row in filtered_df.collect()} - {50, 60, None}
        )
        docs_df = filtered_df
    removed_ids = [
        before - after
        for before, after in zip([set(cases), *remaining_ids], remaining_ids)
    ]
    assert removed_ids == [{102}, {103}, {104}, {105}] and remaining_ids[0] < set(cases)
    assert docs_df.where("doc_id = 101").select("text", "n_chars").first() == (
        generate_text(101, 90),
        539,
    )

    encoded = {
        row.doc_id: row.ids for row in encode(spark, docs_df, str(tmp_path)).collect()
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    assert encoded.keys() == {50, 60, None, 100, 101}
    assert encoded[100] == tokenizer.encode(cases[100]).ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids"] and result_df.collect() == []
    )


def test_encoding_stage_uses_one_python_worker_per_task(spark, sample):
    rows = [(1, "to be or not"), (2, None), (3, generate_text(1, 50))]
    encoded_df = corpus_pipeline.bpe_encoding(spark, documents(spark, rows), sample)
    assert (
        "EvalPython" not in encoded_df._jdf.queryExecution().executedPlan().toString()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    assert sorted(encoded_df.collect()) == [(n, len(ids), ids) for n, ids in expected]


def test_line_deduplication_runs_without_python_on_executors(
    spark, tmp_path, written_plans
):
    rows = [(1, "a b c d e"), (2, "own\nA b c d")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    deduplicated_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert sorted(stored(deduplicated_df).collect()) == [
        (1, "a b c d e", 0),
        (2, "own", 8),
    ]
    assert not re.search("Python|Arrow|Pandas", "".join(written_plans))
