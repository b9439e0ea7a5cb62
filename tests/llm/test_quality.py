"""Tests for quality rules against a Python reference, and for the classifier on holdout data."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import ordinal, quality_rules
from candlemill.llm.corpus import read_table
from candlemill.llm.quality_classifier import fit_classifier, grade_documents
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [n for n, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(5)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 5 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_text_with_symbols(seed):
    return generate_text(seed, 40).replace(" ", "# ")


def test_metrics_and_kept_flag_match_reference_on_edge_cases(spark):
    ngram = generate_text(7, 5)
    extra_texts = [
        "a b\na b\n \n \na b\r\n<#>",
        *(f"{ngram} {generate_text(8, n)} {ngram}" for n in (39, 40)),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *extra_texts,
                "la " * 30,
                ngram,
                generate_text(9, 9),
                generate_text(9, 10),
            ],
            70,
        ),
    ]
    evaluated = quality_rules.evaluate_documents(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(
        [row[name] for name in ("doc_id", *METRIC_COLUMNS)] for row in evaluated
    ) == (sort_rows((doc_id, *counts(text or "")) for doc_id, text in rows))
    assert all(row.kept != row.base_failed for row in evaluated)


def test_limits_adapt_to_language_and_source(spark):
    groups = {
        ("en", "web"): [generate_text(n, 40) for n in range(150)]
        + [generate_text_with_symbols(0), generate_text(1, 40) + " #1"],
        ("en", "code"): [generate_text_with_symbols(n) for n in range(25)],
        ("en", "tiny"): [
            generate_text_with_symbols(1),
            generate_text_with_symbols(2),
            generate_text(2, 80).replace(" w", "w", 60),
        ],
        (None, None): [generate_text(n, 80).replace(" w", "w", 60) for n in range(25)],
        ("xx", None): [generate_text(3, 40), generate_text_with_symbols(3)],
    }
    rows = [(text, *group) for group, texts in groups.items() for text in texts]
    docs = with_conflicting_columns(
        documents(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    retained_rows = assert_preserves_columns(
        quality_rules.drop_low_quality(docs, min_documents=20), docs
    )
    rejected_ids = set(range(len(rows))) - {row.doc_id for row in retained_rows}
    assert rejected_ids == {150, 177, 178, 179, 206}


def test_sketches_are_mergeable_and_quartiles_are_within_one_percent(spark):
    sizes = np.random.default_rng(5).integers(10, 400, 300)
    docs = documents(spark, [generate_text(n, size) for n, size in enumerate(sizes)])
    metrics = quality_rules.compute_document_metrics(docs).cache()
    rules = [quality_rules.QualityRule("words", lambda: F.col("n_words"), resolution=0)]
    parts = (metrics.where(condition) for condition in ("doc_id < 70", "doc_id >= 70"))
    merged = quality_rules.merge_sketches(
        *(quality_rules.build_metric_sketches(p, rules) for p in parts)
    )
    expected = quality_rules.build_metric_sketches(metrics, rules)
    assert sorted(merged.collect()) == sorted(expected.collect())
    quartiles = (
        quality_rules.compute_adaptive_limits(merged, rules, spreads=0)
        .first()
        .limits["words"]
    )
    exact_quartiles = np.quantile(sizes, [0.25, 0.75], method="inverted_cdf")
    assert list(quartiles) == pytest.approx(exact_quartiles, rel=0.01)
    metrics.unpersist()


def test_ordinal_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(6)
    weights = np.array([2.0, -1.5, 0.7, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.random((20_000, 4)) < 0.25
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    offsets = np.append(0, np.cumsum(features.sum(axis=1)))
    model = ordinal.fit(np.nonzero(features)[1], offsets, grades, n_grades=4, l1=1.0)
    assert model.scores(np.arange(4), np.arange(5)) == pytest.approx(weights, abs=0.12)
    assert model.thresholds == pytest.approx(thresholds, abs=0.12)


def test_classifier_predictions_match_holdout_labels(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    ratings = labels.withColumn("grade", (1 + labels.quality) * (1 - labels.toxic))
    model = fit_classifier(docs, ratings.where("doc_id % 4 > 0"), n_grades=3)
    graded = grade_documents(docs, model, min_grade=2).join(
        ratings.where("doc_id % 4 = 0"), "doc_id"
    )
    holdout = graded.toPandas()
    assert (holdout.kept == (holdout.grade == 2)).mean() >= 0.9
    assert holdout.groupby("grade").expected_grade.mean().is_monotonic_increasing
    assert (np.diff(model.thresholds) > 0).all()


def test_classifier_handles_edge_case_documents_and_ratings(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ratings = [
        (0, 0),
        (50, 1),
        (60, 1),
        (60, 1),
        (60, 0),
        (None, 1),
        (4, None),
        (5, 7),
        (999, 1),
    ]
    ratings = spark.createDataFrame(ratings, "doc_id bigint, grade int")
    model = fit_classifier(
        docs, with_conflicting_columns(ratings), 3, max_ratings=3, l1=0.1
    )
    graded = grade_documents(docs, model, min_grade=1).collect()
    assert Counter(row.doc_id for row in graded) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 2
        for row in graded
    )
    assert [row.score for row in graded if row.doc_id in (0, 1)] == [0, 0]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert quality_rules.drop_low_quality(empty_df).collect() == []
    model = fit_classifier(empty_df, empty_df.withColumn("grade", F.lit(0)), n_grades=3)
    assert grade_documents(empty_df, model, min_grade=2).collect() == []
    prediction = grade_documents(documents(spark, ["text"]), model, min_grade=2).first()
    assert (prediction.expected_grade, prediction.tail_probability) == pytest.approx(
        (1, 1 / 3)
    )
