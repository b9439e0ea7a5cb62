"""Tests for DartMinHash against exact weighted Jaccard, and for clustering against brute force."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from candlemill.llm import near_duplicates
from candlemill.llm.dart_minhash import signatures
from candlemill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def cluster_brute_force(texts):
    def count_shingles(text):
        words = re.findall(r"[^ \t-\r]+", text.lower())
        return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))

    labels = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(
        enumerate(map(count_shingles, texts)), 2
    ):
        if 5 * (left & right).total() >= 4 * (left | right).total():
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "scale"), [(1, 3), (5, 1000), (300, 4), (6000, 1.5)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng, n_pairs = np.random.default_rng(size), 40
    elements = rng.integers(0, 2**63, n_pairs * size).astype(np.uint64)
    weights = 0.5 + scale * rng.random((2, n_pairs, size))
    offsets = np.arange(n_pairs + 1) * size
    left, right = (
        signatures(elements, side_weights.ravel(), offsets) for side_weights in weights
    )
    jaccard = weights.min(axis=0).sum(axis=1) / weights.max(axis=0).sum(axis=1)
    assert (left == right).mean() == pytest.approx(jaccard.mean(), abs=0.02)
    assert (left[0] != left[1]).all()
    unbatched = signatures(elements[:size], weights[0, 0], offsets[:2])
    assert (unbatched[0] == left[0]).all()


def test_clusters_match_brute_force(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(4)
    texts = [
        apply_random_edits(generate_text(n % 4, 160), rng.randint(1, 3), rng)
        for n in range(120)
    ]
    chain = itertools.accumulate(
        range(12), lambda text, _: apply_random_edits(text, 3, rng), initial=texts[0]
    )
    texts += [
        *chain,
        *(f"{generate_text(9, 70)} {generate_text(100 + n, 25)}" for n in range(30)),
    ]
    boundary_case_words = generate_text(10, 104).split()
    texts += [" ".join(boundary_case_words[:n]) for n in (104, 84, 67)]
    texts += [
        "spam " * 200,
        "spam " * 190,
        "spam " * 20,
        "one two",
        "ONE  two",
        "two one",
    ]
    rng.shuffle(texts)
    small_block_config = Similarity(block_words=9000)
    clusters = find_duplicate_clusters(
        documents(spark, texts), small_block_config
    ).orderBy("doc_id")
    assert [row.class_id for row in clusters.collect()] == cluster_brute_force(texts)


def test_clusters_duplicates_when_unrelated_document_is_first_in_every_bucket(
    spark, monkeypatch
):
    def make_constant_signatures(elements, weights, offsets):
        return np.ones((len(offsets) - 1, 256), np.uint64)

    monkeypatch.setattr(near_duplicates, "signatures", make_constant_signatures)
    texts = [
        generate_text(seed, 100 + extra)
        for seed, extra in [(0, 0), (1, 0), (2, 0), (1, 1), (2, 1)]
    ]
    small_block_config = Similarity(block_words=1000)
    clusters = find_duplicate_clusters(
        documents(spark, texts), small_block_config
    ).orderBy("doc_id")
    assert [row.class_id for row in clusters.collect()] == [0, 1, 2, 1, 2]


def test_large_cluster_generates_about_one_candidate_pair_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = near_duplicates._verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    texts = [f"{generate_text(1, 100)} own{n // 2}" for n in range(2000)]
    assert {
        row.class_id
        for row in find_duplicate_clusters(documents(spark, texts)).collect()
    } == {0}
    assert sum(pair_counts) < 4000


def test_keeps_one_row_per_cluster_on_edge_cases(spark):
    rows = [*make_edge_case_rows(), (51, generate_text(50, 59_000))]
    docs = with_conflicting_columns(documents(spark, rows))
    retained_ids = Counter(
        row.doc_id for row in assert_preserves_columns(drop_near_duplicates(docs), docs)
    )
    # The first four texts contain no words, so they count as duplicates of each other.
    assert retained_ids == Counter([0, *range(4, 13), 50, 60, None, None, None])


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
