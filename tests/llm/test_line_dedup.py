"""Tests for line deduplication, with a brute-force pairwise comparison as the reference."""

import random
import re
from fractions import Fraction

import pytest

from candlemill.llm import line_dedup, line_signatures
from candlemill.llm.line_dedup import duplicate_lines, remove_duplicate_lines
from candlemill.llm.line_signatures import BITMAPS, JaccardBounds, native_signatures
from candlemill.llm.line_signatures_arrow import arrow_signatures
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def words(line):
    return set(re.findall(r"[^ \t-\r]+", line.lower()))


def find_matches_brute_force(rows, threshold):
    """Map each duplicate line's (doc_id, line_no, text) to the positions of its earlier matches."""
    lines = [
        (doc_id, line_no, line, words(line))
        for doc_id, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if doc_id is not None and words(line)
    ]
    p, q = Fraction(str(threshold)).as_integer_ratio()
    matches = {}
    for doc_id, line_no, line, left in lines:
        for *position, _, right in lines:
            if (
                position < [doc_id, line_no]
                and len(left & right) * q >= len(left | right) * p
            ):
                matches.setdefault((doc_id, line_no, line), set()).add(tuple(position))
    return matches


def generate_near_threshold_lines(count):
    """Yield line variants in every size class, with similarities close to the threshold."""
    rng = random.Random(3)
    sizes = [1, 2, 4, 5, 9, 15, 17, 30, 34, 60, 70, 120, 135, 300]
    bases = [generate_text(size, size, vocabulary=20 * size).split() for size in sizes]
    for _ in range(count):
        base = rng.choice(bases)
        sampled_words = rng.sample(base, len(base) - rng.randint(0, len(base) // 4))
        extra_text = generate_text(
            rng.random(), rng.randint(0, 1 + len(base) // 6), 400
        )
        yield " ".join(sampled_words + extra_text.split())


@pytest.mark.parametrize(
    ("threshold", "rarity_bits", "crowd", "sign"),
    [(0.8, 12, 4, native_signatures), (0.55, 2, 16, arrow_signatures)],
)
def test_similarity_join_matches_brute_force(
    spark, configure, monkeypatch, threshold, rarity_bits, crowd, sign
):
    monkeypatch.setattr(line_dedup, "_CROWD", crowd)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = list(generate_near_threshold_lines(900))
    rows = [(n, "\n".join(lines[n::100])) for n in range(100)]
    expected = {
        key[:2]: positions
        for key, positions in find_matches_brute_force(rows, threshold).items()
    }
    duplicates = duplicate_lines(
        documents(spark, rows), threshold, rarity_bits, sign
    ).collect()
    assert sorted((row.doc_id, row.line_no) for row in duplicates) == sorted(expected)
    assert all(
        tuple(row.match) in expected[row.doc_id, row.line_no] for row in duplicates
    )
    assert 200 < len(duplicates) < 890


@pytest.mark.parametrize("sign", [native_signatures, arrow_signatures])
def test_removes_only_later_duplicate_lines_on_edge_cases(spark, monkeypatch, sign):
    plans = []
    original_stored = line_dedup.stored

    def stored_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_stored(df)

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    rows = [
        *make_edge_case_rows(20_000),
        (51, generate_text(50, 20_000) + " more\nown line"),
        (70, "b c d e f\n\nB c\td e\r\n \nb c d x\n\n"),
        (70, "g h\ng h"),
        (71, "f e d c b\n "),
        (None, "b c d e f"),
    ]
    duplicates = find_matches_brute_force(rows, 0.8)
    assert {(70, 2), (70, 1), (51, 0), (71, 0)} == {key[:2] for key in duplicates}

    def build_expected_text(doc_id, text):
        lines = enumerate(text.split("\n"))
        return "\n".join(
            line for line_no, line in lines if (doc_id, line_no, line) not in duplicates
        )

    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = remove_duplicate_lines(docs, drop_emptied=True, rarity_bits=10, sign=sign)
    assert sort_rows(
        row[:2] for row in assert_preserves_columns(cleaned, docs)
    ) == sort_rows(
        (doc_id, text and build_expected_text(doc_id, text))
        for doc_id, text in rows
        if doc_id != 71
    )
    # Projecting the rarities as a separate column would copy them for every line.
    assert not re.search("Cross|AS rarities", "".join(plans))
    assert bool(re.search("Python|Arrow|Pandas", "".join(plans))) == (
        sign is arrow_signatures
    )


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_verified = line_dedup._verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    docs = documents(spark, [f"{generate_text(1, 30)} own{n}" for n in range(2000)])
    cleaned = remove_duplicate_lines(docs, rarity_bits=14).collect()
    assert len(cleaned) == 2000 and [row.doc_id for row in cleaned if row.text] == [0]
    assert sum(pair_counts) < 10 * 2000


@pytest.mark.parametrize("sign", [native_signatures, arrow_signatures])
def test_handles_empty_input_and_rejects_zero_threshold(spark, sign):
    assert (
        remove_duplicate_lines(documents(spark, []), rarity_bits=4, sign=sign).collect()
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        duplicate_lines(documents(spark, []), threshold=0)


def test_word_counting_and_ordering_scan_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    docs = documents(spark, [f"common Common own{n}" for n in range(50)])
    signatures = native_signatures(
        docs.rdd.map(count_read).toDF(docs.schema), JaccardBounds(4, 5), 16
    )
    rows = signatures.collect()
    assert [row.size for row in rows] == [2] * 50
    assert len({tuple(row.prefix) for row in rows}) == 50
    assert rows_read.value == 50


def test_entry_packing_preserves_boundary_values_and_clamps_position(spark):
    int_max = 2**31 - 1
    rows = [
        (0, 0, 1, -(2**63), 0),
        (int_max << 6 | 30, int_max - 1, int_max, 2**63 - 1, int_max),
    ]
    schema = "bucket long, position int, size long, doc_id long, line_no int"
    entries = spark.createDataFrame(rows, schema).selectExpr(
        "*", *(f"0L {n}" for n in BITMAPS)
    )
    fields = line_dedup._unpack_entry("entry", range(32))
    columns = [fields[name] for name in ("bucket", "position", "size", "line")]
    assert sorted(
        line_dedup._pack_entries(entries).alias("entry").select(columns).collect()
    ) == [
        (0, 0, 1, (-(2**63), 0)),
        (int_max << 6 | 30, 2**26 - 1, int_max, (2**63 - 1, int_max)),
    ]


def test_duplicate_lines_leaves_no_cached_rdds(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    duplicates = duplicate_lines(
        documents(spark, ["a b c d e", "a b c d\nE d c b a"]), rarity_bits=4
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert sorted((row.doc_id, row.line_no) for row in duplicates.collect()) == [
        (1, 0),
        (1, 1),
    ]


def test_identical_word_sets_are_deduplicated_before_computing_signatures(
    spark, monkeypatch
):
    signature_inputs = []
    original_signatures = line_signatures._signatures

    def signatures_spy(lines, *args):
        signature_inputs.extend(lines.select("doc_id", "line_no").collect())
        return original_signatures(lines, *args)

    monkeypatch.setattr(line_signatures, "_signatures", signatures_spy)
    docs = documents(
        spark, ["a b c\n\nown", *(f"C{space}b a a" for space in " \t\v\f\r")]
    )
    duplicates = (
        duplicate_lines(docs, rarity_bits=4)
        .select("doc_id", "line_no", "match")
        .collect()
    )
    assert sorted(duplicates) == [(doc_id, 0, (0, 0)) for doc_id in range(1, 6)]
    assert sorted(signature_inputs) == [(0, 0), (0, 2)]
