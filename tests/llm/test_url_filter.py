"""Tests for the Bloom filter, skew joins and URL filtering. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm.bloom import BloomFilter
from candlemill.llm.joins import GROUP_ROWS_COLUMN, skew_join_groups
from candlemill.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_urls
from tests.llm.support import sort_rows, with_conflicting_columns

RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(BLOCK, "tie.test"),
]


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.xxhash64("id")
    probe_df = spark.range(100_000)
    bloom = BloomFilter(spark.range(10_000), key)
    candidate_ids = sorted(row.id for row in bloom.possible(probe_df, key).collect())
    assert candidate_ids[:10_000] == list(range(10_000)) and len(candidate_ids) < 10_300
    assert bloom.absent(probe_df, key).count() == 100_000 - len(candidate_ids)
    hashes = np.array([row[0] for row in probe_df.select(key).collect()])
    assert bloom.bits().possible(hashes).tolist() == candidate_ids


def test_skew_join_matches_regular_join(spark):
    df = spark.range(300).select(
        "id", F.greatest(F.col("id") - 100, F.lit(0)).alias("key")
    )
    groups_df = df.groupBy("key").agg(F.count("*").alias(GROUP_ROWS_COLUMN))
    joined_df = skew_join_groups(df, groups_df, "key", max_hot_groups=10)
    assert sorted(joined_df.collect()) == sorted(df.join(groups_df, "key").collect())


def test_rules_and_blocklist_produce_expected_verdicts(spark):
    blocklist = [
        "http://bad.test/a?x=1&y=2",
        "http://example.net/en/a",
        None,
        "no url",
        "http://",
    ] * 2
    variant = "HTTPS://me@WWW.Bad.test.:443//a/?y=2&utm_source=z&x=1#top"
    long_path = "/" + "x" * 10**6
    cases = {
        variant: ("me@www.bad.test.:443", "//a/", None, BLOCK, True),
        "http://bad.test/a?x=1": ("bad.test", "/a", None, ALLOW, False),
        "http://bad.test/A?x=1&y=2": ("bad.test", "/A", None, ALLOW, False),
        "http://example.net/en/a": (
            "example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
            True,
        ),
        "http://É.Example.NET/en/": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
            False,
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK, False),
        "http://example.net?/en/": ("example.net", "", None, ALLOW, False),
        "http://internet/\nb://c#/d": ("internet", "/\nb://c", None, ALLOW, False),
        f"http://tie.test{long_path}": (
            "tie.test",
            long_path,
            "tie.test/",
            BLOCK,
            False,
        ),
        "example.net/": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
    }
    rows = [*enumerate(cases), (0, variant), (None, variant)]
    pages_df = with_conflicting_columns(pages(spark, rows)).selectExpr(
        "*", "1 AS host", "1 AS rule"
    )
    actual = evaluate_urls(
        pages_df, pages(spark, enumerate(blocklist)), RULES
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = pages(
        spark, [(-1, None), *((n, f"http://site.test/{n}") for n in range(3000))]
    )
    actual = evaluate_urls(
        pages_df, pages_df.filter("page_id % 3 = 0"), max_blocks=1
    ).collect()
    assert len(actual) == 3001
    assert sorted(row.page_id for row in actual if row.verdict == BLOCK) == list(
        range(0, 3000, 3)
    )


def test_handles_empty_tables_and_rejects_invalid_verdict(spark):
    single_page_df = pages(spark, [(1, "http://site.test/")])
    empty_df = pages(spark, [])
    assert evaluate_urls(empty_df, single_page_df, RULES).collect() == []
    assert evaluate_urls(single_page_df, empty_df).first().verdict == ALLOW
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "net")
