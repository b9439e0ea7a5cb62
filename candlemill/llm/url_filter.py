"""URL filtering that allows or blocks pages using a small rule set and a blocklist of any size.

Blocklist URLs are compared in canonical form. A blocked Bloom filter of the blocklist rules out
most pages without a shuffle. Only candidate matches are shuffled, once per distinct URL, into an
exact hash join with the blocklist that removes the false positives.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.bloom import BITS_PER_KEY, MAX_BLOCKS, BloomFilter
from candlemill.llm.corpus import stored, sanitise_text
from candlemill.llm.joins import GROUP_ROWS_COLUMN, skew_join_groups
from candlemill.operators.rows import with_columns_once

ALLOW = "allow"
BLOCK = "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Host parts that do not identify the page: credentials, "www.", a trailing dot, a default port.
_HOST_STRIP_PATTERN = r"(?s)\A(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"\A(utm_[a-z]+|ref|fbclid|gclid)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its host, path and sorted query, or null if it has no host.

    Strips the scheme, the fragment, tracking parameters and repeated or trailing slashes.
    """
    host = F.regexp_replace(_host(url), _HOST_STRIP_PATTERN, "")
    path = F.regexp_replace(F.regexp_replace(_path(url), "/+", "/"), r"/\z", "")
    params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: int = BITS_PER_KEY,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each page.

    Both inputs need a ``url`` column. The longest matching rule applies; ties prefer the longer
    host, then block over allow. If no rule matches, a page is blocked if it is on the blocklist.

    Every row is evaluated, regardless of its id. A URL that is null or has no ``://`` has an empty
    host and path and never matches the blocklist. Such blocklist entries are ignored, as are
    duplicates. The Bloom filter size affects only the shuffle volume, not the result.
    """
    url = sanitise_text("url")
    entries = blocklist.select(canonical_url(url).alias("canonical"))
    entries = stored(entries.distinct()).dropna().withColumn("listed", F.lit(True))
    key = F.xxhash64("canonical")
    bloom = BloomFilter(entries, key, bits_per_key, max_blocks)

    url_parts = {
        "host": _host(url),
        "path": _path(url),
        "canonical": canonical_url(url),
    }
    parsed = with_columns_once(pages.select("page_id", "url"), url_parts).drop("url")
    candidates = stored(bloom.possible(parsed, key))
    lookup = (
        candidates.groupBy(F.coalesce("canonical", F.lit("")).alias("canonical"))
        .agg(F.count("*").alias(GROUP_ROWS_COLUMN))
        .join(entries.hint("shuffle_hash"), "canonical", "left")
    )
    checked = skew_join_groups(
        candidates.fillna({"canonical": ""}), stored(lookup), "canonical"
    )
    all_pages = bloom.absent(parsed, key).unionByName(checked, allowMissingColumns=True)

    rule = _best_matching_rule(rules)
    is_listed = F.col("listed").isNotNull()
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW))
    return all_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def _host(url: Column) -> Column:
    raw_host = F.regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def _path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
