"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.corpus import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  leading and trailing  ",
    "tabs\tand\r\nline\vends\f \n\n  here",
    "It's 20.5°C, isn't it?! 'twas O'Neil's... 1,000,000",
    "naïve café ΟΔΥΣΣΕΥΣ İstanbul Straße ﬁn Ａ",
    "a b  c   d\u0085e\x1cf \x00g　 h",
    "日本語のテキスト 🙂🙂 \U0010ffff▁marks ▁▁x",
    "x<|endoftext|>y  <|endoftext|> <|startoftext|>\n<s></s><unk><0x0A>",
    "=" * 70 + " " * 41 + "a" * 99 + "\r\r\r",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row rest lines kept words word key count bucket lane doc owner position size settled match
    text_hash gone gone_hash cut_doc_id cut_marks surplus_id surplus_goes bloom_block bloom_word_16
    n_words n_tokens class_id content group group_rows score ids steps start template
""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        f"w{word_id:04d}".translate(_DIGITS_TO_LETTERS) for word_id in word_ids
    )


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a DataFrame from texts (auto-numbered) or (id, text[, language, source]) tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    records = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or 0) for row in rows_with_ids
    ]
    return spark.createDataFrame(records, SCHEMAS["documents"])


def make_edge_case_rows(long_doc_words: int = 60_000) -> list[tuple]:
    """Return the edge-case texts plus a very long text, duplicate rows and ids, and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, generate_text(50, long_doc_words))]
    duplicate_row = (60, generate_text(60, 30))
    null_id_row = (None, generate_text(62, 30))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (60, generate_text(61, 30)),
        null_id_row,
        null_id_row,
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each set to its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_columns(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that the schema and conflicting columns are unchanged, and return the result rows."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
