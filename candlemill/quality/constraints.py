"""Data tests for not-null, accepted-value and unique-key constraints."""

import functools
import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.errors import PrimaryKeyError
from candlemill.functions.text import canonical_ticker
from candlemill.operators.rows import union_by_name
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelTests:
    """The constraints that a model must satisfy."""

    not_null: tuple[str, ...]
    accepted_tickers: bool = False


_BAR_TESTS = ModelTests(("date", "ticker", "close", "volume"), accepted_tickers=True)

STANDARD_TESTS = {
    "raw": _BAR_TESTS,
    "staging": _BAR_TESTS,
    "fact": _BAR_TESTS,
    "moving_averages": ModelTests(("date", "ticker", "close")),
    "volatility": ModelTests(("date", "ticker")),
    "performance": ModelTests(("date", "ticker", "indexed_performance")),
}


def evaluate_tests(
    models: Mapping[str, DataFrame],
    accepted: DataFrame,
    tests: Mapping[str, ModelTests] = STANDARD_TESTS,
) -> DataFrame:
    """Count ``failures`` for each test: null rows, or distinct tickers not in ``accepted``.

    Each model is scanned once, regardless of how many tests it has.
    """

    def select_test_inputs(model: str) -> DataFrame:
        tested_ticker = (
            F.col("ticker") if tests[model].accepted_tickers else F.lit(None)
        )
        null_flags = (
            F.isnull(name).alias(f"null_{name}") for name in tests[model].not_null
        )
        return models[model].select(
            F.lit(model).alias("model"),
            tested_ticker.cast("string").alias("ticker"),
            *null_flags,
        )

    def build_result(
        model: str, test_name: str, column_name: str, failures: Column
    ) -> Column:
        total = F.zeroifnull(F.sum(F.when(F.col("model") == model, failures)))
        return F.struct(F.lit(model), F.lit(test_name), F.lit(column_name), total)

    is_unknown = (F.col("ticker").isNotNull() & F.col("is_accepted").isNull()).cast(
        "int"
    )
    results = []
    for model, model_tests in tests.items():
        results += [
            build_result(model, "not_null", c, F.col(f"null_{c}"))
            for c in model_tests.not_null
        ]
        if model_tests.accepted_tickers:
            results.append(build_result(model, "accepted_values", "ticker", is_unknown))

    test_inputs = union_by_name(map(select_test_inputs, tests))
    accepted_lookup = accepted.select(
        "ticker", F.lit(True).alias("is_accepted")
    ).distinct()
    return (
        test_inputs.groupBy("model", "ticker")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in test_inputs.columns
                if name.startswith("null_")
            )
        )
        .join(accepted_lookup, "ticker", "left")
        .agg(F.array(*results).alias("results"))
        .select(
            F.inline("results").alias("model", "test_name", "column_name", "failures")
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def summarize_null_failures(
    models: Mapping[str, DataFrame], tests: Mapping[str, ModelTests] = STANDARD_TESTS
) -> DataFrame:
    """Return the row count and date range of not-null failures per model, column and ticker."""

    def explode_null_columns(model: str) -> DataFrame:
        null_columns = F.array(
            *(F.when(F.col(c).isNull(), c) for c in tests[model].not_null)
        )
        return models[model].select(
            F.lit(model).alias("model"),
            F.explode(null_columns).alias("column_name"),
            "ticker",
            "date",
        )

    return (
        union_by_name(map(explode_null_columns, tests))
        .filter(F.col("column_name").isNotNull())
        .groupBy("model", "column_name", "ticker")
        .agg(
            F.count("*").alias("null_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_suspect_keys(prices: DataFrame) -> DataFrame:
    """Return rows whose (date, canonical ticker) key contains a null or is duplicated.

    All other rows pass both `key_violations` and `find_ticker_collisions`.
    """
    key = F.struct("date", canonical_ticker("ticker").alias("ticker"))
    counts = prices.groupBy("date", canonical_ticker("ticker").alias("ticker")).count()
    is_suspect = (
        F.col("date").isNull() | F.col("ticker").isNull() | (F.col("count") > 1)
    )
    suspect_keys = materialize(counts.filter(is_suspect).select(key.alias("doubtful")))
    return prices.join(suspect_keys, key == F.col("doubtful"), "left_semi")


def key_violations(df: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Return the values of a candidate primary key that contain a null or are duplicated."""
    has_null = functools.reduce(operator.or_, map(F.isnull, key))
    counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return counts.filter(has_null | (F.col("row_count") > 1))


def store_key_violations(prices: DataFrame, path: str) -> int:
    """Write a price table's `key_violations` to a report and return their count."""
    if violation_count := replace_table(key_violations(prices), path).count():
        log.warning(
            "%d keys of the price table are null or repeated; see %s",
            violation_count,
            path,
        )
    return violation_count


def require_primary_key(prices: DataFrame, report_path: str) -> None:
    """Raise `PrimaryKeyError` unless every (date, raw ticker) key is non-null and unique."""
    if violation_count := store_key_violations(prices, report_path):
        raise PrimaryKeyError(
            f"{violation_count} keys are null or repeated; see {report_path}"
        )


def find_duplicate_fact_keys(prices: DataFrame, report_path: str) -> DataFrame:
    """Report a price table's key violations and return its `find_ticker_collisions` result."""
    suspect_rows = find_suspect_keys(prices)
    store_key_violations(suspect_rows, report_path)
    return find_ticker_collisions(suspect_rows)


def find_ticker_collisions(prices: DataFrame) -> DataFrame:
    """Return (date, ticker) keys duplicated in the fact table, with their raw ticker variants."""
    # Pre-aggregate by variant to avoid shuffling all copies of a hot key to a single task.
    variant_stats = (
        prices.filter(F.col("close").isNotNull())
        .groupBy("date", F.col("ticker").alias("spelling"))
        .agg(
            F.count("*").alias("rows"),
            F.min("close").alias("low"),
            F.max("close").alias("high"),
        )
    )
    variants = F.transform(
        F.sort_array(F.collect_list(F.struct("spelling", "rows"))),
        lambda entry: F.array_repeat(entry["spelling"], entry["rows"].cast("int")),
    )
    return (
        variant_stats.groupBy("date", canonical_ticker("spelling").alias("ticker"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.flatten(variants).alias("spellings"),
            F.min("low").alias("min_close"),
            F.max("high").alias("max_close"),
        )
        .filter(F.col("row_count") > 1)
    )


def unknown_tickers(prices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the tickers that fail the accepted-value tests of the raw and staging models.

    ``spelling_only`` flags raw values that are accepted once staging normalizes them.
    """

    def tag_with_model(model: str, ticker: Column) -> Column:
        return F.struct(F.lit(model).alias("model"), ticker.alias("ticker"))

    raw_ticker = F.col("ticker")
    model_tickers = F.array(
        tag_with_model("raw", raw_ticker),
        tag_with_model("staging", canonical_ticker(raw_ticker)),
    )
    accepted_lookup = accepted.select(F.col("ticker").alias("repaired")).distinct()
    return (
        prices.groupBy("ticker", F.col("close").isNotNull().alias("is_staged"))
        .agg(
            F.count("*").alias("rows"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
        .select("is_staged", "rows", "first", "last", F.inline(model_tickers))
        .filter(F.col("is_staged") | (F.col("model") == "raw"))
        .groupBy("model", "ticker")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
        .join(accepted, "ticker", "left_anti")
        .join(accepted_lookup, canonical_ticker("ticker") == F.col("repaired"), "left")
        .withColumn("spelling_only", F.col("repaired").isNotNull())
        .select(
            "model", "ticker", "row_count", "first_date", "last_date", "spelling_only"
        )
    )
