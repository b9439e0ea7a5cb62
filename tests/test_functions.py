"""Test column expressions against exact fractions and hand-picked edge cases."""

import csv
import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from candlemill.functions import arithmetic, coercion, text
from candlemill.functions.arithmetic import MAX_TICKS
from candlemill.schemas import PRICE
from tests.support import price


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def round_half_away(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return -magnitude if value < 0 else magnitude


@pytest.fixture(scope="module")
def price_pairs(spark):
    rng = random.Random(1)

    def sample_ticks():
        return rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randint(1, 14))

    ticks = [(sample_ticks(), sample_ticks()) for _ in range(2_000)]
    # Add exact rounding ties, near-ties, and ratios that are indistinguishable as doubles.
    for places in (6, 8):
        ticks += [(numerator, 2 * 10**places) for numerator in (1, -1, 3)]
        ticks += [(10**5, 2 * 10 ** (places + 5) + offset) for offset in (-1, 1)]
    ticks += [(MAX_TICKS - n, MAX_TICKS - n - 1) for n in range(5)]
    ticks += [(MAX_TICKS, 1), (1, MAX_TICKS), (0, 7), (1, 3), (2, 6), (-1, -3), (1, -3)]
    prices = [tuple(Decimal(count).scaleb(-4) for count in pair) for pair in ticks]
    return spark.createDataFrame(prices, f"a {PRICE}, b {PRICE}")


@pytest.mark.parametrize("places", [4, 6])
def test_percent_rounds_exactly_half_away_from_zero(price_pairs, places):
    percent = arithmetic.percent(F.col("a"), F.col("b"), places)
    for a, b, result in price_pairs.select("a", "b", percent).collect():
        assert result == round_half_away(100 * Fraction(a) / Fraction(b), places)


@pytest.mark.parametrize("count", [0, 2, 29])
def test_rounded_mean_is_exact_within_and_beyond_int64_range(spark, count):
    unscaled_totals = [0, 1, 3, 44, 10**18 - 1, 10**18, 10**25 + 1]
    totals = [
        Decimal(sign * value).scaleb(-6)
        for value in unscaled_totals
        for sign in (1, -1)
    ]
    means = evaluate(
        spark,
        lambda total: arithmetic.rounded_mean(total, F.lit(count), 6),
        totals,
        "dec(26,6)",
    )
    assert means == [
        round_half_away(Fraction(t) / count, 6) if count else None for t in totals
    ]


def test_round_double_matches_spark_round(spark):
    rng = random.Random(2)
    values = [rng.random() * 10 ** rng.randint(-8, 14) for _ in range(2_000)]
    values += [(n + 0.5) / 10**6 for n in range(500)] + [0.0, -1.5e-6, math.inf, None]
    rounded = evaluate(
        spark, lambda value: arithmetic.round_double(value, 6), values, "double"
    )
    assert rounded == evaluate(spark, lambda value: F.round(value, 6), values, "double")


def test_ratio_sort_key_preserves_exact_order_and_ties(price_pairs):
    key = arithmetic.ratio_sort_key(F.col("a"), F.col("b")).alias("key")
    rows = price_pairs.select("a", "b", key).orderBy("key").collect()
    ratios = [Fraction(row.a) / Fraction(row.b) for row in rows]
    assert ratios == sorted(ratios)
    assert len({row.key for row in rows}) == len(set(ratios))


def test_price_round_trips_through_ticks(price_pairs):
    round_trip = arithmetic.from_ticks(arithmetic.ticks(F.col("a")))
    assert price_pairs.filter(~round_trip.eqNullSafe(F.col("a"))).isEmpty()


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_string_to_price_or_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        " 1.00005\t": "1.0001",
        "-1.00005": "-1.0001",
        "1.000049999999999999999999999999999999999999999": "1",
        "+.5": "0.5",
        "5.": "5",
        "1E2": "100",
        "1e-999999999": "0",
        "9999999999.99994": "9999999999.9999",
    }
    invalid_cases = [
        "9999999999.99995",
        "1e999999999",
        "NaN",
        "inf",
        "1d",
        "0x1",
        "1,5",
        "٣",
        ".",
        "",
    ]
    prices = evaluate(
        spark,
        lambda value: coercion.price_from_numeral(
            coercion.extract_numeric_string(value)
        ),
        [*valid_cases, *invalid_cases],
    )
    assert prices == [*map(price, valid_cases.values()), *[None] * len(invalid_cases)]


def test_volume_parsing_accepts_only_int64_values(spark):
    cases = {
        "100.0": 100,
        "1.5e3": 1500,
        "-0.0": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.000": 2**63 - 1,
        "9223372036854775808": None,
        "100.7": None,
        "1.000000000000000000000001": None,
        "1e-30": None,
    }
    volumes = evaluate(
        spark,
        lambda v: coercion.volume_from_numeral(coercion.extract_numeric_string(v)),
        cases,
    )
    assert volumes == list(cases.values())


def test_double_coercion_rounds_prices_half_to_even_and_truncates_volumes(spark):
    floats = [1.03125, 1.09375, -3.9, 1e10, 2.0**63, math.nan, math.inf]
    prices = evaluate(spark, coercion.price_from_double, floats, "double")
    volumes = evaluate(spark, coercion.volume_from_double, floats, "double")
    assert prices == [
        price("1.0312"),
        price("1.0938"),
        price("-3.9"),
        None,
        None,
        None,
        None,
    ]
    assert volumes == [1, 1, -3, 10**10, None, None, None]


def test_leading_date_parses_iso_prefix_and_ignores_suffix(spark):
    inputs = [
        "2024-02-29 23:30:00-11:00",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "02/29/2024",
    ]
    assert evaluate(spark, coercion.leading_date, inputs) == [
        date(2024, 2, 29),
        *[None] * 4,
    ]


def test_column_names_and_tickers_are_normalised(spark):
    assert (
        evaluate(spark, text.snake_case, ["\t Adj Close ", "Adj-Close"])
        == ["adj_close"] * 2
    )
    assert evaluate(spark, text.canonical_ticker, [" elm-b ", "\tä"]) == [
        "ELM-B",
        "\tÄ",
    ]


def test_split_csv_matches_stdlib_csv_reader(spark):
    lines = ["a,b", ",", 'a,"b,c",', '"say ""hi""",""', 'a"b,c', f'"{"x," * 50_000}",1']
    fields = evaluate(
        spark, lambda line: F.transform(text.split_csv(line), text.unquote_csv), lines
    )
    assert fields == list(csv.reader(lines))
