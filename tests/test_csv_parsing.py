"""Fuzz tests comparing CSV parsing with Python's csv, date and decimal parsers on dirty input."""

import csv
import io
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from candlemill.schemas import BAR_COLUMNS
from candlemill.sources.csv_bars import is_accepted, parse_lines
from candlemill.sources.landing import archive_lines
from tests.support import assert_same_rows, input_table, make_landing_file_row

HEADER_NAMES = [
    "Date",
    "TICKER",
    " close",
    "Open ",
    "high",
    "low",
    "volume",
    "Adj-Close",
    "adjclose",
    "x",
]
DATES = ["2024-02-29", " 2024-03-01 ", "2024-03-02T09:30Z", "2023-02-29", "1 March", ""]
TICKERS = ["NA", "007", " fir ", 'A,"B', "ÄÖÜÄÖÜÄÖÜÄ", "ELEVENCHARS", "null", ""]
NUMBER_PARTS = [
    ["", "", "", "-", "+", " ", "$"],
    ["", "0", "7", "0012", "9999999999", "9223372036854775807"],
    ["", "", ".", ".0", ".5", ".00005", ".99995", ".12344999", ",5"],
    ["", "", "", "", "e2", "E-3", "e", " ", "f"],
]


def generate_random_csv(rng: random.Random, line_count: int) -> str:
    header = rng.sample(HEADER_NAMES + ["CLOSE"], rng.randint(9, 11))

    def generate_field(name):
        choices = {"Date": [DATES], "TICKER": [TICKERS]}.get(name, NUMBER_PARTS)
        return "".join(map(rng.choice, choices))

    field_counts = rng.choices(
        [0, 5, len(header), 13], weights=[1, 1, 9, 1], k=line_count
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [
            header,
            *(
                [generate_field(name) for name in (header * 2)[:n]]
                for n in field_counts
            ),
        ]
    )
    return buffer.getvalue()


def number(text: str) -> Decimal | None:
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def parse_price(text: str) -> Decimal | None:
    if (value := number(text)) is None:
        return None
    rounded = value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return +rounded if abs(rounded) < 10**10 else None


def parse_volume(text: str) -> int | None:
    value = number(text)
    is_int64 = value is not None and value == int(value) and -(2**63) <= value < 2**63
    return int(value) if is_int64 else None


def accepted_rows(content: str):
    header, *records = csv.reader(content.splitlines())
    columns = [name.strip().lower().replace("-", "_") for name in header]
    adj_close_col = next(
        (name for name in ("adj_close", "adjclose") if name in columns), "close"
    )
    for line_no, record in enumerate(records, 2):
        fields = dict(reversed(list(zip(columns, record))))
        try:
            bar_date = date.fromisoformat(fields.get("date", "").strip()[:10])
        except ValueError:
            continue
        prices = [
            parse_price(fields.get(n, ""))
            for n in ("open", "high", "low", "close", adj_close_col)
        ]
        if 1 <= len(fields.get("ticker", "")) <= 10 and prices[3] is not None:
            yield line_no, bar_date, fields["ticker"], *prices, parse_volume(
                fields.get("volume", "")
            )


def test_parsing_matches_reference_on_random_files(spark):
    rng = random.Random(8)
    contents = [
        generate_random_csv(rng, line_count)
        for line_count in [4_500, 4_500] + [80] * 60
    ]
    files = [
        make_landing_file_row(n, datetime(2024, 4, 1), f"{n}.csv", text)
        for n, text in enumerate(contents)
    ]
    expected = [
        (n, *row) for n, text in enumerate(contents) for row in accepted_rows(text)
    ]
    parsed_df = parse_lines(archive_lines(input_table(spark, "landing_files", files)))
    accepted_df = parsed_df.filter(is_accepted()).select(
        "file_id", "line_no", *BAR_COLUMNS
    )
    assert max(line_no for _, line_no, *_ in expected) > 4_000
    assert_same_rows(accepted_df.collect(), expected)
