"""Parse CSV lines into typed bars using each file's own header.

Spark's CSV reader applies one positional schema to all files, so it silently misaligns columns
when headers differ. This module resolves each header once into the positions of the bar columns
(``places``) and uses them to extract the fields of each line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.coercion import (
    leading_date,
    extract_numeric_string,
    price_from_numeral,
    volume_from_numeral,
)
from candlemill.functions.text import (
    first_match_position,
    snake_case,
    split_csv,
    unquote_csv,
)
from candlemill.operators.rows import last_per_key, with_columns_once
from candlemill.schemas import (
    ADJUSTED_CLOSE_NAMES,
    BAR_COLUMNS,
    BAR_KEY,
    MAX_TICKER_LENGTH,
    VALUE_COLUMNS,
)

# Fall back to the close if a file has no adjusted close column.
ADJUSTED_CLOSE_SOURCES = (*ADJUSTED_CLOSE_NAMES, "close")
EXPECTED_COLUMNS = tuple(name for name in BAR_COLUMNS if name != "adjusted_close")

# Sort order for deduplication: the last line per date and ticker is kept.
LOAD_ORDER = ("batch_ts", "file_name", "line_no", "file_id")


def header_names(header: Column) -> Column:
    """Parse a header line into normalised column names."""
    fields = split_csv(F.regexp_replace(header, "^\ufeff", ""))
    return F.transform(fields, lambda field: snake_case(unquote_csv(field)))


def field_positions(header: Column) -> Column:
    """Return a struct of each bar column's 1-based position in the header, or null if missing."""
    aliases = {name: (name,) for name in BAR_COLUMNS} | {
        "adjusted_close": ADJUSTED_CLOSE_SOURCES
    }

    def find_positions(names: Column) -> Column:
        return F.struct(
            *(
                first_match_position(names, aliases[name]).alias(name)
                for name in BAR_COLUMNS
            )
        )

    # Bind the parsed header to a lambda argument so that it is evaluated only once.
    return F.transform(F.array(header_names(header)), find_positions)[0]


def missing_columns(positions: Column) -> Column:
    """Return the expected columns missing from a file as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(positions[name].isNull(), name) for name in EXPECTED_COLUMNS)
    )


def parse_lines(lines: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Add typed bar columns to landing lines, plus a ``reason`` for rejected lines.

    ``NAME_text`` is the raw field, or null if missing or empty. ``NAME_numeral`` is the result of
    applying `extract_numeric_string` to it. Header lines pass through with nulls in all added
    columns. Of the ``values`` columns, only the close is required to validate a line.
    """
    fields = F.when(~F.col("is_header"), split_csv(F.col("line_text")))
    df = with_columns_once(lines, {"fields": fields})
    df = with_columns_once(
        df, {f"{name}_text": _field(name) for name in (*BAR_KEY, *values)}
    )
    df = with_columns_once(
        df,
        {
            f"{name}_numeral": extract_numeric_string(F.col(f"{name}_text"))
            for name in values
        },
    )
    df = with_columns_once(
        df,
        {
            "date": leading_date(F.col("date_text"), allow_padding=True),
            "ticker": F.col("ticker_text"),
            **{name: _number(name) for name in values},
        },
    )
    return df.withColumn("reason", _rejection_reason()).drop("fields")


def is_accepted() -> Column:
    """Return whether a parsed line is a data row that passed validation."""
    return ~F.col("is_header") & F.col("reason").isNull()


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text, source location and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "batch_ts", "file_id", "line_no", "file_name", "reason", "line_text"
    )


def deduplicate_lines(
    parsed: DataFrame, values: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Keep the last accepted line in `LOAD_ORDER` for each date and unnormalised ticker."""
    accepted = parsed.filter(is_accepted()).select(*BAR_KEY, *values, *LOAD_ORDER)
    return last_per_key(accepted, BAR_KEY, LOAD_ORDER)


def _field(name: str) -> Column:
    return F.nullif(
        unquote_csv(F.try_element_at("fields", F.col("places")[name])), F.lit("")
    )


def _number(name: str) -> Column:
    convert = volume_from_numeral if name == "volume" else price_from_numeral
    return convert(F.col(f"{name}_numeral"))


def _rejection_reason() -> Column:
    return (
        F.when(F.col("is_header"), None)
        .when(F.col("date_text").isNull(), "missing_date")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("ticker").isNull(), "missing_ticker")
        .when(F.length("ticker") > MAX_TICKER_LENGTH, "long_ticker")
        .when(F.col("close_text").isNull(), "missing_close")
        .when(F.col("close").isNull(), "bad_close")
    )
