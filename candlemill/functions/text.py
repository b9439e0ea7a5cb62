"""Ticker and column name normalisation, and CSV field parsing and quoting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def canonical_ticker(ticker: Column | str) -> Column:
    """Trim and uppercase a ticker."""
    return F.upper(F.trim(ticker))


def snake_case(name: Column) -> Column:
    """Trim and lowercase a column name, replacing spaces and hyphens with underscores."""
    return F.translate(F.lower(F.btrim(name, F.lit(WHITE_SPACE))), " -", "__")


def first_match_position(names: Column, candidates: Sequence[str]) -> Column:
    """Return the 1-based array position of the first candidate found, or null if none match."""
    return F.coalesce(
        *(F.nullifzero(F.array_position(names, name)) for name in candidates)
    ).cast("int")


def split_csv(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_csv(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its contents."""
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def quote_csv(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only when required."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
