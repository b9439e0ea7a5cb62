"""Coerce vendor strings and floats to dates, prices and volumes. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import MAX_TICKS, TICKS_PER_UNIT, from_ticks
from candlemill.schemas import PRICE

_DATE_PATTERN = r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_NON_ZERO_PATTERN = r"^[^eE1-9]*+[1-9]"
# Twenty significant digits or more; no 64-bit integer has that many.
_EXCESS_PRECISION_PATTERN = _NON_ZERO_PATTERN + r"(?:\.?[0-9]){18}[0.]*+[1-9]"


def leading_date(text: Column, allow_padding: bool = False) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date from the start of a string.

    Any trailing time or UTC offset is ignored, because a bar is dated in its exchange's
    local time.
    """
    pattern = (r"(?U)^\s*+" if allow_padding else "^") + _DATE_PATTERN
    return F.regexp_extract(text, pattern, 1).try_cast("date")


def extract_numeric_string(text: Column) -> Column:
    """Return the trimmed string if it is in decimal or scientific notation, else an empty string.

    Spark's casts alone would also accept values such as ``NaN``, ``1d`` and non-Latin digits.
    """
    return F.regexp_extract(text, _NUMBER_PATTERN, 1)


def _try_cast_decimal(number: Column, decimal_type: str) -> Column:
    # Rescaling 1e-999999999 as a decimal would stall the task; as a double it underflows to 0.
    underflows = (number.contains("e") | number.contains("E")) & (
        number.try_cast("double") == 0
    )
    return F.when(underflows, "0").when(number != "", number).try_cast(decimal_type)


def price_from_numeral(number: Column) -> Column:
    """Cast the output of `extract_numeric_string` to a price, rounding half away from zero."""
    return _try_cast_decimal(number, PRICE)


def volume_from_numeral(number: Column) -> Column:
    """Cast `extract_numeric_string` output to a volume if integral (e.g. ``100.0``, ``1.5e6``)."""
    value = _try_cast_decimal(number, "decimal(38,19)")
    is_integral = (
        (value % 1 == 0) & (value != 0) & ~number.rlike(_EXCESS_PRECISION_PATTERN)
    )
    is_zero = (value == 0) & ~number.rlike(_NON_ZERO_PATTERN)
    return F.coalesce(
        number.try_cast("bigint"),
        F.when(is_integral | is_zero, value.try_cast("bigint")),
    )


def price_from_double(value: Column) -> Column:
    """Convert a double to a price, rounding half to even."""
    tick_count = F.rint(value * TICKS_PER_UNIT)
    return F.when(F.abs(tick_count) <= MAX_TICKS, from_ticks(tick_count.cast("bigint")))


def volume_from_double(value: Column) -> Column:
    """Convert a double to a volume, truncating toward zero."""
    return F.when(value < 2.0**63, value.try_cast("bigint"))
