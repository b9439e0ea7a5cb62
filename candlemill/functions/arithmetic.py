"""Exact arithmetic on prices.

Prices have four decimal places, so each is an integer number of *ticks* of 0.0001. Sums and
comparisons run on ticks, as 64-bit integers, which is both exact and much cheaper than
high-precision decimals. Results are rounded half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.schemas import PRICE

TICKS_PER_UNIT = 10_000
MAX_TICKS = 10**14 - 1


def ticks(price: Column) -> Column:
    """Convert a price to an integer number of ticks."""
    return (price * TICKS_PER_UNIT).cast("bigint")


def from_ticks(tick_count: Column) -> Column:
    """Convert an integer number of ticks to a price."""
    return (tick_count.cast("decimal(14,0)") * F.lit(Decimal(1) / TICKS_PER_UNIT)).cast(
        PRICE
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding to the nearest integer."""
    offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return integer_divide(2 * dividend + offset, 2 * divisor)


def rounded_divide_decimal(dividend: Column, divisor: Column | int) -> Column:
    """Like `rounded_divide`, for integral decimals up to 37 digits; results may exceed 64 bits."""
    shifted = dividend + dividend + F.when(dividend < 0, -divisor).otherwise(divisor)
    return ((shifted - shifted % (divisor + divisor)) / (divisor + divisor)).cast(
        "decimal(32,0)"
    )


def percent(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two prices as an exactly rounded percentage; null for a denominator of 0.

    Uses 64-bit integer division, falling back to much slower decimal division only when the
    numerator is too large or the denominator is not positive.
    """
    decimal_type = f"decimal({20 + places},{places})"
    multiplier = 10 ** (places + 2)
    dividend = _fast_ticks(numerator)
    divisor = _fast_ticks(denominator)
    unscaled = rounded_divide(dividend * multiplier, divisor)
    # The cast makes Spark keep 23 digits of the quotient, enough to prevent double-rounding
    # errors for any ratio of two prices.
    quotient = F.try_divide(numerator.cast("decimal(24,13)"), denominator)
    return F.when(
        (divisor > 0) & (F.abs(dividend) < 10**18 // multiplier),
        _from_unscaled(unscaled, places).cast(decimal_type),
    ).otherwise((F.round(quotient, places + 2) * 100).cast(decimal_type))


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Divide a decimal sum of scale ``places`` by its count, rounding exactly; null for count 0."""
    decimal_type = f"decimal({20 + places},{places})"
    total = total.cast(decimal_type)
    count = count.cast("int")
    unscaled = rounded_divide((total * 10**places).cast("bigint"), count.cast("bigint"))
    return F.when(
        (count > 0) & (F.abs(total) < 10 ** (18 - places)),
        _from_unscaled(unscaled, places).cast(decimal_type),
    ).otherwise(F.try_divide(total, count).cast(decimal_type))


def round_double(value: Column, places: int) -> Column:
    """Round like Spark's ``round``, skipping its string conversion where ``rint`` is safe."""
    scaled = value * 10**places
    nearest = F.rint(scaled)
    use_fast_path = scaled.between(1, 1e12) & (F.abs(scaled - nearest) < 0.499)
    return F.when(use_fast_path, nearest / 10**places).otherwise(F.round(value, places))


def _fast_ticks(price: Column) -> Column:
    """Compute `ticks` without decimal arithmetic. The floating-point error is below 0.05 ticks."""
    return F.rint(price.cast("double") * TICKS_PER_UNIT).cast("bigint")


def _from_unscaled(unscaled: Column, places: int) -> Column:
    return unscaled.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-places))


def percent_change(new: Column, old: Column, places: int) -> Column:
    """Return the percentage change between two prices; null unless ``old`` is positive."""
    return F.when(old > 0, percent(new - old, old, places))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two prices as the nearest double; null if the denominator is 0."""
    return F.try_divide(ticks(numerator), ticks(denominator))


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders price ratios exactly, with undefined ratios first.

    Two ratios can differ by as little as 1e-28, so the key holds three long-division digits in
    base 2^16 (the largest that 64 bits allow), followed by the remaining fraction as a double.
    """
    remainder = _fast_ticks(numerator)
    divisor = F.nullifzero(_fast_ticks(denominator))
    digits = []
    for position in range(3):
        shifted = remainder * 2**16
        digits.append(integer_divide(shifted, divisor).alias(f"digit_{position}"))
        remainder = shifted % divisor
    return F.struct(*digits, (remainder / divisor).alias("rest"))
