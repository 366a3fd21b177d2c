"""Exact arithmetic and numeric conversions that are safe under ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_NUMBER_PATTERN = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"
# Captures a number up to its 19th significant digit, the remaining digits, and the exponent.
_EXCESS_DIGITS_PATTERN = r"(?s)\A([-+]?[0.]*+(?:\d\.?){0,19})([\d.]*+)(.*)"


def is_finite(value: Column | str) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(column_name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.when(is_finite(column_name), F.col(column_name))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator, denominator) * 100


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding down. Exact over the full 64-bit range."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return quotient - (value % divisor < 0).cast("int")


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding up. Exact over the full 64-bit range."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return quotient + (value % divisor > 0).cast("int")


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse `text` as a decimal, rounding half up. Return null on invalid input or overflow."""
    # Check the magnitude as a double first, since expanding a huge exponent would stall the task.
    magnitude = F.abs(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))
    underflows = magnitude < 10.0 ** (-decimal_type.scale - 1)
    may_fit = magnitude < 10.0 ** (decimal_type.precision - decimal_type.scale + 1)
    return F.when(underflows, "0").when(may_fit, text).try_cast(decimal_type)


def integer_of(text: Column) -> Column:
    """Parse `text` as a bigint, truncating toward zero. Return null on invalid input or overflow."""
    leading_digits, excess_digits, exponent = (
        F.regexp_extract(text, _EXCESS_DIGITS_PATTERN, group) for group in (1, 2, 3)
    )
    # Zero out the excess digits so that the decimal cast cannot round up.
    truncated = F.concat(
        leading_digits, F.regexp_replace(excess_digits, "[1-9]", "0"), exponent
    )
    return parse_decimal(truncated, DecimalType(38, 19)).try_cast("bigint")


def format_whole_double(value: Column) -> Column:
    """Format an integral double up to 1e20 using the coarsest rounding that still round-trips."""
    low_bits = value % 2**32
    exact = ((value - low_bits) / 2**32).cast(
        "decimal(20, 0)"
    ) * 2**32 + low_bits.cast("bigint")
    candidates = F.array(
        *(F.bround(exact, scale).cast("string") for scale in range(-5, 1))
    )
    return F.concat(
        F.filter(candidates, lambda text: text.cast("double") == value)[0], F.lit(".0")
    )
