"""Exact numeric parsing of string columns. These expressions never raise on malformed input.

Most values are short, simple numbers and use a direct cast as a fast path. Only the rest are checked digit by digit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    left,
    length,
    lit,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType

from casemill.functions.logic import evaluate_once
from casemill.functions.text import strip, remove_chars
from casemill.schemas import MONEY

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point and exponent. Rejects NaN and Infinity."""
    return text.rlike(_NUMBER_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse text such as '200.0' or '1e3' as a bigint. Returns null if fractional, out of range or non-numeric."""

    def cast_if_exact(rounded: Column) -> Column:
        return when(_is_lossless(text, rounded), rounded.try_cast("long"))

    is_simple = text.rlike(r"\A-?[0-9]{1,18}(?:\.0*)?\z")
    fast_path = substring_index(text, ".", 1).try_cast("long")
    return when(is_simple, fast_path).when(
        is_number(text), evaluate_once(_round_half_up(text, 0), cast_if_exact)
    )


def round_half_even(text: Column, places: int) -> Column:
    """Parse a number with any number of digits and round it half to even. Returns null if non-numeric.

    Spark's cast rounds half up, which differs only on an exact tie. A tie has exactly one more
    decimal place than the result, so one extra digit is enough to detect it.
    """

    def round_to_scale(extended: Column) -> Column:
        return when(_is_lossless(text, extended), bround(extended, places)).otherwise(
            _round_half_up(text, places)
        )

    result_type = DecimalType(30, places)
    is_simple = text.rlike(rf"\A-?[0-9]{{1,18}}(?:\.[0-9]{{0,{places}}})?\z")
    slow_path = evaluate_once(
        _round_half_up(text, places + 1), round_to_scale
    ).try_cast(result_type)
    return when(is_simple, text.try_cast(result_type)).when(is_number(text), slow_path)


def money(text: Column) -> Column:
    """Parse an amount, rounding half to even to two decimal places. Returns null if out of range or non-numeric."""
    return round_half_even(text, 2).try_cast(MONEY)


def real_number(text: Column) -> Column:
    """Parse text as the nearest double. Returns null if non-numeric or not finite."""
    value = text.try_cast("double")
    return when(is_number(text) & (F.abs(value) < float("inf")), value)


def rate(text: Column) -> Column:
    """Parse a rate such as '38.47%' or '0.3847' as a fraction. Returns null for ambiguous values like '38.47'."""
    percent = real_number(strip(remove_chars(left(text, length(text) - 1), ",")))
    fraction = real_number(text)
    return when(text.endswith("%"), percent / 100).when(
        fraction.between(0, 1), fraction
    )


def _round_half_up(number: Column, places: int) -> Column:
    # Rescaling 1e-999999999 would allocate a number with that many digits. An exponent of six or more
    # digits always rounds to zero or overflows, so it is safe to clamp it.
    clamped = regexp_replace(number, r"(?<=[eE]|[eE][+-])0*+[0-9]{6,}", "99999")
    is_zero = ~number.rlike(r"\A[^1-9eE]*+[1-9]")
    return when(is_zero, "0").otherwise(clamped).try_cast(DecimalType(30, places))


def _is_lossless(number: Column, value: Column) -> Column:
    return _significant_digits(number) == _significant_digits(value.cast("string"))


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|[^0-9]", ""), lit("0"))
