"""Safe division, exact percentages, monetary totals and array averages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    shiftright,
    sort_array,
    try_divide,
    try_mod,
)
from pyspark.sql.types import DecimalType

from casemill.functions.logic import evaluate_once
from casemill.schemas import MONEY_TOTAL


def safe_divide(numerator: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the divisor is zero."""
    return try_divide(numerator.cast("double"), divisor.cast("double"))


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal(38, 0) so that products of counts neither lose precision nor overflow."""
    return count.cast(DecimalType(38, 0))


def divide_and_round(numerator: Column, divisor: Column, places: int) -> Column:
    """Divide two integers and round half away from zero, with no intermediate rounding error.

    The quotient is first truncated to `places + 1` decimal places, which does not change the
    rounding direction.
    """
    scale = 10 ** (places + 1)
    scaled = to_wide_decimal(numerator) * scale
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale, places).try_cast(DecimalType(18, places))


def percentage(part: Column, total: Column, places: int = 1) -> Column:
    return divide_and_round(to_wide_decimal(part) * 100, total, places)


def money_total(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_TOTAL)


def array_mean(values: Column) -> Column:
    """Return the mean of a small integer array, or null if it is empty."""
    return safe_divide(
        aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x), F.size(values)
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty. The array must not contain nulls."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    return evaluate_once(sort_array(values), median_of_sorted)
