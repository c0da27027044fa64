"""Row-level expressions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for every element."""
    return transform(array(value), body)[0]


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive running sum of an array."""
    return _prefix_scan(
        numbers, lambda current, previous: current + coalesce(previous, lit(0))
    )


def cumulative_max(numbers: Column) -> Column:
    """Return the inclusive running maximum of an array, ignoring nulls."""
    return _prefix_scan(numbers, greatest)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Run a Hillis-Steele scan with offsets 1, 2, 4, ... Appending one element at a time would be quadratic."""

    def scan_step(values: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(values, lambda x, i: combine(x, get(values, i - offset)))

    def run_scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, scan_step
        )

    return let(numbers.cast("array<long>"), run_scan)
