"""Convert string columns to numeric types, with a per-type policy for invalid values."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from casemill.functions import numbers
from casemill.functions.logic import (
    concat_matching_labels,
    first_matching_label,
    is_true,
    unpivot_columns,
)
from casemill.functions.text import strip, remove_chars


class Conversion(NamedTuple):
    """Parsing rules for one type of value.

    `noise` lists the characters to remove before parsing. `parse` returns the value, or null. `is_error`
    decides which non-blank, unparseable strings count as errors; the rest silently become null.
    """

    noise: str
    parse: Callable[[Column], Column]
    is_error: Callable[[Column], Column]


# Source sheets suppress small counts with markers such as * or <10. Those become null, but a fractional count is an error.
COUNT = Conversion(",", numbers.whole_number, is_error=numbers.is_number)
AMOUNT = Conversion("$,", numbers.money, is_error=lambda text: lit(True))
AVERAGE = Conversion("$,", numbers.real_number, is_error=lambda text: lit(False))
RATE = Conversion("", numbers.rate, is_error=lambda text: lit(True))

_OUTCOMES = ("blank", "parsed", "nulled", "error")


def convert_columns(df: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    """Convert the columns in `conversions` that exist in `df`, leaving all others unchanged.

    An invalid value becomes null and its column is listed in `error_columns`, so a downstream
    quality gate can withhold the affected data without failing the job.
    """
    applicable = {name: conversions[name] for name in df.columns if name in conversions}
    errors = concat_matching_labels(
        {
            name: _is_conversion_error(name, conversion)
            for name, conversion in applicable.items()
        }
    )
    return _parse_columns(df, applicable).select(
        *df.columns, errors.alias("error_columns")
    )


def count_conversion_outcomes(
    df: DataFrame, conversions: Mapping[str, Conversion], group_by: Sequence[str]
) -> DataFrame:
    """Count the blank, parsed, silently nulled and invalid values per group and column."""
    outcomes = _parse_columns(df, conversions).select(
        *group_by,
        *(
            _classify_outcome(name, conversion).alias(name)
            for name, conversion in conversions.items()
        ),
    )
    counts = {
        name: {
            f"{outcome}_cells": count_if(col(name) == outcome) for outcome in _OUTCOMES
        }
        for name in conversions
    }
    return outcomes.groupBy(*group_by).agg(unpivot_columns("column_name", counts))


def _parse_columns(df: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    # Use two projections so the cleaned text is computed once, however often a parser references it.
    cleaned = df.withColumns(
        {
            f"_text_{name}": strip(remove_chars(name, conversion.noise))
            for name, conversion in conversions.items()
        }
    )
    return cleaned.withColumns(
        {
            name: conversion.parse(_text_column(name))
            for name, conversion in conversions.items()
        }
    )


def _text_column(name: str) -> Column:
    return col(f"_text_{name}")


def _is_conversion_error(name: str, conversion: Conversion) -> Column:
    return (
        col(name).isNull()
        & (_text_column(name) != "")
        & conversion.is_error(_text_column(name))
    )


def _classify_outcome(name: str, conversion: Conversion) -> Column:
    return first_matching_label(
        {
            "blank": ~is_true(_text_column(name) != ""),
            "error": _is_conversion_error(name, conversion),
            "nulled": col(name).isNull() & ~numbers.is_number(_text_column(name)),
        },
        otherwise="parsed",
    )
