"""Parsing and arithmetic for reporting months, represented as YYYY-MM strings."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    find_in_set,
    floor,
    format_string,
    get,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_substr,
    substring,
    translate,
)

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]
_ABBREVIATION_PATTERN = "|".join(_ABBREVIATIONS)
_MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


def is_valid_month(month: Column | str) -> Column:
    """Check for an exact YYYY-MM match with a month from 01 to 12. Returns null for null input."""
    return regexp_like(month, lit(rf"\A{_MONTH_PATTERN}\z"))


def extract_year(month: Column | str) -> Column:
    return substring(month, 1, 4).try_cast("int")


def extract_month_number(month: Column | str) -> Column:
    return substring(month, 6, 2).try_cast("int")


def extract_quarter(month: Column | str) -> Column:
    return concat(lit("Q"), ceil(extract_month_number(month) / 3).cast("string"))


def extract_month_name(month: Column | str) -> Column:
    return get(
        lit([name.title() for name in _ABBREVIATIONS]), extract_month_number(month) - 1
    )


def to_month_key(month: Column | str) -> Column:
    """Convert a month to a YYYYMM integer key."""
    return extract_year(month) * 100 + extract_month_number(month)


def to_month_index(month: Column | str) -> Column:
    """Convert a month to a sequential index that increases by one per calendar month."""
    return extract_year(month) * 12 + extract_month_number(month) - 1


def from_month_index(index: Column) -> Column:
    """Convert a month index back to YYYY-MM. Inverse of `to_month_index`."""
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def month_in_file_name(name: Column | str) -> Column:
    """Extract the month from a file name, using the first month name followed by a separator and a year."""
    return _parse_named_month(name, r"[^0-9]++")


def extract_month_from_title(title: Column | str) -> Column:
    """Extract the month from the first full month name and year in a title, e.g. March 2024."""
    return _parse_named_month(title, " ", "|".join(MONTH_NAMES))


def month_in_path(path: Column | str) -> Column:
    """Leniently extract the month from a path to backfill lineage. Tries 2024-03 or 2024_03, then e.g. mar2024."""
    numeric_month = regexp_substr(path, lit(r"(?:19|20)[0-9]{2}[-_](?:0[1-9]|1[0-2])"))
    return coalesce(
        translate(numeric_month, "_", "-"), _parse_named_month(path, r"[^0-9]*+")
    )


def month_number_in_hyphenated(name: Column | str) -> Column:
    """Return the month number (1-12) of the first hyphen-delimited token that is a month name or abbreviation."""
    pattern = rf"(?:\A|-)({'|'.join(MONTH_NAMES)}|{_ABBREVIATION_PATTERN})(?:-|\z)"
    return _month_name_to_number(regexp_extract(lower(name), pattern, 1))


def utc_now() -> Column:
    """Return the current time in UTC, as stored in all tables, regardless of the session time zone."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_index(month: str) -> int:
    """Compute `to_month_index` for a Python string. Raises ValueError if the month is invalid."""
    if not re.fullmatch(_MONTH_PATTERN, month):
        raise ValueError(f"Expected a month as YYYY-MM, got {month!r}")
    return int(month[:4]) * 12 + int(month[5:]) - 1


def shift_month(month: str, offset: int) -> str:
    year, month_offset = divmod(month_index(month) + offset, 12)
    return f"{year:04d}-{month_offset + 1:02d}"


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return all months from `start_month` to `end_month`, inclusive."""
    num_months = month_index(end_month) - month_index(start_month) + 1
    if num_months < 1:
        raise ValueError(
            f"The period {start_month} to {end_month} ends before it starts"
        )
    return [shift_month(start_month, offset) for offset in range(num_months)]


def months_of_year(year: int) -> list[str]:
    return month_range(f"{year:04d}-01", f"{year:04d}-12")


def _parse_named_month(
    text: Column | str, separator: str, name_pattern: str = _ABBREVIATION_PATTERN
) -> Column:
    pattern = rf"(?i)({name_pattern}){separator}([0-9]{{4}})"
    month_number = _month_name_to_number(lower(regexp_extract(text, pattern, 1)))
    return concat(
        regexp_extract(text, pattern, 2),
        lit("-"),
        lpad(month_number.cast("string"), 2, "0"),
    )


def _month_name_to_number(name: Column) -> Column:
    return nullif(
        find_in_set(substring(name, 1, 3), lit(",".join(_ABBREVIATIONS))), lit(0)
    )
