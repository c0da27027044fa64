"""String trimming, case conversion and the two normalized keys used to compare county names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    upper,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's default `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or whitespace-only. Returns null for null input."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def collapse_space(text: Column | str) -> Column:
    """Trim text and collapse each run of internal whitespace to a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def remove_chars(text: Column | str, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters, including after an apostrophe or hyphen: O'VEL-TOR becomes O'Vel-Tor."""
    segments = split(text, r"(?<=\P{L})(?=\p{L})")
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def match_key(name: Column | str) -> Column:
    """Normalize a name into the warehouse join key: uppercase it and trim spaces only, preserving tabs."""
    return upper(trim(name))


def label_key(name: Column | str) -> Column:
    """Normalize a name for cleaning and validation: uppercase it and trim all Unicode whitespace."""
    return upper(strip(name))
