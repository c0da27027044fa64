"""Column expressions for parsing raw CSV text into records and cells.

Spark's CSV reader skips blank lines, requires a fixed column count and does not expose a record's
position in its file. All three matter in human-formatted sheets, so these are parsed as raw text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from casemill.functions.text import empty_to_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\z)({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"(?:\A\ufeff)?+"


def records(content: Column | str) -> Column:
    """Split file content into raw records. Blank lines count as records; a trailing newline does not add one."""
    return regexp_extract_all(content, lit(_BYTE_ORDER_MARK + _RECORD), 1)


def get_record(content: Column | str, index: int) -> Column:
    """Return the raw record at a zero-based index, or an empty string if out of range."""
    return regexp_extract(
        content, rf"\A{_BYTE_ORDER_MARK}{_RECORD * (index + 1)}", index + 1
    )


def cells(record: Column | str) -> Column:
    """Split a raw record into an array of unquoted cell values."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1), _unquote
    )


def get_cell(cell_values: Column | str, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or missing."""
    return empty_to_null(get(cell_values, index))


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_CONTENT})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )
