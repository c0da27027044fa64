"""Boolean, status and other helper expressions for data quality checks."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    create_map,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from casemill.vocabulary import FAIL, PASS


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    (label, condition), *rest = conditions.items()
    result = when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def verdict(failed: Column) -> Column:
    return when(failed, FAIL).otherwise(PASS)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Spark would otherwise recompute it for each reference."""
    return transform(array(value), func)[0]


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small literal mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def unpivot_columns(
    label_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Unpivot a wide row into one row per entry of `rows`, with the entry's key in `label_column`."""
    structs = (
        struct(
            lit(name).alias(label_column),
            *(value.alias(column) for column, value in values.items())
        )
        for name, values in rows.items()
    )
    return inline(array(*structs))
