"""Table- and column-level data tests. Each returns its failing rows or keys, and passes if there are none."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from casemill.functions.logic import all_of, verdict
from casemill.operators.combine import find_duplicate_keys, union_all
from casemill.vocabulary import FAIL

WHOLE_ROW = "*"

Models = Mapping[str, DataFrame]


class ExpectationError(AssertionError):
    """Raised when tables violate an invariant that must hold for any input."""


class Expectation(NamedTuple):
    """A data test on a single model.

    `condition` is set for row-level tests. Each row returned by `offenders` counts as one failure,
    unless `weight` names a column that holds the row's failure count.
    """

    model: str
    test_name: str
    column_name: str
    offenders: Callable[[Models], DataFrame]
    condition: Column | None = None
    weight: str | None = None


def expect_no_rows(
    model: str, test_name: str, condition: Column, column: str = WHOLE_ROW
) -> Expectation:
    """Expect no row to match the condition."""
    return Expectation(
        model,
        test_name,
        column,
        lambda models: models[model].filter(condition),
        condition,
    )


def not_null(model: str, column: str) -> Expectation:
    return expect_no_rows(model, "not_null", isnull(column), column)


def unique(model: str, column: str, within: Sequence[str] = ()) -> Expectation:
    """Expect the column's non-null values to be unique."""

    def find_duplicates(models: Models) -> DataFrame:
        return find_duplicate_keys(
            models[model].filter(isnotnull(column)), [*within, column]
        )

    return Expectation(model, "unique", column, find_duplicates)


def expect_unique(model: str, columns: Sequence[str]) -> Expectation:
    """Expect the columns to form a unique key, treating nulls as equal."""
    return Expectation(
        model,
        "grain_unique",
        WHOLE_ROW,
        lambda models: find_duplicate_keys(models[model], columns),
    )


def expect_relationship(
    model: str,
    column: str,
    parent: str,
    within: Sequence[str] = (),
    counted_in: str | None = None,
) -> Expectation:
    """Expect every non-null value to exist in the parent's column of the same name. Each orphaned row is a failure.

    If the model is pre-aggregated, `counted_in` names the column that holds its source row counts.
    """
    key = [*within, column]

    def find_orphaned_keys(models: Models) -> DataFrame:
        child_keys = (
            models[model]
            .filter(isnotnull(column))
            .select(*key, _failure_weight(counted_in).alias("rows"))
        )
        parent_keys = (
            models[parent]
            .filter(all_of(map(isnotnull, key)))
            .select(*key, lit(True).alias("_known"))
        )
        keys = (
            union_all(child_keys, parent_keys)
            .groupBy(*key)
            .agg(F.sum("rows").alias("rows"), F.max("_known").alias("_known"))
        )
        return keys.filter(isnull("_known")).drop("_known")

    return Expectation(
        model, "relationships", column, find_orphaned_keys, weight="rows"
    )


def run_expectations(models: Models, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one row per expectation with its number of `failures` and its `status`.

    A model's row-level tests are counted in a single scan, and all other tests in a single stage.
    """
    failure_dfs = []
    totals = []
    row_counts_by_model = defaultdict(list)
    for index, test in enumerate(expectations):
        if test.condition is None:
            failure_dfs.append(
                test.offenders(models).select(
                    _failure_weight(test.weight).alias(f"test_{index}")
                )
            )
            totals.append(_build_result(test, zeroifnull(F.sum(f"test_{index}"))))
        else:
            row_counts_by_model[test.model].append(
                _build_result(test, count_if(test.condition))
            )
    results = (
        [union_all(*failure_dfs).agg(inline(array(*totals)))] if failure_dfs else []
    )
    results += (
        models[model].agg(inline(array(*counts)))
        for model, counts in row_counts_by_model.items()
    )
    return union_all(*results).withColumn("status", verdict(col("failures") > 0))


def assert_expectations(models: Models, expectations: Sequence[Expectation]) -> None:
    """Raise an `ExpectationError` listing the failed expectations, if there are any."""
    failed = (
        run_expectations(models, expectations).filter(col("status") == FAIL).collect()
    )
    if failed:
        raise ExpectationError(
            "; ".join(
                f"{row.model}.{row.column_name} fails {row.test_name} {row.failures} times"
                for row in failed
            )
        )


def _failure_weight(column: str | None) -> Column:
    return col(column) if column else lit(1)


def _build_result(test: Expectation, failures: Column) -> Column:
    name_columns = (
        lit(getattr(test, field)).alias(field)
        for field in ("model", "test_name", "column_name")
    )
    return struct(*name_columns, failures.alias("failures"))
