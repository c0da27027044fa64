"""Data quality rules: count a rule set's violations in one pass, or flag the rows that violate it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullifzero,
    size,
    struct,
    when,
    zeroifnull,
)

from casemill.functions.logic import concat_matching_labels, verdict
from casemill.operators.combine import find_duplicate_keys
from casemill.operators.joins import flag_matches
from casemill.operators.sizes import materialize_if_large
from casemill.vocabulary import FAIL, PASS

WARNING = "WARNING"
PROFILE = "PROFILE"

_STATUS_COUNT_COLUMNS = {
    "rules_passed": PASS,
    "rules_failed": FAIL,
    "rules_warning": WARNING,
    "rules_profile": PROFILE,
}


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level rule, violated where `broken` is true. A null condition is not a violation.

    `status` is the severity: FAIL is blocking, WARNING is non-blocking, and PROFILE only
    reports a count. `fallback` is counted instead in groups where no row matches `broken`.
    """

    name: str
    broken: Column
    status: str = FAIL
    fallback: Column | None = None


@dataclass(frozen=True)
class UniquenessRule:
    """A rule that `columns` form a unique key within each group. Every row with a duplicate key violates it."""

    name: str
    columns: Sequence[str]
    status: str = FAIL


Rule = RowRule | UniquenessRule


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]
) -> DataFrame:
    """Return one row per group with `row_count` and `rules`, an array of (rule, status, failed_rows)."""
    return count_violations(df, rules, group_by).select(
        *group_by, "row_count", rule_results(rules).alias("rules")
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]
) -> DataFrame:
    """Return one row per group with `row_count` and `breaches`, a struct of violation counts by rule."""
    counters = {"row_count": count("*")}
    violation_counts = []
    uniqueness_rule = _get_uniqueness_rule(rules)
    for rule in rules:
        violation_count = col(f"_{rule.name}")
        if rule is not uniqueness_rule:
            counters[f"_{rule.name}"] = count_if(rule.broken)
            if rule.fallback is not None:
                counters[f"_{rule.name}_fallback"] = count_if(rule.fallback)
                violation_count = coalesce(
                    nullifzero(violation_count), f"_{rule.name}_fallback"
                )
        violation_counts.append(violation_count.alias(rule.name))
    aggregates = [counter.alias(name) for name, counter in counters.items()]
    if uniqueness_rule:
        duplicate_count = F.sum(when(col("row_count") > 1, col("row_count"))).alias(
            f"_{uniqueness_rule.name}"
        )
        key_counts = df.groupBy(*group_by, *uniqueness_rule.columns).agg(*aggregates)
        counts = key_counts.groupBy(*group_by).agg(
            duplicate_count, *(F.sum(name).alias(name) for name in counters)
        )
    else:
        counts = df.groupBy(*group_by).agg(*aggregates)
    return counts.select(
        *group_by, "row_count", struct(*violation_counts).alias("breaches")
    )


def rule_results(rules: Sequence[Rule]) -> Column:
    """Convert the counts from `count_violations` to an array of (rule, status, failed_rows)."""
    return array(
        *(
            rule_result(rule.name, col("breaches")[rule.name], rule.status)
            for rule in rules
        )
    )


def rule_result(name: str, failed_rows: Column, status: str = FAIL) -> Column:
    """Build a (rule, status, failed_rows) struct. A null count means no rows to count and is reported as zero."""
    result_status = (
        lit(PROFILE)
        if status == PROFILE
        else when(failed_rows > 0, status).otherwise(PASS)
    )
    return struct(
        lit(name).alias("rule"),
        result_status.alias("status"),
        zeroifnull(failed_rows).alias("failed_rows"),
    )


def add_status_summary(results_df: DataFrame) -> DataFrame:
    """Add the number of `rules` with each status, and the group's overall `status`."""

    def count_with_status(status: str) -> Column:
        return size(F.filter("rules.status", lambda rule_status: rule_status == status))

    summary_df = results_df.withColumns(
        {
            name: count_with_status(status)
            for name, status in _STATUS_COUNT_COLUMNS.items()
        }
    )
    return summary_df.withColumn("status", verdict(col("rules_failed") > 0))


def add_failed_rules(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]
) -> DataFrame:
    """Add `failed_rules`, listing the blocking rules that each row violates; empty if there are none."""
    blocking_rules = [rule for rule in rules if rule.status == FAIL]
    if uniqueness_rule := _get_uniqueness_rule(blocking_rules):
        key = [*group_by, *uniqueness_rule.columns]
        df = flag_matches(
            df,
            materialize_if_large(find_duplicate_keys(df, key)),
            key,
            "_repeated",
            nulls_match=True,
        )
    violations = {
        rule.name: col("_repeated") if rule is uniqueness_rule else rule.broken
        for rule in blocking_rules
    }
    return df.withColumn("failed_rules", concat_matching_labels(violations)).drop(
        "_repeated"
    )


def _get_uniqueness_rule(rules: Sequence[Rule]) -> UniquenessRule | None:
    uniqueness_rules = [rule for rule in rules if isinstance(rule, UniquenessRule)]
    if len(uniqueness_rules) > 1:
        raise ValueError("A table has one grain, but the rules declare several")
    return uniqueness_rules[0] if uniqueness_rules else None
