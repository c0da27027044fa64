"""Governed metric definitions and their aggregation rules.

Decision counts and payments are additive across all dimensions. Enrollment is semi-additive: the
same people are counted every month, so it can be summed across geographies but not across months.
Ratios are never summed or averaged; they are recomputed from the summed numerator and denominator
at the requested grain.

    evaluate_metrics(facts, ["agency_id", "year"], rate=ratio("timeliness_rate"), disposed=total("disposed_count"))
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    substring,
    when,
)

from casemill.functions.logic import first_matching_label
from casemill.functions.months import to_month_index, extract_quarter
from casemill.functions.ratios import money_total, safe_divide
from casemill.vocabulary import (
    APPLICATIONS,
    BENCHMARK_RATE,
    CASELOAD_COUNTS,
    PROCESSING_MEASURES,
)

MONTH = "reporting_month"

ADDITIVE_MEASURES = (*PROCESSING_MEASURES, "total_payments")
SEMI_ADDITIVE_MEASURES = CASELOAD_COUNTS
RATIOS = {
    "timeliness_rate": ("timely_count", "disposed_count"),
    "avg_payment_per_case": ("total_payments", "case_count"),
}

MEETS_BENCHMARK = "Meets Benchmark"
BELOW_BENCHMARK = "Below Benchmark"


class MetricError(ValueError):
    """Raised when a request names an unknown metric or violates the aggregation rules."""


class MetricRequest(NamedTuple):
    """A metric to compute: an `aggregate` expression, its input `columns` and its grain constraints.

    `within_month` requires the month in the grouping columns. `of_months` aggregates monthly totals
    instead of fact rows, and `of_facts` can only be computed directly from fact rows.
    """

    aggregate: Column
    columns: Sequence[str] = ()
    within_month: bool = False
    of_months: bool = False
    of_facts: bool = False


def total(measure: str) -> MetricRequest:
    """Request the sum of a measure."""
    sum_func = money_total if measure == "total_payments" else F.sum
    return MetricRequest(
        sum_func(_base_measure(measure, "summed")),
        [measure],
        within_month=measure in SEMI_ADDITIVE_MEASURES,
    )


def closing(measure: str) -> MetricRequest:
    """Request a measure's total for the latest month in each group."""
    return MetricRequest(
        max_by(_base_measure(measure, "summed"), to_month_index(MONTH)),
        [measure],
        of_months=True,
    )


def monthly_average(measure: str) -> MetricRequest:
    """Request the mean of a measure's monthly totals."""
    return MetricRequest(
        avg(_base_measure(measure, "averaged")), [measure], of_months=True
    )


def ratio(metric: str) -> MetricRequest:
    """Request a ratio metric, computed as a ratio of sums."""
    numerator, denominator = _parts(metric)
    return MetricRequest(
        safe_divide(F.sum(numerator), F.sum(denominator)), [numerator, denominator]
    )


def month_count() -> MetricRequest:
    return MetricRequest(count("*"), of_months=True)


def fact_count() -> MetricRequest:
    return MetricRequest(count("*"), of_facts=True)


def distinct_count(column: str) -> MetricRequest:
    return MetricRequest(count_distinct(column), of_facts=True)


def evaluate_metrics(
    facts: DataFrame, group_cols: Sequence[str], **requests: MetricRequest
) -> DataFrame:
    """Compute the requested metrics for each group, raising `MetricError` for invalid aggregations."""
    for name, request in requests.items():
        if request.within_month and not {MONTH, "month_key"}.intersection(group_cols):
            raise MetricError(
                f"{name} would add up enrollment across months; use closing or monthly_average"
            )
    if any(request.of_months for request in requests.values()):
        if any(request.of_facts for request in requests.values()):
            raise MetricError(
                "Counts of facts cannot be asked for together with figures over monthly totals"
            )
        measures = dict.fromkeys(
            column for request in requests.values() for column in request.columns
        )
        sum_exprs = (F.sum(name).alias(name) for name in measures)
        facts = facts.groupBy(*dict.fromkeys([*group_cols, MONTH])).agg(
            count("*"), *sum_exprs
        )
    return facts.groupBy(*group_cols).agg(
        *(request.aggregate.alias(name) for name, request in requests.items())
    )


def expand_rollup_grains(facts: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Explode each fact into one row per `geography` (its region and ALL) and requested `period` grain."""
    year = substring(MONTH, 1, 4)
    period_labels = {
        "month": col(MONTH),
        "quarter": concat_ws("-", year, extract_quarter(MONTH)),
        "year": year,
    }
    with_geography = facts.withColumn(
        "geography", explode(array("region_code", lit("ALL")))
    )
    return with_geography.withColumn(
        "period", explode(array(*(period_labels[period] for period in periods)))
    )


def row_ratio(metric: str) -> Column:
    """Return the row-level expression for a ratio metric."""
    return safe_divide(*map(col, _parts(metric)))


def benchmark_status(rate: Column) -> Column:
    """Label an application rate as meeting or below the benchmark. Null for other types or a null rate."""
    status = first_matching_label(
        {
            MEETS_BENCHMARK: rate >= BENCHMARK_RATE,
            BELOW_BENCHMARK: rate < BENCHMARK_RATE,
        }
    )
    return when(col("processing_type") == APPLICATIONS, status)


def _parts(metric: str) -> tuple[str, str]:
    if metric not in RATIOS:
        raise MetricError(
            f"Unknown ratio {metric!r}; expected one of {', '.join(RATIOS)}"
        )
    return RATIOS[metric]


def _base_measure(measure: str, operation: str) -> str:
    if measure in RATIOS:
        raise MetricError(
            f"{measure} is a ratio and cannot be {operation}; ask for ratio({measure!r})"
        )
    if measure not in ADDITIVE_MEASURES + SEMI_ADDITIVE_MEASURES:
        raise MetricError(f"Unknown measure {measure!r}")
    return measure
