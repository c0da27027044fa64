"""Freshness and completeness checks for the expected monthly reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnull,
    last_day,
    lit,
    when,
)

from casemill.functions.logic import any_of, first_matching_label, is_true, verdict
from casemill.functions.text import match_key
from casemill.plans.counties import COUNTY, listed_names, filter_named_counties
from casemill.plans.gold.facts import is_governed_region, with_reporting_month
from casemill.plans.monitoring.evidence import with_severity
from casemill.vocabulary import (
    AGENCY_MONTH_KEY,
    FAIL,
    OFFICE_UNITS,
    PASS,
    PROCESSING_ROWS_PER_MONTH,
    PROCESSING_TYPES,
    REQUIRED_MEASURES,
    WARN,
)

# A report is due on this day of the following month, and overdue after that month's end.
DUE_DAY = 15


def build_expected_months(counties: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return one row per month for each agency in the county reference table."""
    return _explode_months(counties.select("agency_id").distinct(), months)


def filter_to_months(staged: DataFrame, months: Sequence[str]) -> DataFrame:
    """Filter staged eligibility or timeliness rows to those whose `reporting_month` is in `months`."""
    return with_reporting_month(staged).filter(col("reporting_month").isin(*months))


def is_regional() -> Column:
    """Return a predicate for processing rows whose `region_code` is not a known office unit."""
    return ~col("region_code").isin(*OFFICE_UNITS)


def check_freshness(
    staged: DataFrame, counties: DataFrame, months: Sequence[str], check_date: str
) -> DataFrame:
    """Check each monthly report's first load time against its due date and deadline, as of `check_date`."""
    as_of_date = lit(check_date).cast("date")
    first_loads = (
        filter_to_months(staged, months)
        .filter(col("loaded_at") < date_add(as_of_date, 1).cast("timestamp_ntz"))
        .groupBy(*AGENCY_MONTH_KEY)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    effective_date = coalesce(col("first_loaded_at").cast("date"), as_of_date)
    status_conditions = {
        PASS: effective_date <= col("due_date"),
        WARN: effective_date <= col("deadline"),
    }
    return with_severity(
        build_expected_months(counties, months)
        .join(first_loads, list(AGENCY_MONTH_KEY), "left")
        .withColumn(
            "due_date",
            add_months(concat("reporting_month", lit(f"-{DUE_DAY}")).cast("date"), 1),
        )
        .withColumn("deadline", last_day("due_date"))
        .withColumn("days_late", greatest(datediff(effective_date, "due_date"), lit(0)))
        .withColumn("status", first_matching_label(status_conditions, otherwise=FAIL))
    )


def check_county_completeness(
    eligibility: DataFrame, counties: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Count, per month, the reference counties that are missing, have a null measure, report zero or are valid."""
    reference_counties = listed_names(counties).withColumn("is_listed", lit(True))
    has_null_measure = any_of(isnull(name) for name in REQUIRED_MEASURES)
    reported_counties = (
        filter_named_counties(filter_to_months(eligibility, months))
        .groupBy(*COUNTY, "reporting_month")
        .agg(
            bool_or(has_null_measure).alias("has_null"),
            bool_and(col("case_count") == 0).alias("is_zero"),
        )
    )
    class_conditions = {
        "unexpected": isnull("is_listed"),
        "null": col("has_null"),
        "zero": col("is_zero"),
    }
    actual_counts = (
        reported_counties.join(reference_counties, list(COUNTY), "left")
        .withColumn("class", first_matching_label(class_conditions, otherwise="ok"))
        .groupBy(*AGENCY_MONTH_KEY)
        .agg(
            *(
                count_if(col("class") == name).alias(f"{name}_counties")
                for name in (*class_conditions, "ok")
            )
        )
    )
    expected_counts = counties.groupBy("agency_id").agg(
        count_distinct(match_key("county_name")).alias("expected_counties")
    )
    present_count_columns = [f"{name}_counties" for name in ("null", "zero", "ok")]
    return (
        _explode_months(expected_counts, months)
        .join(actual_counts, list(AGENCY_MONTH_KEY), "left")
        .fillna(0)
        .withColumn(
            "missing_counties",
            col("expected_counties") - sum(map(col, present_count_columns)),
        )
        .select(
            *AGENCY_MONTH_KEY,
            "expected_counties",
            "missing_counties",
            *present_count_columns,
            "unexpected_counties",
        )
        .withColumn(
            "status",
            verdict((col("missing_counties") > 0) | (col("null_counties") > 0)),
        )
    )


def check_region_type_completeness(
    timeliness: DataFrame, counties: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Count, per month, the missing and duplicate (region, processing type) pairs and the unexpected rows.

    A row count alone is not enough, since a missing pair and a duplicate pair cancel out.
    """
    is_expected = is_true(
        is_governed_region() & col("processing_type").isin(*PROCESSING_TYPES)
    )
    rows_per_pair = col("count")
    violation_counts = {
        "missing_pairs": PROCESSING_ROWS_PER_MONTH - count_if(is_expected),
        "duplicate_pairs": count_if(is_expected & (rows_per_pair > 1)),
        "unexpected_rows": F.sum(when(~is_expected, rows_per_pair)),
    }
    actual_counts = (
        filter_to_months(timeliness, months)
        .filter(is_regional())
        .groupBy(*AGENCY_MONTH_KEY, "region_code", "processing_type")
        .count()
        .groupBy(*AGENCY_MONTH_KEY)
        .agg(
            F.sum(rows_per_pair).alias("row_count"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
    )
    return (
        build_expected_months(counties, months)
        .join(actual_counts, list(AGENCY_MONTH_KEY), "left")
        .fillna(PROCESSING_ROWS_PER_MONTH, "missing_pairs")
        .fillna(0)
        .withColumn(
            "status", verdict(any_of(col(name) > 0 for name in violation_counts))
        )
    )


def _explode_months(agencies: DataFrame, months: Sequence[str]) -> DataFrame:
    return agencies.withColumn("reporting_month", explode(lit(list(months))))
