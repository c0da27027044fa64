"""Anomaly detection for monthly metrics against a trailing three-month baseline.

Thresholds are compared by cross-multiplying integers, so that a change exactly at the
threshold triggers a warning regardless of floating-point rounding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, when

from casemill.functions.logic import first_matching_label
from casemill.functions.months import to_month_index, shift_month
from casemill.functions.ratios import to_wide_decimal, safe_divide
from casemill.plans.monitoring.arrival import (
    build_expected_months,
    filter_to_months,
    is_regional,
)
from casemill.plans.monitoring.evidence import with_severity
from casemill.vocabulary import (
    AGENCY_MONTH_KEY,
    FAIL,
    PASS,
    PROCESSING_MEASURES,
    PROCESSING_TYPES,
    WARN,
)

BASELINE_MONTHS = 3
VOLUME_THRESHOLD_PERCENT = 25
RATE_THRESHOLD_POINTS = 10


def detect_volume_anomalies(
    eligibility: DataFrame, counties: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Compare each month's total cases with the mean monthly total of the baseline period."""
    expected = build_expected_months(counties, months)
    cases = col("case_count")
    prior_cases = col("earlier_case_count")
    prior_month_count = col("months_with_case_count")
    baseline = safe_divide(prior_cases, prior_month_count)
    meets_threshold = (
        F.abs(to_wide_decimal(cases) * prior_month_count - prior_cases) * 100
        >= F.abs(to_wide_decimal(prior_cases)) * VOLUME_THRESHOLD_PERCENT
    )
    return with_severity(
        _with_baseline(expected, eligibility, months, ["case_count"]).select(
            *AGENCY_MONTH_KEY,
            cases.alias("total_cases"),
            baseline.alias("baseline_cases"),
            safe_divide(cases - baseline, baseline).alias("deviation"),
            _anomaly_status(meets_threshold & (prior_cases != 0)),
        )
    )


def detect_rate_anomalies(
    timeliness: DataFrame,
    counties: DataFrame,
    months: Sequence[str],
    processing_types: Sequence[str] = PROCESSING_TYPES,
) -> DataFrame:
    """Compare each month's timeliness rate with the pooled baseline rate, per processing type."""
    expected = build_expected_months(counties, months).withColumn(
        "processing_type", explode(lit(list(processing_types)))
    )
    regional = timeliness.filter(
        is_regional() & col("processing_type").isin(*processing_types)
    )
    timely = col("timely_count")
    disposed = col("disposed_count")
    prior_timely = col("earlier_timely_count")
    prior_disposed = col("earlier_disposed_count")
    current_rate = safe_divide(timely, disposed)
    baseline_rate = safe_divide(prior_timely, prior_disposed)
    common_denominator = F.abs(to_wide_decimal(disposed) * prior_disposed)
    change_numerator = F.abs(
        to_wide_decimal(timely) * prior_disposed
        - to_wide_decimal(prior_timely) * disposed
    )
    return with_severity(
        _with_baseline(expected, regional, months, PROCESSING_MEASURES).select(
            *AGENCY_MONTH_KEY,
            "processing_type",
            current_rate.alias("current_rate"),
            baseline_rate.alias("baseline_rate"),
            (100 * (current_rate - baseline_rate)).alias("change_points"),
            _anomaly_status(
                (change_numerator * 100 >= common_denominator * RATE_THRESHOLD_POINTS)
                & (common_denominator != 0)
            ),
        )
    )


def _with_baseline(
    expected: DataFrame,
    staged: DataFrame,
    months: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the current month's `row_count` and measure sums, and the baseline sums, to each expected row.

    Each monthly total is exploded into the following calendar months, so a missing month is left
    out of the baseline and never replaced by an older one.
    """
    series_keys = [name for name in expected.columns if name != "reporting_month"]
    lags = list(range(BASELINE_MONTHS + 1))
    month_index = to_month_index("reporting_month")
    is_current = col("age") == 0
    prior_measures = {name: when(~is_current, col(name)) for name in measures}
    monthly_totals = (
        filter_to_months(
            staged,
            sorted({shift_month(month, -lag) for month in months for lag in lags}),
        )
        .groupBy(*series_keys, "reporting_month")
        .agg(
            count("*").alias("row_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumn("age", explode(lit(lags)))
        .groupBy(*series_keys, (month_index + col("age")).alias("month_index"))
        .agg(
            *(
                F.sum(when(is_current, col(name))).alias(name)
                for name in ("row_count", *measures)
            ),
            *(
                F.sum(value).alias(f"earlier_{name}")
                for name, value in prior_measures.items()
            ),
            *(
                count(value).alias(f"months_with_{name}")
                for name, value in prior_measures.items()
            ),
        )
    )
    return expected.withColumn("month_index", month_index).join(
        monthly_totals, [*series_keys, "month_index"], "left"
    )


def _anomaly_status(is_anomaly: Column) -> Column:
    return first_matching_label(
        {FAIL: isnull("row_count"), WARN: is_anomaly}, otherwise=PASS
    ).alias("status")
