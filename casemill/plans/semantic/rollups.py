"""Rollups of the governed metrics to coarser grains, and comparisons across the two fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from casemill.functions.ratios import safe_divide
from casemill.operators.combine import union_all
from casemill.plans.semantic import metrics
from casemill.plans.semantic.metrics import (
    MONTH,
    expand_rollup_grains,
    evaluate_metrics,
)
from casemill.vocabulary import COMBINED_REGION, PROCESSING_TYPES, REQUIRED_MEASURES


def roll_up_timeliness(processing: DataFrame) -> DataFrame:
    """Roll up timeliness per processing type to region and agency level, by month, quarter and year."""
    return evaluate_metrics(
        expand_rollup_grains(processing, ["month", "quarter", "year"]),
        ["agency_id", "processing_type", "geography", "period"],
        fact_rows=metrics.fact_count(),
        total_disposed=metrics.total("disposed_count"),
        total_timely=metrics.total("timely_count"),
        timeliness_rate=metrics.ratio("timeliness_rate"),
    )


def roll_up_caseload(caseload: DataFrame) -> DataFrame:
    """Roll up enrollment and payments to region and agency level, by quarter and year."""
    sum_requests = {name: metrics.total(name) for name in REQUIRED_MEASURES}
    # An agency has at most eleven region rows per month, so partition by agency to avoid further shuffles.
    region_totals = evaluate_metrics(
        caseload, ["agency_id", "region_code", MONTH], **sum_requests
    ).repartition("agency_id")
    return evaluate_metrics(
        expand_rollup_grains(region_totals, ["quarter", "year"]),
        ["agency_id", "geography", "period"],
        month_count=metrics.month_count(),
        closing_cases=metrics.closing("case_count"),
        closing_individuals=metrics.closing("eligible_individual_count"),
        average_cases=metrics.monthly_average("case_count"),
        average_individuals=metrics.monthly_average("eligible_individual_count"),
        total_payments=metrics.total("total_payments"),
        avg_payment_per_case=metrics.ratio("avg_payment_per_case"),
    )


def compare_naive_and_weighted_ratios(facts: DataFrame, metric: str) -> DataFrame:
    """Return the unweighted mean of row-level ratios and the governed ratio of sums per agency and month."""
    return facts.groupBy("agency_id", MONTH).agg(
        avg(metrics.row_ratio(metric)).alias("naive_value"),
        metrics.ratio(metric).aggregate.alias("governed_value"),
    )


def compare_workload_with_caseload(
    processing: DataFrame, caseload: DataFrame
) -> DataFrame:
    """Compare disposed counts with case counts per reporting region and month.

    The fact tables have different grains, so a join would fan out. They are unioned and aggregated
    instead, with counties in the combined region's member regions mapped to the combined region.
    """
    region_code = col("region_code")
    reporting_region = when(
        region_code.isin(*COMBINED_REGION.split("/")), COMBINED_REGION
    ).otherwise(region_code)
    disposed_sums = (
        F.sum(
            when(col("processing_type") == processing_type, col("disposed_count"))
        ).alias(f"{processing_type.lower()}_disposed")
        for processing_type in PROCESSING_TYPES
    )
    applications_per_1000 = safe_divide(
        1000.0 * col("applications_disposed"), col("total_cases")
    )
    return (
        union_all(processing, caseload.withColumn("region_code", reporting_region))
        .groupBy("agency_id", "region_code", MONTH)
        .agg(F.sum("case_count").alias("total_cases"), *disposed_sums)
        .withColumn("applications_per_1000_cases", applications_per_1000)
    )
