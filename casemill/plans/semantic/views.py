"""Processing and caseload metric views: facts with dimension attributes and row-level metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, when

from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.plans.gold.dimensions import region_name
from casemill.plans.gold.star import Star
from casemill.plans.semantic.metrics import BELOW_BENCHMARK, MEETS_BENCHMARK, row_ratio
from casemill.vocabulary import (
    APPLICATIONS,
    BENCHMARK_RATE,
    CASELOAD_MEASURES,
    COMBINED_REGION,
    COMBINED_REGION_KEY,
    PROCESSING_MEASURES,
)

PROCESSING = "processing"
CASELOAD = "caseload"

_MONTH_ATTRIBUTES = ("reporting_month", "year", "quarter", "month_number", "month_name")


def processing_view(star: Star) -> DataFrame:
    """Return processing facts with their timeliness rate and, for applications, the benchmark columns.

    A null count cannot confirm that the benchmark was met, so the row is labeled as below it.
    """
    rate = row_ratio("timeliness_rate")
    disposed = col("disposed_count")
    is_application = col("processing_type") == APPLICATIONS
    status = (
        when(~is_application | (disposed == 0), None)
        .when(rate >= BENCHMARK_RATE, MEETS_BENCHMARK)
        .otherwise(BELOW_BENCHMARK)
    )
    # The combined region is the same for all agencies, including those with no county reference data yet.
    combined_region_code = when(
        col("region_key") == COMBINED_REGION_KEY, COMBINED_REGION
    )
    facts_with_region = spread_join(
        star["fact_processing"], star["dim_region"], ["agency_id", "region_key"], "left"
    )
    return (
        _join_dim_month(star, facts_with_region)
        .select(
            "agency_id",
            "region_key",
            "month_key",
            coalesce("region_code", combined_region_code).alias("region_code"),
            coalesce("region_name", region_name(combined_region_code)).alias(
                "region_name"
            ),
            *_MONTH_ATTRIBUTES,
            "processing_type",
            *PROCESSING_MEASURES,
            rate.alias("timeliness_rate"),
            when(is_application, BENCHMARK_RATE).alias("benchmark_rate"),
            when(is_application & (disposed > 0), rate - BENCHMARK_RATE).alias(
                "benchmark_gap"
            ),
            status.alias("benchmark_status"),
        )
        .filter(isnotnull("region_code"))
    )


def caseload_view(star: Star) -> DataFrame:
    """Return caseload facts with average payment per case, for counties that have a region."""
    counties_with_region = materialize_if_large(
        spread_join(star["dim_county"], star["dim_region"], ["agency_id", "region_key"])
    )
    return _join_dim_month(
        star,
        spread_join(
            star["fact_caseload"], counties_with_region, ["county_key", "agency_id"]
        ),
    ).select(
        "agency_id",
        "county_key",
        "month_key",
        "region_key",
        "county_fips",
        "county_name",
        "region_code",
        "region_name",
        *_MONTH_ATTRIBUTES,
        *CASELOAD_MEASURES,
        row_ratio("avg_payment_per_case").alias("avg_payment_per_case"),
    )


def publish_views(star: Star) -> dict[str, DataFrame]:
    """Register `processing_metrics` and `caseload_metrics` for SQL, as far as the star has their facts."""
    published = {}
    for name, build_view in {
        PROCESSING: processing_view,
        CASELOAD: caseload_view,
    }.items():
        if f"fact_{name}" in star:
            view = build_view(star)
            view.createOrReplaceTempView(f"{name}_metrics")
            published[name] = view.sparkSession.table(f"{name}_metrics")
    return published


def _join_dim_month(star: Star, facts: DataFrame) -> DataFrame:
    # Safe to broadcast: four-digit years limit the dimension to 120,000 rows.
    return facts.join(broadcast(star["dim_month"]), "month_key")
