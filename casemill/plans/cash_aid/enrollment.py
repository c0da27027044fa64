"""Cash-aid enrollment reports: county summary, monthly trend and comparison with food benefits."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, when

from casemill.functions.logic import first_matching_label, is_true
from casemill.functions.ratios import money_total, safe_divide
from casemill.functions.text import label_key
from casemill.operators.combine import max_row_per_key
from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.plans.counties import COUNTY, with_county_match
from casemill.plans.silver.history import COUNTY_MONTH, has_county_month
from casemill.session import run_concurrently
from casemill.sources.store import new_release, write_parquet

MEASURES = ("case_count", "recipient_count", "payments")


class CashAidTables(NamedTuple):
    """The published cash-aid tables."""

    current: DataFrame
    county_summary: DataFrame
    monthly_trend: DataFrame


def publish_cash_aid(
    enrollment: DataFrame, counties: DataFrame, path: str
) -> CashAidTables:
    """Publish enrollment, deduplicated by county, month and sub-program, and both reports in one release.

    Deduplication keeps the last row of the file with the highest `file_id`.
    """
    spark = enrollment.sparkSession
    latest = max_row_per_key(
        enrollment, [*COUNTY_MONTH, "sub_program"], ["file_id", "row_idx", *MEASURES]
    )
    with new_release(spark, path) as release_dir:
        current = write_parquet(latest, f"{release_dir}/current")
        reports = run_concurrently(
            spark,
            lambda: write_parquet(
                county_summary(current, counties), f"{release_dir}/county_summary"
            ),
            lambda: write_parquet(
                monthly_trend(current), f"{release_dir}/monthly_trend"
            ),
        )
    return CashAidTables(current, *reports)


def county_summary(current: DataFrame, counties: DataFrame) -> DataFrame:
    """Return monthly averages, total payments and coverage status per reference county, combining both sub-programs."""
    summary = (
        current.groupBy(*COUNTY_MONTH)
        .agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
        .groupBy(*COUNTY)
        .agg(
            count("*").alias("month_count"),
            avg("case_count").alias("average_cases"),
            avg("recipient_count").alias("average_recipients"),
            money_total("payments").alias("total_payments"),
        )
    )
    coverage_conditions = {
        "NO_DATA": isnull("average_cases"),
        "SERVED": col("average_cases") > 0,
    }
    return (
        _distinct_reference_counties(counties)
        .join(summary, list(COUNTY), "left")
        .fillna(0, "month_count")
        .withColumn(
            "coverage", first_matching_label(coverage_conditions, otherwise="NO_CASES")
        )
    )


def monthly_trend(current: DataFrame) -> DataFrame:
    """Return the number of reporting counties and their totals per agency, month and sub-program."""
    return current.groupBy("agency_id", "report_month", "sub_program").agg(
        count("*").alias("county_count"),
        F.sum("case_count").alias("total_cases"),
        F.sum("recipient_count").alias("total_recipients"),
        money_total("payments").alias("total_payments"),
        safe_divide(F.sum("payments"), F.sum("case_count")).alias(
            "avg_payment_per_case"
        ),
    )


def compare_with_food_benefits(
    enrollment: DataFrame, eligibility: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compare both programs' case counts per reference county, for each month in which its agency has cash-aid data.

    Food cases come from the latest load for the county and month. A missing report is treated as unknown, not zero.
    """
    agency_months = materialize_if_large(
        enrollment.select("agency_id", "report_month").distinct()
    )
    expected_county_months = spread_join(
        materialize_if_large(_distinct_reference_counties(counties)),
        agency_months,
        ["agency_id"],
    )
    cash_cases = enrollment.groupBy(*COUNTY_MONTH).agg(
        F.sum("case_count").alias("cash_cases")
    )
    food_loads = with_county_match(
        eligibility.filter(has_county_month())
    ).withColumnRenamed("case_count", "food_cases")
    food_cases = max_row_per_key(
        food_loads, COUNTY_MONTH, ["loaded_at", "food_cases"]
    ).drop("loaded_at")

    cash_count = col("cash_cases")
    food_count = col("food_cases")
    coverage_conditions = {
        "UNKNOWN": ~is_true((cash_count >= 0) & (food_count >= 0)),
        "NEITHER": (cash_count == 0) & (food_count == 0),
        "FOOD_ONLY": cash_count == 0,
        "CASH_ONLY": food_count == 0,
    }
    return (
        expected_county_months.join(cash_cases, list(COUNTY_MONTH), "left")
        .join(food_cases, list(COUNTY_MONTH), "left")
        .withColumn(
            "cash_per_1000_food",
            when(
                (cash_count >= 0) & (food_count > 0), 1000.0 * cash_count / food_count
            ),
        )
        .withColumn(
            "coverage", first_matching_label(coverage_conditions, otherwise="BOTH")
        )
    )


def _distinct_reference_counties(counties: DataFrame) -> DataFrame:
    normalized_names = counties.select(
        "agency_id", label_key("county_name").alias("county_match")
    )
    return normalized_names.filter(col("county_match") != "").distinct()
