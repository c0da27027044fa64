"""Report jobs. They read trusted Gold when `gold_dir` is set, and all staged Silver data otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.functions.months import months_of_year
from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.plans.counties import has_county_region
from casemill.plans.gold.facts import build_caseload_facts
from casemill.plans.reports import caseload, deliveries, processing
from casemill.plans.semantic import serving
from casemill.plans.semantic.views import publish_views
from casemill.plans.silver.validation import build_validation
from casemill.session import resolve_output_dir
from casemill.sources.store import write_report
from casemill.sources.tables import read_table, read_tables
from casemill.vocabulary import PASS

REPORT_YEAR = 2024


def applications_annual_kpi(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Return annual application totals, the timeliness percentage and its gap to the benchmark."""
    return processing.compute_annual_kpis(serving.processing(spark, data_dir, gold_dir))


def region_timeliness_ranking(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rank regions per year by application timeliness and by number of late cases."""
    return processing.rank_regions(serving.processing(spark, data_dir, gold_dir))


def monthly_timeliness_trend(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Return monthly timeliness, flagging months where applications are below the benchmark."""
    return processing.monthly_trend(serving.processing(spark, data_dir, gold_dir))


def region_month_heatmap(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Pivot application timeliness with regions as rows and calendar months as columns."""
    return processing.build_heatmap(serving.processing(spark, data_dir, gold_dir))


def monthly_caseload_totals(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Sum cases, individuals and payments by agency and month."""
    return caseload.compute_monthly_totals(serving.caseload(spark, data_dir, gold_dir))


def county_caseload_trend(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    county: str = "Velmora",
) -> DataFrame:
    """Sum one county's cases, individuals and payments by month."""
    return caseload.compute_monthly_totals(
        serving.caseload(spark, data_dir, gold_dir, county)
    ).drop("avg_payment_per_case")


def top_counties_by_cases(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None, count: int = 15
) -> DataFrame:
    """Return the top `count` counties by caseload for each agency and month."""
    return caseload.get_top_counties(serving.caseload(spark, data_dir, gold_dir), count)


def age_group_distribution(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Break down monthly enrollment by age group."""
    return caseload.compute_age_distribution(
        serving.caseload(spark, data_dir, gold_dir)
    )


def county_growth_ranking(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None, months: int = 6
) -> DataFrame:
    """Rank counties by recent caseload growth."""
    return caseload.rank_counties_by_growth(
        serving.caseload(spark, data_dir, gold_dir), months
    )


def zero_coverage_counties(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find counties with zero cases, distinguishing them from counties with missing reports."""
    return caseload.find_coverage_gaps(
        *read_tables(spark, data_dir, "eligibility_staged", "county_reference"), year
    )


def payment_per_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payment-per-case quantiles as a baseline for checking suspect reports."""
    return caseload.compute_payment_quantiles(
        read_table(spark, data_dir, "eligibility_staged")
    )


def dashboard_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gold_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Refresh the dashboard extracts from the metric views and return their control totals."""
    views = publish_views(serving.star(spark, data_dir, gold_dir))
    extracts = deliveries.refresh_extracts(
        views, year, f"{resolve_output_dir(spark, out_dir)}/extracts"
    )
    return deliveries.compute_control_totals(extracts)


def research_dataset_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export a year of county caseload as CSV for the agencies that pass validation, and read it back."""
    path = f"{resolve_output_dir(spark, out_dir)}/export"
    eligibility, counties = read_tables(
        spark, data_dir, "eligibility_staged", "county_reference"
    )
    validation_report = write_report(
        build_validation(eligibility, counties).summary(), f"{path}_validation"
    )
    approved_agencies = validation_report.filter(col("status") == PASS)
    export_counties = materialize_if_large(
        spread_join(
            counties.filter(has_county_region()),
            approved_agencies,
            ["agency_id"],
            "left_semi",
        )
    )
    year_eligibility = eligibility.filter(
        col("report_month").isin(months_of_year(year))
    )
    deliveries.write_export(
        build_caseload_facts(year_eligibility, export_counties), path
    )
    return deliveries.read_export(spark, path)
