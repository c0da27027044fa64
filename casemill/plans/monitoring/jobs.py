"""Monitoring jobs. Jobs over a month range expect every month from every agency in the county reference table."""

from pyspark.sql import DataFrame, SparkSession

from casemill.functions.months import month_range
from casemill.operators.combine import union_with_label
from casemill.plans.gold.star import Sources
from casemill.plans.monitoring import anomalies, arrival, evidence, operations
from casemill.plans.monitoring.health import run_health_checks, run_operational_checks
from casemill.session import resolve_output_dir
from casemill.sources.store import materialize
from casemill.sources.tables import read_table, read_tables

# Default month range to monitor, and the default as-of date for the checks.
FIRST_MONTH = "2023-01"
LAST_MONTH = "2024-12"
CHECK_DATE = "2025-01-20"

_RESULT_COLUMNS = ("agency_id", "check_name", "observed", "status")


def monitoring_health_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = LAST_MONTH,
    run_id: int | None = None,
) -> DataFrame:
    """Run a month's seven health checks for every agency and append the results to the evidence log."""
    county_changes = read_table(spark, data_dir, "county_changes")
    findings = materialize(
        run_health_checks(Sources.staged(spark, data_dir), county_changes, month)
    )
    evidence.EvidenceLog(spark, resolve_output_dir(spark, out_dir)).record(
        findings, "health", run_id, month
    )
    return evidence.with_severity(findings.select(*_RESULT_COLUMNS))


def operational_health_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = LAST_MONTH,
    check_date: str = CHECK_DATE,
    run_id: int | None = None,
) -> DataFrame:
    """Record late reports, failed or overdue jobs and skipped checks in the evidence log so they also trigger alerts."""
    monitoring_tables = read_tables(
        spark, data_dir, "job_runs", "monitoring_results", "check_catalog"
    )
    findings = materialize(
        run_operational_checks(
            Sources.staged(spark, data_dir), *monitoring_tables, month, check_date
        )
    )
    evidence.EvidenceLog(spark, resolve_output_dir(spark, out_dir)).record(
        findings, "operations", run_id, month
    )
    return evidence.with_severity(findings.select(*_RESULT_COLUMNS))


def freshness_sla(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_MONTH,
    last: str = LAST_MONTH,
    check_date: str = CHECK_DATE,
) -> DataFrame:
    """Classify each expected report as on time, within the grace period or overdue."""
    sources = Sources.staged(spark, data_dir)
    months = month_range(first, last)
    results_by_dataset = {
        dataset: arrival.check_freshness(staged, sources.counties, months, check_date)
        for dataset, staged in sources.reports().items()
    }
    return union_with_label("dataset", results_by_dataset)


def county_month_completeness(
    spark: SparkSession, data_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Check each month for every reference county, distinguishing missing rows, nulls and zeros."""
    tables = read_tables(spark, data_dir, "eligibility_staged", "county_reference")
    return arrival.check_county_completeness(*tables, month_range(first, last))


def region_type_completeness(
    spark: SparkSession, data_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Check each month for exactly one row per governed region and processing type."""
    tables = read_tables(spark, data_dir, "timeliness_staged", "county_reference")
    return arrival.check_region_type_completeness(*tables, month_range(first, last))


def caseload_volume_anomaly(
    spark: SparkSession, data_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Flag months whose caseload deviates from the trailing average by 25% or more."""
    tables = read_tables(spark, data_dir, "eligibility_staged", "county_reference")
    return anomalies.detect_volume_anomalies(*tables, month_range(first, last))


def timeliness_rate_anomaly(
    spark: SparkSession, data_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Flag months whose timeliness rate deviates from the baseline by 10 percentage points or more."""
    tables = read_tables(spark, data_dir, "timeliness_staged", "county_reference")
    return anomalies.detect_rate_anomalies(*tables, month_range(first, last))


def monitoring_evidence_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that check results have no null required columns and use only allowed statuses and severities."""
    return evidence.audit_evidence(read_table(spark, data_dir, "monitoring_results"))


def monitoring_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's check results by health domain and status."""
    return evidence.summarize_evidence(
        read_table(spark, data_dir, "monitoring_results")
    )


def monitoring_actionable_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warnings and failures to investigate, ranked by recency."""
    return evidence.get_actionable_results(
        read_table(spark, data_dir, "monitoring_results")
    )


def monitoring_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group check results into incidents, each with a start time, resolution time and per-check sequence number."""
    return evidence.group_incidents(read_table(spark, data_dir, "monitoring_results"))


def monitoring_missing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected checks that each monitoring run did not record."""
    return operations.find_missing_checks(
        *read_tables(spark, data_dir, "job_runs", "monitoring_results", "check_catalog")
    )


def job_cadence_health(
    spark: SparkSession, data_dir: str, check_time: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Flag monthly jobs that failed their latest run, are overdue or have never run."""
    return operations.check_job_cadence(
        *read_tables(spark, data_dir, "job_runs", "county_reference"), check_time
    )


def job_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attempt count and recovery time of each retried job run."""
    return operations.summarize_retry_chains(read_table(spark, data_dir, "job_runs"))
