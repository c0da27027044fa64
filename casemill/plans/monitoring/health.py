"""The checks recorded for every agency: seven data quality checks and six operational checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    format_number,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from casemill.functions.logic import first_matching_label, unpivot_columns, verdict
from casemill.operators.combine import union_all
from casemill.plans.gold.county_edits import find_orphaned_facts
from casemill.plans.gold.star import Sources
from casemill.plans.monitoring import anomalies, operations
from casemill.plans.monitoring.arrival import (
    check_freshness,
    filter_to_months,
    is_regional,
)
from casemill.vocabulary import APPLICATIONS, PROCESSING_ROWS_PER_MONTH


def run_health_checks(
    sources: Sources, county_changes: DataFrame, month: str
) -> DataFrame:
    """Run a month's data quality checks, returning one finding per agency and check with its `observed` value."""
    regional_pairs = col("regional_pairs")
    orphan_rows = col("orphan_rows")
    checks = {
        "ELIGIBILITY_MONTH_ARRIVAL": _freshness_finding(
            "SILVER.ELIGIBILITY", col("eligibility_rows"), month
        ),
        "TIMELINESS_MONTH_ARRIVAL": _freshness_finding(
            "SILVER.TIMELINESS", col("timeliness_rows"), month
        ),
        "ELIGIBILITY_COUNTY_COMPLETENESS": _build_finding(
            "VOLUME_POPULATION",
            "SILVER.ELIGIBILITY",
            "County names reported, against those on the county list.",
            expected=col("listed_names"),
            observed=col("reported_names"),
            status=verdict(col("reported_names") != col("listed_names")),
        ),
        "TIMELINESS_REGION_TYPE_COMPLETENESS": _build_finding(
            "VOLUME_POPULATION",
            "SILVER.TIMELINESS",
            "Pairs of region and processing type, each of which must have one row.",
            expected=lit(PROCESSING_ROWS_PER_MONTH),
            observed=regional_pairs,
            status=verdict(
                (regional_pairs != PROCESSING_ROWS_PER_MONTH)
                | (col("regional_rows") != regional_pairs)
            ),
        ),
        "CASELOAD_VOLUME_ANOMALY": _build_finding(
            "VOLUME",
            "SILVER.ELIGIBILITY",
            "Total cases, against the mean of the months before.",
            expected=lit(f"under {anomalies.VOLUME_THRESHOLD_PERCENT}%"),
            observed=col("volume.change"),
            status=col("volume.status"),
            shown=_format_percent(col("volume.change"), "%"),
        ),
        "CASELOAD_COUNTY_FK_INTEGRITY": _build_finding(
            "MODEL",
            "GOLD.FACT_CASELOAD",
            "Caseload facts whose county has left the dimension.",
            expected=lit(0),
            observed=orphan_rows,
            status=verdict(orphan_rows > 0),
        ),
        "APPLICATION_TIMELINESS_ANOMALY": _build_finding(
            "METRIC",
            "SILVER.TIMELINESS",
            "Timeliness of applications, against the pooled rate of the months before.",
            expected=lit(f"under {anomalies.RATE_THRESHOLD_POINTS} pp"),
            observed=col("rate.change"),
            status=col("rate.status"),
            shown=_format_percent(col("rate.change"), " pp"),
        ),
    }
    return _collect_health_metrics(sources, county_changes, month).select(
        "agency_id", unpivot_columns("check_name", checks)
    )


def run_operational_checks(
    sources: Sources,
    runs: DataFrame,
    evidence: DataFrame,
    catalog: DataFrame,
    month: str,
    check_date: str,
) -> DataFrame:
    """Check a month's freshness SLAs, each monthly job's cadence and the latest monitoring run's completeness."""

    def select_finding(
        results: DataFrame, check_name: str, finding: dict[str, Column]
    ) -> DataFrame:
        return results.select(
            "agency_id", unpivot_columns("check_name", {check_name: finding})
        )

    checks = []
    for dataset, staged in sources.reports().items():
        freshness_finding = _build_finding(
            "FRESHNESS",
            f"SILVER.{dataset.upper()}",
            "Days by which the report is past its due date.",
            expected=col("due_date"),
            observed=col("days_late"),
            status=col("status"),
        )
        freshness_results = check_freshness(
            staged, sources.counties, [month], check_date
        )
        checks.append(
            select_finding(
                freshness_results, f"{dataset.upper()}_FRESHNESS_SLA", freshness_finding
            )
        )

    cadence_results = operations.check_job_cadence(runs, sources.counties, check_date)
    for job in operations.MONTHLY_JOBS:
        cadence_finding = _build_finding(
            "OPERATIONAL",
            f"JOB.{job.upper()}",
            "Days since the job last succeeded. Its latest run must have succeeded too.",
            expected=lit(f"at most {operations.CADENCE_DAYS}"),
            observed=col("days_since_success"),
            status=col("status"),
        )
        checks.append(
            select_finding(
                cadence_results.filter(col("job_name") == job),
                f"{job.upper()}_JOB_CADENCE",
                cadence_finding,
            )
        )

    skipped_counts = (
        operations.find_missing_checks(runs, evidence, catalog)
        .groupBy("agency_id", col("run_id").alias("last_run_id"))
        .agg(count("*").alias("skipped"))
    )
    monitoring_runs = cadence_results.filter(
        col("job_name") == operations.MONITORING_JOB
    )
    completeness_finding = _build_finding(
        "OPERATIONAL",
        "JOB.MONITORING",
        "Checks of the catalog that the latest monitoring run did not record.",
        expected=lit(0),
        observed=when(isnotnull("last_run_id"), zeroifnull("skipped")),
        status=verdict(isnull("last_run_id") | isnotnull("skipped")),
    )
    latest_runs = monitoring_runs.join(
        skipped_counts, ["agency_id", "last_run_id"], "left"
    )
    return union_all(
        *checks,
        select_finding(latest_runs, "MONITORING_COMPLETENESS", completeness_finding),
    )


def _collect_health_metrics(
    sources: Sources, county_changes: DataFrame, month: str
) -> DataFrame:
    """Return the metrics used by the health checks, one row per agency in the county reference table."""
    eligibility, timeliness, counties = sources
    regional_code = when(is_regional(), col("region_code"))
    caseload_counts = (
        filter_to_months(eligibility, [month])
        .groupBy("agency_id")
        .agg(
            count("*").alias("eligibility_rows"),
            count_distinct("county_name").alias("reported_names"),
        )
    )
    processing_counts = (
        filter_to_months(timeliness, [month])
        .groupBy("agency_id")
        .agg(
            count("*").alias("timeliness_rows"),
            count(regional_code).alias("regional_rows"),
            count_distinct(regional_code, "processing_type").alias("regional_pairs"),
        )
    )
    orphan_counts = (
        find_orphaned_facts(eligibility, counties, county_changes)
        .groupBy("agency_id")
        .agg(F.sum("orphan_rows").alias("orphan_rows"))
    )
    volume_results = anomalies.detect_volume_anomalies(
        eligibility, counties, [month]
    ).select(
        "agency_id", struct(col("deviation").alias("change"), "status").alias("volume")
    )
    rate_results = anomalies.detect_rate_anomalies(
        timeliness, counties, [month], [APPLICATIONS]
    ).select(
        "agency_id",
        struct(
            (col("current_rate") - col("baseline_rate")).alias("change"), "status"
        ).alias("rate"),
    )
    agency_metrics = counties.groupBy("agency_id").agg(
        count_distinct("county_name").alias("listed_names")
    )
    for metrics_df in (
        caseload_counts,
        processing_counts,
        orphan_counts,
        volume_results,
        rate_results,
    ):
        agency_metrics = agency_metrics.join(metrics_df, "agency_id", "left")
    return agency_metrics.fillna(0)


def _freshness_finding(
    object_name: str, row_count: Column, month: str
) -> dict[str, Column]:
    return _build_finding(
        "FRESHNESS",
        object_name,
        "Whether any row of the month has been loaded.",
        expected=lit(month),
        observed=row_count,
        status=verdict(row_count == 0),
        shown=first_matching_label({"ARRIVED": row_count > 0}, otherwise="NOT ARRIVED"),
    )


def _build_finding(
    domain: str,
    object_name: str,
    message: str,
    *,
    expected: Column,
    observed: Column,
    status: Column,
    shown: Column | None = None,
) -> dict[str, Column]:
    return {
        "health_domain": lit(domain),
        "object_name": lit(object_name),
        "expected_value": expected.cast("string"),
        "actual_value": observed.cast("string") if shown is None else shown,
        "observed": observed.cast("double"),
        "status": status,
        "message": lit(message),
    }


def _format_percent(ratio: Column, unit: str) -> Column:
    return concat(format_number(ratio * 100, 2), lit(unit))
