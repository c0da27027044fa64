"""Tests for health check boundary conditions and the evidence log."""

from datetime import datetime

from casemill import schemas
from casemill.plans.monitoring import anomalies, arrival, evidence, jobs, operations
from casemill.session import configured
from casemill.sources.tables import read_table
from tests.support import (
    LARGE_DATA_CONF,
    make_caseload_row,
    county_list,
    make_df,
    make_processing_month,
    make_processing_row,
    collect_rows,
    stopped_before_commit,
    collect_values,
)


def agencies(spark, count):
    return county_list(spark, *((agency, "Ash") for agency in range(count)))


def test_freshness_status_changes_after_due_date_and_leap_year_month_end(spark):
    load_times = [
        datetime(2024, 2, 15, 23, 59),
        datetime(2024, 2, 16),
        datetime(2024, 2, 29, 23),
        datetime(2024, 3, 1),
    ]
    rows = [
        make_caseload_row(agency_id=agency, loaded_at=loaded_at)
        for agency, loaded_at in enumerate([*load_times, datetime(2024, 3, 6)])
    ]
    staged_df = make_df(spark, schemas.ELIGIBILITY_STAGED, rows)
    results_df = arrival.check_freshness(
        staged_df, agencies(spark, 5), ["2024-01"], "2024-03-05"
    )
    assert collect_rows(results_df, "days_late", "status", "severity") == [
        (0, "PASS", "INFO"),
        (1, "WARN", "MEDIUM"),
        (14, "WARN", "MEDIUM"),
        (15, "FAIL", "HIGH"),
        (19, "FAIL", "HIGH"),
    ]


def test_missing_and_duplicate_region_type_pairs_do_not_cancel_out(spark):
    rows = make_processing_month(agency_id=0)
    staged_df = make_df(
        spark,
        schemas.TIMELINESS_STAGED,
        [*rows[1:], rows[1], rows[0] | {"region_code": "CCC"}],
    )
    results_df = arrival.check_region_type_completeness(
        staged_df, agencies(spark, 1), ["2024-01"]
    )
    assert collect_rows(results_df) == [(0, "2024-01", 20, 1, 1, 0, "FAIL")]


def test_volume_check_warns_at_25_percent_skips_gaps_and_fails_on_missing_data(spark):
    histories = [
        {"2023-10": 1, "2023-11": 1, "2023-12": 2, "2024-01": 1},
        {"2023-09": 1, "2023-12": 1000, "2024-01": 1249},
        {"2023-12": 0, "2024-01": 5},
        {"2023-12": 5},
    ]
    rows = [
        make_caseload_row(agency_id=agency, report_month=month, case_count=cases)
        for agency, history in enumerate(histories)
        for month, cases in history.items()
    ]
    results_df = anomalies.detect_volume_anomalies(
        make_df(spark, schemas.ELIGIBILITY_STAGED, rows),
        agencies(spark, 4),
        ["2024-01"],
    )
    assert collect_rows(results_df, "agency_id", "status") == list(
        enumerate(["WARN", "PASS", "PASS", "FAIL"])
    )


def test_rate_check_uses_pooled_baseline_and_warns_at_exactly_ten_points(spark):
    counts_by_month = {"2023-11": (10, 10), "2023-12": (90, 50), "2024-01": (10, 7)}
    rows = [
        make_processing_row(
            agency_id=0,
            reporting_month=month,
            disposed_count=disposed,
            timely_count=timely,
        )
        for month, (disposed, timely) in counts_by_month.items()
    ]
    results_df = anomalies.detect_rate_anomalies(
        make_df(spark, schemas.TIMELINESS_STAGED, rows), agencies(spark, 1), ["2024-01"]
    )
    assert 0.7 - 0.6 < 0.1
    assert collect_rows(results_df, "processing_type", "baseline_rate", "status") == [
        ("Applications", 0.6, "WARN"),
        ("Redeterminations", None, "FAIL"),
    ]


def test_incidents_span_slice_boundaries(spark):
    statuses = ["PASS", *["WARN"] * 12, "FAIL", "PASS", "PASS", "WARN", "PASS", "FAIL"]
    rows = [
        {
            "agency_id": 1,
            "check_name": "A",
            "run_timestamp": datetime(2024, 1, day),
            "status": status,
        }
        for day, status in [*enumerate(statuses, 1), (2, "PASS"), (15, "unknown")]
    ]
    with configured(spark, LARGE_DATA_CONF):
        incidents_df = evidence.group_incidents(
            make_df(spark, schemas.MONITORING_RESULTS, rows)
        )
    assert collect_rows(incidents_df.drop("agency_id", "check_name")) == [
        (
            1,
            datetime(2024, 1, 2),
            datetime(2024, 1, 14),
            13,
            "FAIL",
            datetime(2024, 1, 15),
        ),
        (
            2,
            datetime(2024, 1, 17),
            datetime(2024, 1, 17),
            1,
            "WARN",
            datetime(2024, 1, 18),
        ),
        (3, datetime(2024, 1, 19), datetime(2024, 1, 19), 1, "FAIL", None),
    ]


def test_health_run_records_catalog_checks_idempotently(spark, small_data, out):
    results_df = jobs.monitoring_health_run(spark, small_data, out, "2024-11", run_id=1)
    evidence_log = evidence.EvidenceLog(spark, out)
    first_run_df = evidence_log.history()
    catalog_df = read_table(spark, small_data, "check_catalog")
    assert first_run_df.columns == schemas.MONITORING_RESULTS.names
    assert collect_rows(
        first_run_df.select(*catalog_df.columns).distinct()
    ) == collect_rows(catalog_df)
    assert set(
        collect_values(evidence.audit_evidence(first_run_df), "gate_status")
    ) == {"PASS"}

    with stopped_before_commit("monitoring_results"):
        evidence_log.record(first_run_df, "health", 2, "2024-11")
    for run_id in (2, 2, 1):
        evidence_log.record(first_run_df, "health", run_id, "2024-11")
    assert [row.run_id for row in evidence_log.history().collect()] == [
        2
    ] * results_df.count() + [1] * results_df.count()
    assert collect_rows(evidence_log.history().filter("run_id = 1")) == collect_rows(
        first_run_df
    )


def test_finds_all_missing_checks_in_large_catalog(spark):
    catalog_df = spark.range(5000).selectExpr(
        "string(id) AS check_name", "'DOMAIN' AS health_domain"
    )
    runs_df = make_df(
        spark, schemas.JOB_RUNS, [(run_id, 1, "monitoring") for run_id in (1, 2, 3)]
    )
    evidence_df = spark.range(1, 10_000).selectExpr(
        "1L AS agency_id",
        "1 + id DIV 5000 AS run_id",
        "string(id % 5000) AS check_name",
    )
    missing_df = operations.find_missing_checks(runs_df, evidence_df, catalog_df)
    assert collect_rows(
        missing_df, "run_id", "check_name", "checks_recorded"
    ) == sorted([(1, "0", 4999), *((3, str(check), 0) for check in range(5000))])
