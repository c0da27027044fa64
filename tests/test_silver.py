"""Tests for quality-gated silver publishing and for history tables under duplicate loads and interrupted runs."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from casemill import schemas
from casemill.plans.gate import GateError
from casemill.plans.silver import warehouse
from casemill.plans.silver.history import CaseloadHistory, ProcessingHistory
from casemill.plans.silver.publish import (
    RULE_MESSAGES,
    publish_caseload,
    publish_processing,
    publish_silver,
)
from casemill.plans.silver.sections import TEXT_COLUMNS
from casemill.plans.silver.validation import caseload_rules
from casemill.sources.store import get_current_release_path
from tests.sample_reports import APPLICATIONS, REDETERMINATIONS, make_report_rows
from tests.support import (
    make_caseload_row,
    county_list,
    make_df,
    make_processing_row,
    collect_rows,
    stopped_before_commit,
    collect_values,
)


def make_sheet_row(agency_id, row_idx, county_name, case_count="10"):
    lineage = {
        "agency_id": agency_id,
        "source_file": "a",
        "row_idx": row_idx,
        "report_month": "2024-01 ",
    }
    measures = {
        "case_count": case_count,
        "eligible_individual_count": "1,000",
        "total_payments": "$0.125",
    }
    return lineage | ({"county_name": county_name, **measures} if county_name else {})


def read_report_by_agency(spark, path):
    files = Path(get_current_release_path(spark, path), "agencies").glob("*.json")
    entries = (
        json.loads(line) for file in files for line in file.read_text().splitlines()
    )
    return {entry["agency_id"]: entry for entry in entries}


def get_failed_rule_statuses(entry):
    return {
        rule["rule"]: rule["status"] for rule in entry["rules"] if rule["failed_rows"]
    }


def test_blocked_agency_is_reported_and_retains_previous_silver_rows(spark, out):
    counties_df = county_list(spark, *((agency, "McVel") for agency in (1, 2, 3, 4)))
    correction_rows = [
        (1, "case", "Mcvel1", "McVel1"),
        (1, "defect", "McVel1", "McVel"),
    ]
    corrections_df = make_df(spark, schemas.NAME_CORRECTIONS, correction_rows)

    def publish(*rows):
        bronze_df = make_df(spark, schemas.ELIGIBILITY_BRONZE, rows)
        return publish_caseload(
            bronze_df, corrections_df, counties_df, f"{out}/silver", f"{out}/report"
        )

    publish(
        *(make_sheet_row(agency, 2, "MCVEL") for agency in (1, 2, 3, 4))
    ).gate.raise_if_blocked()
    published = publish(
        make_sheet_row(1, 2, " MCVEL1\t", "20"),
        make_sheet_row(1, 3, None),
        make_sheet_row(1, 4, "State Total¹", "0.5"),
        make_sheet_row(2, 2, "MCVEL", "20.5"),
        make_sheet_row(3, 2, "State Total"),
    )
    assert collect_rows(
        published.rows, "agency_id", "county_name", "case_count", "total_payments"
    ) == [
        (1, "McVel", 20, Decimal("0.12")),
        *((agency, "Mcvel", 10, Decimal("0.12")) for agency in (2, 3, 4)),
    ]
    report = read_report_by_agency(spark, f"{out}/report")
    assert (
        report[1]["structure"].items()
        >= {"input_rows": 3, "empty_rows": 1, "non_geographic_rows": 1}.items()
    )
    assert get_failed_rule_statuses(report[2]) == {
        "TYPE_CONVERSION": "FAIL",
        "REQUIRED_NUMERIC_FIELDS": "FAIL",
    }
    assert get_failed_rule_statuses(report[3]) == {"NOT_EMPTY": "FAIL"}
    assert collect_values(published.gate.blocked, "agency_id") == [2, 3]
    with pytest.raises(GateError, match="2 agencies"):
        published.gate.raise_if_blocked()


def test_publish_processing_blocks_on_failures_but_not_warnings_or_mismatched_totals(
    spark, out
):
    rows = make_report_rows([*APPLICATIONS[:3], "MEPD", *REDETERMINATIONS], agency=1)
    rows += make_report_rows(
        [*APPLICATIONS[:2], "01|50|60|120.0%", *REDETERMINATIONS[:3]], agency=2
    )
    rows += make_report_rows(APPLICATIONS, agency=3)
    published = publish_processing(
        make_df(spark, schemas.TIMELINESS_BRONZE, rows),
        f"{out}/silver",
        f"{out}/report",
    )
    assert collect_rows(published.rows, "agency_id", "region_code") == [
        (1, "01"),
        (1, "02/09"),
        (1, "MEPD"),
    ]
    assert {
        agency: get_failed_rule_statuses(entry)
        for agency, entry in read_report_by_agency(spark, f"{out}/report").items()
    } == {
        1: {
            "SOURCE_PERCENT_WARNING": "WARNING",
            "REGION_WARNING": "WARNING",
            "TOTAL_RECONCILIATION": "PROFILE",
        },
        2: {"COUNT_RELATIONSHIP": "FAIL"},
        3: {"WORKBOOK_LAYOUT": "FAIL"},
    }
    totals_df = spark.read.json(
        f"{get_current_release_path(spark, f'{out}/report')}/totals"
    ).filter("agency_id = 1")
    assert collect_rows(totals_df, "processing_type", "total_disposed") == [
        ("Applications", None),
        ("Redeterminations", 81),
    ]


def test_report_includes_paths_rule_messages_and_source_totals(spark, out):
    rows = make_report_rows(
        [*APPLICATIONS[:2], "TOTAL|1,0x|38|38.00%", *REDETERMINATIONS[:2]]
    )
    make_df(spark, schemas.TIMELINESS_BRONZE, rows).write.parquet(f"{out}/bronze")
    publish_silver(
        spark, "timeliness", f"{out}/bronze", f"{out}/silver", f"{out}/report"
    )
    entry = read_report_by_agency(spark, f"{out}/report")[1]
    release_path = get_current_release_path(spark, f"{out}/report")
    assert [entry[f"{name}_path"] for name in ("bronze", "silver", "report")] == [
        f"{out}/bronze",
        f"{out}/silver",
        release_path,
    ]
    assert [rule["rule"] for rule in entry["rules"] if rule["message"]] == [
        "WORKBOOK_LAYOUT"
    ]
    assert {rule["rule"] for rule in entry["rules"]} | {
        rule.name for rule in caseload_rules([])
    } < RULE_MESSAGES.keys()
    assert collect_rows(
        spark.read.json(f"{release_path}/printed_totals"), *TEXT_COLUMNS
    ) == [("TOTAL", "1,0x", "38", "38.00%")]


def test_restores_missing_months_from_file_names(spark, out):
    rows = make_report_rows(
        APPLICATIONS + REDETERMINATIONS, name="times_2024_03.xlsx", month=None
    )
    make_df(spark, schemas.TIMELINESS_BRONZE, rows).drop("report_month").write.parquet(
        f"{out}/bronze"
    )
    paths = (f"{out}/{name}" for name in ("bronze", "silver", "report"))
    published = publish_silver(spark, "timeliness", *paths, restore_months=True)
    assert collect_values(published.rows, "reporting_month") == ["2024-03"] * 2


def test_upsert_is_atomic_and_idempotent(spark, out):
    staged_rows = [
        make_caseload_row(),
        make_caseload_row(county_name="Oak"),
        make_caseload_row(report_month="2023-12"),
    ]
    batch = [
        make_caseload_row(county_name="ASH", row_idx=idx, case_count=cases)
        for idx, cases in [(2, 9), (3, None)]
    ]
    batch = make_df(
        spark,
        schemas.ELIGIBILITY_SILVER,
        [*batch, make_caseload_row(county_name="Elm", row_idx=4)],
    )
    history = CaseloadHistory(spark, out)
    history.start_from(make_df(spark, schemas.ELIGIBILITY_STAGED, staged_rows))
    with stopped_before_commit(out):
        history.upsert(batch)
    assert (
        collect_rows(history.read(), "case_count", "merge_action") == [(4, "KEPT")] * 3
    )

    history.upsert(batch)
    merged_rows = collect_rows(
        history.read(), "report_month", "county_match", "case_count", "merge_action"
    )
    assert merged_rows == [
        ("2023-12", "ASH", 4, "KEPT"),
        ("2024-01", "ASH", None, "UPDATED"),
        ("2024-01", "ELM", 4, "INSERTED"),
        ("2024-01", "OAK", 4, "KEPT"),
    ]
    history.upsert(batch)
    assert collect_rows(
        history.read(), "report_month", "county_match", "case_count"
    ) == [row[:3] for row in merged_rows]


def test_history_keeps_latest_load_after_interrupted_retried_and_out_of_order_loads(
    spark, out
):
    old_load = [make_processing_row(region_code=region) for region in ("01", "03")] + [
        make_processing_row(agency_id=2)
    ]
    new_load = [
        make_processing_row(timely_count=95, loaded_at=datetime(2024, 3, 1))
    ] * 2
    old_load = make_df(spark, schemas.TIMELINESS_STAGED, old_load)
    new_load = make_df(spark, schemas.TIMELINESS_STAGED, new_load)
    history = ProcessingHistory(spark, out)
    with stopped_before_commit("loads"):
        history.apply(new_load)
    history.apply(new_load)
    history.apply(old_load)
    assert collect_rows(
        history.read(), "agency_id", "region_code", "timely_count", "replaced_loads"
    ) == [
        (1, "01", 95, 1),
        (1, "01", 95, 1),
        (2, "01", 90, 0),
    ]


def test_workbooks_are_staged_and_loaded_exactly_once_despite_interruption(spark, out):
    def stage(*averages):
        rows = [
            make_caseload_row(source_file=str(average), avg_payment_per_case=average)
            for average in averages
        ]
        warehouse.stage(
            make_df(spark, schemas.ELIGIBILITY_SILVER, rows),
            "eligibility",
            f"{out}/staged",
        )

    def load():
        loaded_df = warehouse.load_staged_files(
            spark, "eligibility", f"{out}/staged", out
        )
        return collect_values(loaded_df, "avg_payment_per_case")

    stage(1.005)
    with stopped_before_commit("eligibility_loaded"):
        load()
    assert load() == load() == [Decimal("1.01")]
    stage(1.005, float("inf"))
    assert load() == [Decimal("1.01"), None]


def test_correction_with_same_file_name_is_staged_even_when_reverted(spark, out):
    for cases in (1, 2, 2, 1):
        warehouse.stage(
            make_df(
                spark, schemas.ELIGIBILITY_SILVER, [make_caseload_row(case_count=cases)]
            ),
            "eligibility",
            out,
        )
    assert [
        cases
        for _, cases in collect_rows(spark.read.parquet(out), "loaded_at", "case_count")
    ] == [1, 2, 1]
