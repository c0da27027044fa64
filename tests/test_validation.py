"""Test each data quality rule against rows that violate it. Each test case uses a separate agency ID."""

from decimal import Decimal

import pytest

from casemill.plans.silver.validation import (
    detect_dataset,
    quarantine,
    explode_rule_results,
    build_validation,
)
from casemill.schemas import ELIGIBILITY_STAGED, TIMELINESS_STAGED
from casemill.sources.store import get_current_release_path
from tests.support import (
    make_caseload_row,
    county_list,
    make_df,
    make_processing_row,
    collect_rows,
)

CASELOAD_CASES = [
    ({}, set()),
    (
        {"county_name": "\tASH\xa0", "case_count": 0, "eligible_under_5_count": -1},
        set(),
    ),
    ({"county_name": None}, {"COUNTY_NAME_REQUIRED", "VALID_REPORTING_ENTITY"}),
    ({"county_name": "State Total"}, {"VALID_REPORTING_ENTITY"}),
    ({"report_month": None}, {"REPORT_MONTH_REQUIRED"}),
    ({"report_month": "2024-13"}, {"REPORT_MONTH_REQUIRED"}),
    ({"case_count": None}, {"REQUIRED_NUMERIC_FIELDS"}),
    ({"total_payments": Decimal("-0.01")}, {"NON_NEGATIVE_VALUES"}),
]

NULL_FIGURES = {"disposed_count": None, "timely_count": None, "source_percent": None}
PROCESSING_CASES = [
    ([{}, {"region_code": "02/09"}, {"processing_type": " Redeterminations"}], {}),
    ([{"disposed_count": 0, "timely_count": 0}], {}),
    ([{"source_percent": 0.90004}], {}),
    (
        [{"region_code": "MEPD", **NULL_FIGURES}],
        {"REGION_WARNING": 1, "SOURCE_PERCENT_WARNING": 1},
    ),
    ([NULL_FIGURES], {"REQUIRED_FIELDS": 1, "SOURCE_PERCENT_WARNING": 1}),
    ([{"source_percent": float("nan")}], {"SOURCE_PERCENT_WARNING": 1}),
    ([{"timely_count": -90, "source_percent": -0.9}], {"NON_NEGATIVE_COUNTS": 1}),
    ([{"timely_count": 120, "source_percent": 1.2}], {"COUNT_RELATIONSHIP": 1}),
    ([{"disposed_count": 0}], {"COUNT_RELATIONSHIP": 1, "ZERO_DENOMINATOR": 1}),
    ([{"processing_type": "Application"}], {"PROCESSING_TYPE": 1}),
    ([{"source_percent": 0.9001}], {"PERCENT_RECONCILIATION": 1}),
    ([{"region_code": "Pool"}, {"region_code": "3"}], {"REGION_WARNING": 2}),
    (
        [{"region_code": "Pool"}, {"region_code": "3"}, {"region_code": "VIC"}],
        {"REGION_WARNING": 1},
    ),
    (
        [{"reporting_month": None}] * 3 + [{}],
        {"REQUIRED_FIELDS": 3, "GRAIN_UNIQUENESS": 3},
    ),
]


def test_caseload_rules_detect_violations(spark):
    rows = [
        make_caseload_row(agency_id=agency, **overrides)
        for agency, (overrides, _) in enumerate(CASELOAD_CASES)
    ]
    counties_df = county_list(
        spark, *[(agency, "Ash") for agency in range(len(rows))] * 2
    )
    summary = (
        build_validation(make_df(spark, ELIGIBILITY_STAGED, rows), counties_df)
        .summary()
        .orderBy("agency_id")
        .collect()
    )
    for actual, (overrides, violations) in zip(summary, CASELOAD_CASES, strict=True):
        assert {
            (rule.rule, rule.failed_rows) for rule in actual.rules if rule.failed_rows
        } == {(r, 1) for r in violations}
        assert actual.status == ("FAIL" if violations else "PASS"), overrides


def test_processing_rules_detect_violations_and_warnings_do_not_block(spark):
    cases = enumerate(PROCESSING_CASES)
    rows = [
        make_processing_row(agency_id=agency, **overrides)
        for agency, (case, _) in cases
        for overrides in case
    ]
    summary = (
        build_validation(make_df(spark, TIMELINESS_STAGED, rows))
        .summary()
        .orderBy("agency_id")
        .collect()
    )
    for actual, (case, violations) in zip(summary, PROCESSING_CASES, strict=True):
        assert {
            rule.rule: rule.failed_rows for rule in actual.rules if rule.failed_rows
        } == violations, case
        assert (actual.status == "PASS") == all(
            rule.endswith("WARNING") for rule in violations
        ), case
        assert (
            actual.rules_passed + actual.rules_failed + actual.rules_warning,
            actual.rules_profile,
        ) == (9, 1)


def test_detects_dataset_from_column_names():
    assert (
        detect_dataset(TIMELINESS_STAGED.names)
        == detect_dataset(["region_code", "disposed_count"])
        == "timeliness"
    )
    assert (
        detect_dataset(ELIGIBILITY_STAGED.names)
        == detect_dataset(["region_code", "timely_count"])
        == "eligibility"
    )


@pytest.mark.parametrize(
    ("absent", "result"),
    [
        ("timely_count", ("REQUIRED_FIELDS", "FAIL", 2)),
        ("source_percent", ("PERCENT_RECONCILIATION", "WARNING", 2)),
        ("reporting_month", ("GRAIN_UNIQUENESS", "PROFILE", 0)),
    ],
)
def test_missing_processing_columns_produce_expected_rule_results(
    spark, absent, result
):
    df = make_df(
        spark,
        TIMELINESS_STAGED,
        [make_processing_row(), make_processing_row(region_code="MEPD")],
    ).drop(absent)
    assert (1, *result) in collect_rows(
        explode_rule_results(build_validation(df).summary())
    )


def test_missing_caseload_columns_fail_rules_for_all_rows(spark):
    df = make_df(spark, ELIGIBILITY_STAGED, [make_caseload_row()] * 2).select(
        "agency_id"
    )
    results_df = explode_rule_results(
        build_validation(df, county_list(spark, (1, "Ash"))).summary()
    )
    assert collect_rows(results_df, "status", "failed_rows") == [("FAIL", 2)] * 5


def test_union_of_quarantined_and_passed_rows_equals_input(spark, out):
    row_overrides = [
        {},
        {"region_code": "CCC"},
        {"region_code": "03"},
        {"region_code": "03", "disposed_count": 0},
    ]
    input_df = make_df(
        spark,
        TIMELINESS_STAGED,
        [make_processing_row(**overrides) for overrides in row_overrides],
    )
    quarantined_df = quarantine(input_df, out)
    passed_df = spark.read.parquet(
        f"{get_current_release_path(spark, out)}/outcome=passed"
    )
    assert collect_rows(quarantined_df, "failed_rules") == [
        ("COUNT_RELATIONSHIP,ZERO_DENOMINATOR,GRAIN_UNIQUENESS",),
        ("GRAIN_UNIQUENESS",),
    ]
    assert collect_rows(
        passed_df.unionByName(quarantined_df).drop("failed_rules")
    ) == collect_rows(input_df)
