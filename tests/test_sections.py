"""Tests for parsing the vertically stacked sections of processing reports."""

import pytest

from casemill.plans.silver import sections
from casemill.schemas import TIMELINESS_BRONZE
from tests.sample_reports import (
    APPLICATIONS,
    HEADER,
    REDETERMINATIONS,
    make_report_rows,
)
from tests.support import make_df, collect_rows

FILLER_LINES = [HEADER, "( Blank )|1", "unknown", "|5|5", "Notes: x", "*|definition"]

LAYOUTS = {
    "plain": (
        ["Food Benefits Timeliness", "", *APPLICATIONS, *REDETERMINATIONS],
        "OK",
        ["01", "02/09"],
    ),
    "swapped": (REDETERMINATIONS + APPLICATIONS, "OK", ["02/09", "01"]),
    "no totals": (APPLICATIONS[:3] + REDETERMINATIONS[:3], "OK", ["01", "02/09"]),
    "rows after the total": (
        [*APPLICATIONS, HEADER, "03|1|1|1", *REDETERMINATIONS],
        "OK",
        ["01", "02/09"],
    ),
    "rows before the header": (
        [APPLICATIONS[0], "03|1|1|1", "TOTAL", *APPLICATIONS[1:], *REDETERMINATIONS],
        "OK",
        ["01", "02/09"],
    ),
    "fillers": (
        [*APPLICATIONS[:3], *FILLER_LINES, "MEPD", *REDETERMINATIONS],
        "OK",
        ["01", "MEPD", "02/09"],
    ),
    "prose is no title": (
        [*APPLICATIONS, "About food benefits redeterminations"],
        "MISSING_SECTION",
        [],
    ),
    "section twice": (APPLICATIONS * 2 + REDETERMINATIONS, "DUPLICATE_SECTION", []),
    "both titles in a row": (
        [APPLICATIONS[0] + REDETERMINATIONS[0], *APPLICATIONS[1:]],
        "DUPLICATE_SECTION",
        [],
    ),
    "header of the next section": (
        [
            APPLICATIONS[0],
            "Region|Timely|Disposed|Percent",
            "01|1|1|1",
            *REDETERMINATIONS,
        ],
        "MISSING_HEADER",
        [],
    ),
    "no details": (APPLICATIONS[:2] + REDETERMINATIONS[:2], "NO_DETAIL", []),
}


@pytest.mark.parametrize("spacing", [1, 30_000, 70_000])
def test_layout_parsing_is_independent_of_block_and_partition_boundaries(
    spark, spacing
):
    rows = [
        row
        for name, (lines, *_) in LAYOUTS.items()
        for row in make_report_rows(lines, name, spacing=spacing)
    ]
    classified_df = sections.classify_rows(
        make_df(spark, TIMELINESS_BRONZE, rows[::-1]).repartition(3)
    )
    statuses = dict(
        collect_rows(
            sections.summarize_workbook_structure(classified_df),
            "source_file",
            "status",
        )
    )
    details = collect_rows(
        sections.detail_rows(classified_df), "source_file", "row_idx", "region_code"
    )
    for name, (_, status, regions) in LAYOUTS.items():
        assert (
            statuses[name],
            [region for file, _, region in details if file == name],
        ) == (status, regions), name


def test_detail_rows_require_exactly_one_month_per_workbook(spark):
    rows = make_report_rows(APPLICATIONS + REDETERMINATIONS, "partly dated", month=None)
    rows += make_report_rows(APPLICATIONS + REDETERMINATIONS, "two months")
    rows += [
        (1, name, 99, "2024-02", "", "", "", "")
        for name in ("partly dated", "two months")
    ]
    details_df = sections.detail_rows(
        sections.classify_rows(make_df(spark, TIMELINESS_BRONZE, rows))
    )
    assert (
        collect_rows(details_df, "source_file", "reporting_month")
        == [("partly dated", "2024-02")] * 2
    )


def test_extreme_counts_report_mismatch_without_overflow(spark):
    lines = [
        *APPLICATIONS[:2],
        f"03|{2**63 - 1}|{-(2**63)}",
        *APPLICATIONS[2:],
        *REDETERMINATIONS,
    ]
    typed_df = sections.cast_report_rows(
        sections.classify_rows(
            make_df(spark, TIMELINESS_BRONZE, make_report_rows(lines))
        )
    )
    assert (
        collect_rows(sections.reconcile_totals(typed_df), "outcome")
        == [("MISMATCH",)] * 2
    )


def test_sum_overflowing_bigint_is_null_and_does_not_match_zero_total(spark):
    lines = [
        *APPLICATIONS[:2],
        *[f"03|{9 * 10**18}|0"] * 2,
        "TOTAL|0|0",
        *REDETERMINATIONS,
    ]
    typed_df = sections.cast_report_rows(
        sections.classify_rows(
            make_df(spark, TIMELINESS_BRONZE, make_report_rows(lines))
        )
    )
    applications_df = sections.reconcile_totals(typed_df).filter(
        "processing_type = 'Applications'"
    )
    assert collect_rows(
        applications_df,
        "detail_disposed",
        "disposed_difference",
        "detail_timely",
        "outcome",
    ) == [(None, None, 0, "MISMATCH")]


def test_empty_cells_do_not_shift_columns_and_totals_are_separate_from_details(spark):
    lines = [
        "XYZ Food Benefits Applications",
        HEADER,
        "01||38|38",
        "03|1,000|2.0|",
        "TOTAL|1000|40",
    ]
    lines += ["XYZ Food Benefits Redeterminations", *REDETERMINATIONS[1:]]
    typed_df = sections.cast_report_rows(
        sections.classify_rows(
            make_df(spark, TIMELINESS_BRONZE, make_report_rows(lines)), program="XYZ"
        )
    )
    assert collect_rows(
        typed_df.filter("role = 'DETAIL'"),
        "region_code",
        *sections.CONVERSIONS,
        "conversion_error",
    ) == [
        ("01", None, 38, None, True),
        ("02/09", 80, 31, 0.3875, False),
        ("03", 1000, 2, None, False),
    ]
    assert collect_rows(
        sections.reconcile_totals(typed_df),
        "processing_type",
        "disposed_difference",
        "outcome",
    ) == [
        ("Applications", 0, "MATCH"),
        ("Redeterminations", 1, "MISMATCH"),
    ]
