"""Tests for the cash aid pipeline, from workbook ingestion to reports. The small workbooks here are synthetic."""

import re
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation
from zipfile import BadZipFile

import pyarrow.parquet as pq
import pytest

from casemill.plans.cash_aid import jobs
from casemill.plans.cash_aid.enrollment import (
    compare_with_food_benefits,
    publish_cash_aid,
)
from casemill.plans.cash_aid.sheets import ingest_cash_aid
from casemill.schemas import ELIGIBILITY_STAGED
from casemill.sources.landing import read_landing_folder
from casemill.sources.xlsx import XlsxWorkbook
from tests.support import (
    make_caseload_row,
    county_list,
    write_landing_files,
    make_df,
    sort_rows,
    collect_rows,
)
from tests.workbook_files import build_xlsx_file, build_xlsx_rows


def make_workbook(*rows):
    return build_xlsx_file(
        [
            ("Notes", build_xlsx_rows([["", "Ash", "7"]])),
            (" RECIPIENTS by county", build_xlsx_rows(rows)),
        ]
    )


FILES = {
    "file-1--aid-jan-2024.xlsx": make_workbook(
        ["1", " ASH\t", "15.154", "1030", "$1,500.50", "2.5", "4", "$200"],
        ["", "", "", "", "$0"],
        [],
        ["2", "Oak", "0", "0", "$0", "0.4", "0", "$0"],
        ["", "State Total", "15"],
    ),
    "file-2--aid-feb-2024.xlsx": make_workbook(["1", "Ash", "999", "1,204", "$999"]),
    "file-3--aid-feb-2024.xlsx": make_workbook(
        ["1", "Ash", "20", "40", "$100", "*", "*", "pending"]
    ),
    "file-4--undated.xlsx": make_workbook(["1", "Elm", "1"]),
    "file-5--aid-mar-2024.xlsx": build_xlsx_file([("Cases", "")]),
    "file-6--aid-mar-2024.xlsx": b"PK",
}


@pytest.fixture(scope="module")
def counties(spark):
    return county_list(
        spark, (1, "Ash"), (1, "ash"), (1, "Oak"), (1, "Elm"), (1, None), (1, " ")
    )


@pytest.fixture(scope="module")
def ingested(spark, counties, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("cash_aid")
    return ingest_cash_aid(
        read_landing_folder(spark, write_landing_files(tmp_dir, "cash_aid", 1, FILES)),
        counties,
        str(tmp_dir),
    )


def test_reports_rejected_workbooks_and_excluded_rows(ingested):
    assert collect_rows(ingested.rejected, "file_id", "rejection") == [
        (4, "NO_MONTH"),
        (5, "NO_DATA_SHEET"),
        (6, "UNREADABLE"),
    ]
    assert dict(ingested.left_out["row_idx", "cells"].collect()) == {
        1: {"4": "$0"},
        4: {"1": "State Total", "2": "15"},
    }
    assert collect_rows(
        ingested.enrollment.filter("file_id = 2"),
        "sub_program",
        "case_count",
        "recipient_count",
    ) == [
        ("Basic", 999, None),
        ("State Program", None, None),
    ]


def test_aggregates_cash_aid_by_county_and_by_program(ingested, counties, out):
    published = publish_cash_aid(ingested.enrollment, counties, out)
    assert collect_rows(published.county_summary) == [
        (1, "ASH", 2, 18.5, 537.0, Decimal("1800.50"), "SERVED"),
        (1, "ELM", 0, None, None, None, "NO_DATA"),
        (1, "OAK", 1, 0.0, 0.0, Decimal(0), "NO_CASES"),
    ]
    assert collect_rows(published.monthly_trend.drop("agency_id")) == [
        ("2024-01", "Basic", 2, 15, 1030, Decimal("1500.50"), 1500.5 / 15),
        ("2024-01", "State Program", 2, 2, 4, Decimal(200), 100.0),
        ("2024-02", "Basic", 1, 20, 40, Decimal(100), 5.0),
        ("2024-02", "State Program", 1, None, None, None, None),
    ]


def test_missing_report_for_either_program_is_unknown_not_zero(
    spark, ingested, counties
):
    caseload_rows = [
        make_caseload_row(),
        *[make_caseload_row(case_count=340, loaded_at=datetime(2024, 6, 1))] * 2,
    ]
    caseload_rows += [
        make_caseload_row(county_name="Oak"),
        make_caseload_row(county_name="Elm"),
        make_caseload_row(report_month="2024-02", case_count=0),
    ]
    coverage_df = compare_with_food_benefits(
        ingested.enrollment, make_df(spark, ELIGIBILITY_STAGED, caseload_rows), counties
    )
    assert collect_rows(coverage_df) == [
        (1, "ASH", "2024-01", 17, 340, 50.0, "BOTH"),
        (1, "ASH", "2024-02", 1019, 0, None, "CASH_ONLY"),
        (1, "ELM", "2024-01", None, 4, None, "UNKNOWN"),
        (1, "ELM", "2024-02", None, None, None, "UNKNOWN"),
        (1, "OAK", "2024-01", 0, 4, 0.0, "FOOD_ONLY"),
        (1, "OAK", "2024-02", None, None, None, "UNKNOWN"),
    ]


def parse_rounded_decimal(text, quantum):
    with suppress(InvalidOperation):
        return (
            Decimal(text).quantize(Decimal(quantum), ROUND_HALF_EVEN)
            if Decimal(text).is_finite()
            else None
        )


def expected_enrollment_rows(file, county_keys):
    with suppress(BadZipFile, StopIteration):
        workbook = XlsxWorkbook(file["content"] or b"")
        sheet_idx = next(
            idx
            for idx, name in enumerate(workbook.sheet_names)
            if name.strip().lower().startswith("recipients")
        )
        cells = {
            (row_idx, col_idx): text
            for row_idx, col_idx, text in workbook.cells(sheet_idx)
        }
        for (row_idx, col_idx), name in cells.items():
            if (
                col_idx == 1
                and (file["agency_id"], name.strip().upper()) in county_keys
            ):
                for program, start_col in (("Basic", 2), ("State Program", 5)):
                    cases, recipients, payments = (
                        cells.get((row_idx, start_col + offset), "")
                        for offset in range(3)
                    )
                    measures = (
                        parse_rounded_decimal(cases, "1"),
                        parse_rounded_decimal(recipients, "1"),
                        parse_rounded_decimal(re.sub("[$,]", "", payments), "0.01"),
                    )
                    yield file["file_id"], file[
                        "agency_id"
                    ], row_idx, name.strip().upper(), program, *measures


def test_sample_workbook_ingestion_matches_reference_implementation(spark, medium_data):
    files, counties = (
        pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
        for name in ("cash_aid_workbooks", "county_reference")
    )
    county_keys = {
        (county["agency_id"], name)
        for county in counties
        if (name := (county["county_name"] or "").strip().upper())
    }
    file_name_pattern = (
        r"(?!~\$).*(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+\d{4}.*\.xlsx"
    )
    expected = [
        row
        for file in files
        if re.fullmatch(file_name_pattern, file["file_name"])
        for row in expected_enrollment_rows(file, county_keys)
    ]
    enrollment_df = jobs.cash_aid_sheet_ingest(spark, medium_data)
    assert expected and collect_rows(enrollment_df.drop("report_month")) == sort_rows(
        expected
    )
