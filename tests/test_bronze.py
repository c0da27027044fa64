"""Tests for Bronze file ingestion. All files here, including the corrupt ones, are synthetic."""

import io
import re
import struct
import zipfile
from html import unescape

import pyarrow.parquet as pq
import pytest

from casemill import schemas
from casemill.plans.bronze import jobs
from casemill.plans.bronze.county_lists import load_county_lists
from casemill.plans.bronze.ingest import (
    decode_content,
    ingest_folder,
    ingest_sheets,
    ingest_workbook_cells,
)
from casemill.plans.bronze.inspection import crosscheck_months
from casemill.plans.specifications import build_specification_sql
from casemill.sources.landing import read_landing_folder, restore_landing_folder
from casemill.sources.store import get_current_release_path
from casemill.sources.tables import read_table
from casemill.sources.xls import XlsWorkbook
from casemill.sources.xlsx import XlsxWorkbook
from tests.duck import run_duckdb_query
from tests.support import write_landing_files, make_df, collect_rows
from tests.workbook_files import (
    record,
    build_xls_cell,
    build_xls_file,
    build_xls_labels,
    build_xlsx_file,
    build_xlsx_rows,
)

SHEET = [
    ["Cases by county"],
    ["Number of\nCases", "Remarks", "County Name", "Total XYZ Payments", "County Name"],
    ["1,204", "late", " ASH ", "$5"],
    [],
    ["1,204", "", "State Total¹"],
    ["A footnote"],
]
SHEET_CSV = "\n".join(",".join(f'"{cell}"' for cell in row) for row in SHEET)


def test_ingestion_is_idempotent_and_consistent_across_csv_xls_and_xlsx(
    spark, tmp_path, out
):
    files = {
        "cases-jan-2024.csv": SHEET_CSV,
        "cases-feb-2024.xls": build_xls_file(
            [("Cover", b""), ("xyz cnty webdata", build_xls_labels(SHEET))]
        ),
        "cases-mar-2024.xlsx": build_xlsx_file([("Sheet1", build_xlsx_rows(SHEET))]),
    }
    landing_dir = write_landing_files(tmp_path, "eligibility", 7, files)
    expected_rows = [
        (2, " ASH ", "1,204", "$5", None),
        (3, None, None, None, None),
        (4, "State Total¹", "1,204", None, None),
    ]
    columns = (
        "row_idx",
        "county_name",
        "case_count",
        "total_payments",
        "eligible_individual_count",
    )
    for _ in range(2):
        result = ingest_folder(spark, "eligibility", landing_dir, out, program="XYZ")
        assert collect_rows(result.rows, "agency_id", "report_month", *columns) == [
            (7, month, *row)
            for month in ("2024-01", "2024-02", "2024-03")
            for row in expected_rows
        ]


def test_rejected_files_are_reported_without_blocking_valid_files(spark, tmp_path, out):
    files = {
        "good-may-2024.csv": SHEET_CSV,
        "~$good-may-2024.csv": "lock",
        "good-may-2024.pdf": SHEET_CSV,
        "latest.csv": SHEET_CSV,
        "empty-may-2024.csv": "",
        "cut-may-2024.csv": "Title\nCounty Name\nAsh",
        "latin-may-2024.csv": b"Title\nCounty Name\n\xc9den\nState Total",
        "cut-may-2024.xls": build_xls_file([("Data", build_xls_labels(SHEET))])[:1500],
        "covers-may-2024.xlsx": build_xlsx_file([("One", ""), ("Two", "")]),
    }
    result = ingest_folder(
        spark,
        "eligibility",
        write_landing_files(tmp_path, "eligibility", 1, files),
        out,
    )
    assert collect_rows(result.rows.select("source_file").distinct()) == [
        ("good-may-2024.csv",)
    ]
    assert dict(collect_rows(result.rejected, "file_name", "rejection")) == {
        "latest.csv": "NO_MONTH",
        "empty-may-2024.csv": "NO_HEADER",
        "cut-may-2024.csv": "NO_STATE_TOTAL",
        "latin-may-2024.csv": "UNREADABLE",
        "cut-may-2024.xls": "UNREADABLE",
        "covers-may-2024.xlsx": "NO_DATA_SHEET",
    }


def test_ingests_nested_hidden_and_long_named_files_and_rejects_misplaced_files(
    spark, tmp_path, out
):
    file_names = [
        "jan-2024.csv",
        "_mar-2024.csv",
        ".apr-2024.csv",
        "may-2024".ljust(246, "x") + ".csv",
    ]
    landing_dir = write_landing_files(
        tmp_path,
        "eligibility",
        7,
        dict.fromkeys([*file_names, "x" * 246 + ".pdf"], SHEET_CSV),
    )
    for subdir in ("7/2024/late", "inbox", ""):
        write_landing_files(
            tmp_path, "eligibility", subdir, {"feb-2024.csv": SHEET_CSV}
        )
    result = ingest_folder(spark, "eligibility", landing_dir, out, [".csv"])
    assert collect_rows(
        result.rows.filter("row_idx = 2"), "agency_id", "source_file"
    ) == sorted((7, name) for name in [*file_names, "feb-2024.csv"])
    assert (
        collect_rows(result.rejected, "agency_id", "rejection")
        == [(None, "NO_AGENCY")] * 2
    )


def test_ingests_workbook_with_extreme_cell_reference(spark, tmp_path, out):
    extreme_row_xml = '<row r="2000000000"><c r="ZZZZZ2000000000"><v>1</v></c></row>'
    landing_dir = write_landing_files(
        tmp_path,
        "eligibility",
        1,
        {
            "may-2024.xlsx": build_xlsx_file(
                [("Data", build_xlsx_rows(SHEET) + extreme_row_xml)]
            )
        },
    )
    assert (
        ingest_folder(spark, "eligibility", landing_dir, out, [".xlsx"]).rows.count()
        == 3
    )
    cells_df = ingest_workbook_cells(read_landing_folder(spark, landing_dir), out).rows
    assert collect_rows(cells_df, "row_idx", "col_idx")[-1] == (
        1_999_999_999,
        12_356_629,
    )


def test_xls_ignores_embedded_charts_and_keeps_last_record_per_cell(spark, out):
    chart = (
        record(0x0809, struct.pack("<HH12x", 0x0600, 0x0020))
        + build_xls_labels([["777", "888"]])
        + record(0x000A)
    )
    sheet = (
        build_xls_labels([["Asp", "10"]]) + chart + build_xls_labels([["Ash"], ["Oak"]])
    )
    files_df = make_df(
        spark,
        schemas.EXCEL_WORKBOOKS,
        [(1, 1, "timeliness", "may-2024.xls", None, build_xls_file([("Data", sheet)]))],
    )
    assert collect_rows(
        ingest_sheets(files_df, "timeliness", out, [".xls"]).rows, "c0", "c1", "c2"
    ) == [
        ("Ash", "10", ""),
        ("Oak", "", ""),
    ]


def test_xlsx_decodes_escape_sequences():
    rows_xml = (
        build_xlsx_rows([["O_x2019_Vel_xD83C__xdf32_ _x005F_x000D_"]])
        + '<row><c t="str"><v>a_x0009_b</v></c></row>'
    )
    assert [
        text
        for *_, text in XlsxWorkbook(build_xlsx_file([("Data", rows_xml)])).cells(0)
    ] == [
        "O’Vel\U0001f332 _x000D_",
        "a\tb",
    ]


def test_crosschecks_file_name_month_against_sheet_months(spark):
    files_by_status = {
        "MATCH": (
            "may-2024.csv",
            '\ufeff"Cases, MAY 2024 (not June 2024)"\n Period ,2024-05\nPeriod,2024-13',
        ),
        "MISMATCH": ("may-2024.csv", "Title\nPeriod,2024-04"),
        "CONFLICTING": ("may-2024.csv", "May 2024\nPeriod,2024-03"),
        "NO_NAME_MONTH": ("latest.csv", "June 2024"),
        "NOT_STATED": ("may-2024.csv", "Jun 2024,May 2024\nMay 2024\nperiod,2024-05"),
    }
    files_df = make_df(
        spark,
        schemas.LANDED_FILES,
        [
            (file_id, 1, "timeliness", name, None, text)
            for file_id, (name, text) in enumerate(files_by_status.values())
        ],
    )
    expected_months = ["2024-05", "2024-04", "2024-03", "2024-06", None]
    assert collect_rows(
        crosscheck_months(files_df), "file_id", "sheet_month", "status"
    ) == list(zip(range(5), expected_months, files_by_status))


def test_rejects_unknown_dataset(spark, out):
    with pytest.raises(ValueError, match="Unknown dataset"):
        ingest_folder(spark, "payroll", out, out)


def test_restore_landing_folder_preserves_file_names_and_content(spark, out):
    file_names = [
        "_hidden.gz",
        ".dot",
        "a/b:c",
        "50% + 1 [x] {y}*.csv",
        "März\n",
        "file-9--x",
        "same",
        "same",
        "",
        "%" * 250,
        "é" * 5000,
    ]
    files = [
        (file_id, -3, "timeliness", name, name.encode() * file_id)
        for file_id, name in enumerate(file_names)
    ]
    archive_df = make_df(
        spark,
        "file_id long, agency_id long, dataset string, file_name string, content binary",
        files,
    )
    restore_landing_folder(archive_df, out)
    assert collect_rows(read_landing_folder(spark, out, "timeliness")) == files


def test_publishes_only_valid_county_records(spark, tmp_path, out):
    files = {
        "list.csv": "COUNTY_NAME,COUNTY_FIPS,REGION_CODE\nAsh,007,01\n,,\nOak,008,7\nElm,008,02\nYew,9,03,x\n",
        "other.csv": "NAME,FIPS,REGION\nFir,010,01",
    }
    files_df = read_landing_folder(
        spark, write_landing_files(tmp_path, "reference", 1, files), "reference"
    )
    records_df = load_county_lists(decode_content(files_df), out)
    statuses = dict(collect_rows(records_df, "row_idx", "status"))
    assert statuses == {1: "OK", 3: "BAD_REGION", 4: "DUPLICATE_FIPS", 5: "EXTRA_FIELD"}
    assert collect_rows(read_table(spark, out, "county_reference")) == [
        (1, "Ash", "007", "01")
    ]
    rejected_df = spark.read.json(
        f"{get_current_release_path(spark, f'{out}/review')}/rejected_files"
    )
    assert collect_rows(rejected_df, "file_name", "rejection") == [
        ("other.csv", "WRONG_HEADER")
    ]


def test_xlsx_preserves_cell_positions_and_full_text():
    shared_strings_xml = "<si><r><t>Ri</t></r><r><t xml:space='preserve'>ch </t></r><rPh><t>guide</t></rPh></si>"
    rows_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c><v>1.50E+3</v></c>'
        '<c r="AA3" t="str"><f>X</f><v>a&amp;b</v></c></row>'
        '<row><c t="inlineStr"><is><t>one_x000D_two</t></is></c></row>'
    )
    workbook = XlsxWorkbook(
        build_xlsx_file([("Cover", ""), ("Data", rows_xml)], shared_strings_xml)
    )
    assert workbook.sheet_names == ["Cover", "Data"]
    assert list(workbook.cells(1)) == [
        (2, 1, "Rich "),
        (2, 2, "1.50E+3"),
        (2, 26, "a&b"),
        (3, 0, "one\rtwo"),
    ]


def test_xls_parses_numbers_formulas_and_errors():
    cells = [
        build_xls_cell(0x0203, 0, 0, struct.pack("<d", 15.154)),
        build_xls_cell(0x027E, 0, 1, struct.pack("<i", (-7 << 2) | 2)),
        build_xls_cell(
            0x00BD, 1, 2, struct.pack("<iHiH", (12345 << 2) | 3, 15, 0x3FF80000, 3)
        ),
        build_xls_cell(0x0006, 2, 0, struct.pack("<d8x", 310.0)),
        build_xls_cell(0x0006, 2, 1, bytes(6) + b"\xff\xff" + bytes(8))
        + record(0x0207, b"\x03\x00\x00sum"),
        build_xls_cell(0x0006, 2, 2, b"\x02\x00\x07\x00\x00\x00\xff\xff" + bytes(8)),
        build_xls_cell(0x0205, 3, 0, b"\x2a\x01"),
    ]
    assert list(XlsWorkbook(build_xls_file([("Data", b"".join(cells))])).cells(0)) == [
        (0, 0, "15.154"),
        (0, 1, "-7"),
        (1, 2, "123.45"),
        (1, 3, "1.5"),
        (2, 0, "310"),
        (2, 1, "sum"),
        (2, 2, "#DIV/0!"),
        (3, 0, "#N/A"),
    ]


def test_xls_shared_strings_can_switch_encoding_across_continue_records():
    latin1_start = (
        struct.pack("<II", 2, 2) + struct.pack("<HBH", 5002, 8, 1) + b"\xe9" * 5000
    )
    utf16_end = b"\x01" + "€!".encode("utf-16-le")
    formatting_run = bytes(4)
    second_string = b"\x03\x00\x00Ash"
    shared_strings = (
        record(0x00FC, latin1_start)
        + record(0x003C, utf16_end)
        + record(0x003C, formatting_run + second_string)
    )
    cells = build_xls_cell(0x00FD, 0, 0, struct.pack("<I", 1)) + build_xls_cell(
        0x00FD, 0, 1, struct.pack("<I", 0)
    )
    assert list(
        XlsWorkbook(build_xls_file([("Data", cells)], shared_strings)).cells(0)
    ) == [(0, 0, "Ash"), (0, 1, "é" * 5000 + "€!")]


def test_selects_data_sheet_by_dataset(spark, out):
    content = build_xlsx_file(
        [
            (name, build_xlsx_rows([["", name]]))
            for name in ("Cover", "CNTY WEB DATA", " cnty Webdata")
        ]
    )
    workbooks = [
        (1, 1, "eligibility", "may-2024.xlsx", None, content),
        (2, 1, "timeliness", "may-2024.xlsx", None, content),
        (3, 1, "timeliness", "latest.xlsx", None, content),
        (4, 1, "timeliness", "may-2024.xlsx", None, None),
        (
            5,
            1,
            "timeliness",
            "may-2024.xlsx",
            None,
            build_xlsx_file([("Data", "<row><c><v>1</v></c></row><row>")]),
        ),
    ]
    result = ingest_workbook_cells(
        make_df(spark, schemas.EXCEL_WORKBOOKS, workbooks), out
    )
    assert collect_rows(
        result.rows, "file_id", "sheet_name", "row_idx", "col_idx", "cell_text"
    ) == [
        (1, " cnty Webdata", 0, 1, " cnty Webdata"),
        (2, "Cover", 0, 1, "Cover"),
    ]
    assert collect_rows(result.rejected, "file_id", "rejection") == [
        (3, "NO_MONTH"),
        (4, "UNREADABLE"),
        (5, "UNREADABLE"),
    ]


def parse_cells_with_regex(workbook):
    """Yield a workbook's cells using a naive reference parser that only supports the sample files' simple XML."""
    archive = zipfile.ZipFile(io.BytesIO(workbook["content"]))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheets = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if workbook["dataset"] == "eligibility" and len(sheets) > 1:
        sheets = [
            sheet
            for sheet in sheets
            if sheet[0].upper().replace(" ", "") == "CNTYWEBDATA"
        ][-1:]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    for name, rel_id in sheets[:1]:
        sheet_path = re.search(
            rf'Id="{rel_id}"[^>]*Target="(?:/xl/)?([^"]*)"',
            parts["xl/_rels/workbook.xml.rels"],
        )[1]
        cells = re.findall(
            r'<c r="(\D)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
        )
        for col_letter, row_number, attrs, cell_xml in cells:
            cell_xml = (
                shared_strings[int(cell_xml[3:-4])] if attrs == ' t="s"' else cell_xml
            )
            if text := unescape(re.sub("<[^>]*>", "", cell_xml)):
                yield workbook["file_id"], name, int(row_number) - 1, ord(
                    col_letter
                ) - ord("A"), text


def test_workbook_ingestion_matches_reference_parser(spark, medium_data):
    workbooks = pq.read_table(f"{medium_data}/excel_workbooks.parquet").to_pylist()
    readable_workbooks = (
        workbook
        for workbook in workbooks
        if zipfile.is_zipfile(io.BytesIO(workbook["content"] or b""))
    )
    expected = sorted(
        cell
        for workbook in readable_workbooks
        for cell in parse_cells_with_regex(workbook)
    )
    cells_df = jobs.excel_workbook_ingest(spark, medium_data)
    assert (
        expected
        and collect_rows(
            cells_df, "file_id", "sheet_name", "row_idx", "col_idx", "cell_text"
        )
        == expected
    )


def test_bronze_profile_covers_every_text_column(spark, awkward_data):
    profile = collect_rows(jobs.bronze_column_profile(spark, awkward_data))
    exact_profile = sorted(
        run_duckdb_query(
            awkward_data, build_specification_sql("exact_bronze_profile")
        ).rows
    )
    assert len(profile) == 18
    assert profile == [
        (*row[:-1], pytest.approx(row[-1], abs=2)) for row in exact_profile
    ]


def test_excel_timeliness_bronze_rows_match_workbook_cells(spark, awkward_data):
    reports_df = read_table(spark, awkward_data, "excel_workbooks").filter(
        "dataset = 'timeliness'"
    )
    cells_df = jobs.excel_workbook_ingest(spark, awkward_data).join(
        reports_df.select("file_id", "file_name"), "file_id"
    )
    bronze_rows = collect_rows(jobs.excel_timeliness_ingest(spark, awkward_data))
    non_empty_cells = [
        (*row[:4], col_idx, text)
        for row in bronze_rows
        for col_idx, text in enumerate(row[4:])
        if text
    ]
    columns = (
        "agency_id",
        "file_name",
        "row_idx",
        "report_month",
        "col_idx",
        "cell_text",
    )
    assert non_empty_cells and sorted(non_empty_cells) == collect_rows(
        cells_df, *columns
    )
