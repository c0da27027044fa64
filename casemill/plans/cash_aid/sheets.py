"""Parse the Recipients sheets of cash-aid workbooks into typed enrollment rows.

Title, header, office, total and spacer rows have no fixed position, so a row is loaded only if its
name matches a reference county. Measures are parsed leniently, with no quality gate: counts are
estimates with decimals hidden by cell formatting, and non-numeric values become null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from casemill.functions.logic import unpivot_columns
from casemill.functions.text import label_key
from casemill.plans.bronze import sheets
from casemill.plans.counties import flag_listed_counties
from casemill.plans.silver.caseload import try_parse_amount, try_parse_count
from casemill.schemas import INT, LONG, MONEY, TEXT, build_schema
from casemill.session import run_concurrently
from casemill.sources.store import VersionedTable, scratch_copy, write_report
from casemill.sources.workbooks import extract_sheet_cells

COUNTY_COLUMN = 1

# Column index of each sub-program's case count. Recipients and payments are in the next two columns.
SUB_PROGRAM_START_COLUMNS = {"Basic": 2, "State Program": 5}

_ROW_KEY_TYPES = {
    "file_id": LONG,
    "agency_id": LONG,
    "report_month": TEXT,
    "row_idx": INT,
    "county_match": TEXT,
}
ENROLLMENT_SCHEMA = build_schema(
    **_ROW_KEY_TYPES,
    sub_program=TEXT,
    case_count=LONG,
    recipient_count=LONG,
    payments=MONEY,
    required=(*_ROW_KEY_TYPES, "sub_program"),
)


class IngestedSheets(NamedTuple):
    """The persisted enrollment rows and the reports of rejected workbooks and skipped rows."""

    enrollment: DataFrame
    rejected: DataFrame
    left_out: DataFrame


def ingest_cash_aid(
    workbooks: DataFrame, counties: DataFrame, out_dir: str
) -> IngestedSheets:
    """Overwrite `cash_aid_enrollment` with one row per sub-program for each sheet row matching a reference county."""
    spark = workbooks.sparkSession
    table = VersionedTable(
        spark, f"{out_dir}/cash_aid_enrollment", ENROLLMENT_SCHEMA, "report_month"
    )
    is_county = col("is_listed") & (col("county_match") != "")
    with scratch_copy(
        extract_sheet_cells(sheets.validate_file_metadata(workbooks))
    ) as cells, scratch_copy(_group_cells_by_row(cells)) as sheet_rows:
        flagged_rows = flag_listed_counties(sheet_rows, counties)
        skipped_rows = flagged_rows.filter(~is_county).select(
            *sheets.FILE_COLUMNS, "row_idx", "cells"
        )
        rejected, skipped_rows = run_concurrently(
            spark,
            lambda: write_report(
                sheets.rejected_files(cells), f"{out_dir}/cash_aid_rejected"
            ),
            lambda: write_report(skipped_rows, f"{out_dir}/cash_aid_left_out"),
        )
        enrollment = table.overwrite(
            flagged_rows.filter(is_county).select(
                *_ROW_KEY_TYPES, _unpivot_sub_programs()
            )
        )
    return IngestedSheets(enrollment, rejected, skipped_rows)


def _group_cells_by_row(cells: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row, with `cells` as a map of column index to cell text."""
    cell_map = map_from_entries(
        collect_list(struct(col("col_idx").cast("string"), "cell_text"))
    )
    sheet_rows = (
        cells.filter(isnotnull("row_idx"))
        .groupBy(*sheets.FILE_COLUMNS, "row_idx")
        .agg(cell_map.alias("cells"))
    )
    return sheet_rows.withColumns(
        {
            "county_name": _cell(COUNTY_COLUMN),
            "county_match": label_key(_cell(COUNTY_COLUMN)),
        }
    )


def _unpivot_sub_programs() -> Column:
    measures = {
        sub_program: {
            "case_count": try_parse_count(_cell(start_index)),
            "recipient_count": try_parse_count(_cell(start_index + 1)),
            "payments": try_parse_amount(_cell(start_index + 2)),
        }
        for sub_program, start_index in SUB_PROGRAM_START_COLUMNS.items()
    }
    return unpivot_columns("sub_program", measures)


def _cell(column_index: int) -> Column:
    return try_element_at("cells", lit(str(column_index)))
