"""Parse the text of delivered sheets into Bronze rows.

Files are first split into *lines*: one row per raw CSV record to be loaded into Bronze. A file
with no such records produces a single line with a null `row_idx` and its `rejection`, if any.
Both the Bronze rows and the per-file ingestion status are derived from these lines, so each
file is split only once. None of these transformations requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    ifnull,
    isnull,
    lit,
    nullifzero,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from casemill.functions import csv_text
from casemill.functions.logic import first_matching_label
from casemill.functions.months import month_in_file_name
from casemill.functions.text import collapse_space
from casemill.sources.landing import NO_AGENCY
from casemill.vocabulary import (
    ELIGIBILITY,
    REPORT_CELL_COLUMNS,
    SHEET_COLUMNS,
    sheet_headers,
)

FILE_COLUMNS = ("file_id", "agency_id", "dataset", "file_name", "report_month")

# A caseload sheet has a title above its header row and footnotes below its State Total row.
HEADER_ROW = 1
STATE_TOTAL_LABEL = "State Total"

NO_MONTH = "NO_MONTH"
NO_HEADER = "NO_HEADER"
NO_STATE_TOTAL = "NO_STATE_TOTAL"
NO_RECORDS = "NO_RECORDS"


def normalize_header_cells(record: Column) -> Column:
    """Split a raw header record into cells and normalize their whitespace, including line breaks."""
    return transform(csv_text.cells(record), collapse_space)


def validate_file_metadata(files: DataFrame) -> DataFrame:
    """Add `report_month` from the file name, and a `rejection` reason if the month or agency is missing."""
    rejection_reason = first_matching_label(
        {NO_AGENCY: isnull("agency_id"), NO_MONTH: isnull("report_month")}
    )
    with_month = files.withColumn("report_month", month_in_file_name("file_name"))
    return with_month.withColumn(
        "rejection",
        (
            coalesce("rejection", rejection_reason)
            if "rejection" in files.columns
            else rejection_reason
        ),
    )


def first_data_row() -> Column:
    return when(col("dataset") == ELIGIBILITY, HEADER_ROW + 1).otherwise(0)


def layout_rejection_conditions(
    row_count: Column, data_end: Column
) -> dict[str, Column]:
    """Map rejection reasons to conditions for a sheet of `row_count` rows whose data ends at row `data_end` (1-based)."""
    return {
        NO_HEADER: row_count < first_data_row(),
        NO_RECORDS: row_count == 0,
        NO_STATE_TOTAL: data_end == 0,
    }


def parse_sheet_lines(files: DataFrame, program: str = "") -> DataFrame:
    """Split each file's CSV `content` into lines, preserving any existing `rejection`.

    Caseload sheets yield the lines after the header through State Total, along with their column
    `positions`, since column order can vary. Processing reports yield all of their lines.
    """
    start = first_data_row()
    end = col("end")
    row_count = zeroifnull(array_size("records"))
    data_records = when(isnull("rejection"), F.slice("records", start + 1, end - start))
    return (
        _with_column_positions(
            validate_file_metadata(files).withColumn(
                "records", csv_text.records("content")
            ),
            program,
        )
        .withColumn("end", _data_end_position())
        .withColumn(
            "rejection",
            coalesce(
                "rejection",
                first_matching_label(layout_rejection_conditions(row_count, end)),
            ),
        )
        .select(
            *FILE_COLUMNS,
            "rejection",
            "positions",
            posexplode_outer(data_records).alias("row_idx", "record"),
        )
        .withColumn("row_idx", col("row_idx") + start)
    )


def bronze_rows(lines: DataFrame, dataset: str) -> DataFrame:
    """Convert lines to Bronze rows with raw cell values. Workbook lines already have ordered `cells`.

    Caseload rows have the ten standard columns, with null for empty or missing cells. Processing
    rows have their first four cells, with an empty string for empty or missing cells.
    """
    positions = {column: index for index, column in enumerate(SHEET_COLUMNS)}
    lines = lines.filter(col("row_idx").isNotNull())
    if "cells" not in lines.columns:
        lines, positions = lines.withColumn("cells", csv_text.cells("record")), col(
            "positions"
        )
    if dataset == ELIGIBILITY:
        cells = {
            column: csv_text.get_cell("cells", positions[column])
            for column in SHEET_COLUMNS
        }
    else:
        cells = {
            name: ifnull(get("cells", index), lit(""))
            for index, name in enumerate(REPORT_CELL_COLUMNS)
        }
    return lines.select(
        "agency_id",
        col("file_name").alias("source_file"),
        "row_idx",
        "report_month",
        *(cell.alias(name) for name, cell in cells.items()),
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Return each rejected file with its `rejection` reason."""
    # A predicate on `rejection` alone would be pushed below the split and re-evaluate it for each reference.
    return lines.filter(when(isnull("row_idx"), col("rejection")).isNotNull()).select(
        *FILE_COLUMNS, "rejection"
    )


def _with_column_positions(sheets: DataFrame, program: str) -> DataFrame:
    """Add the `positions` of the standard columns in a caseload sheet's header, with null for missing columns."""
    header = when(
        col("dataset") == ELIGIBILITY,
        normalize_header_cells(get("records", HEADER_ROW)),
    )
    positions = (
        (nullifzero(array_position("header", header_text)) - 1)
        .cast("int")
        .alias(column)
        for header_text, column in sheet_headers(program).items()
    )
    return sheets.withColumn("header", header).withColumn(
        "positions", struct(*positions)
    )


def _data_end_position() -> Column:
    """Return the 1-based position of State Total (0 if missing), or the record count if there is no county column."""
    county_position = col("positions.county_name")

    def is_state_total(record: Column, index: Column) -> Column:
        county = get(csv_text.cells(record), county_position)
        # Run the cheap substring check first to avoid splitting most records into cells.
        return (
            (index > HEADER_ROW)
            & record.contains(STATE_TOTAL_LABEL)
            & county.startswith(STATE_TOTAL_LABEL)
        )

    state_total_position = array_position(
        transform("records", is_state_total), True
    ).cast("int")
    return when(county_position.isNull(), array_size("records")).otherwise(
        state_total_position
    )
