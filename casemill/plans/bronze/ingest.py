"""Ingest a landing folder into Bronze tables and report the rejected files."""

from collections.abc import Collection
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, isnotnull

from casemill.functions.logic import first_matching_label
from casemill.operators.combine import union_all
from casemill.plans.bronze import sheets
from casemill.plans.bronze.grids import extract_workbook_lines
from casemill.schemas import BRONZE, INT, LONG, TEXT, build_schema
from casemill.session import resolve_output_dir
from casemill.sources.landing import (
    CSV,
    XLS,
    XLSX,
    is_ingestible_file,
    read_landing_folder,
    restore_landing_folder,
)
from casemill.sources.store import VersionedTable, scratch_copy, write_report
from casemill.sources.tables import read_table
from casemill.sources.workbooks import UNREADABLE, extract_sheet_cells
from casemill.vocabulary import require_report_dataset

ALL_FORMATS = (CSV, XLS, XLSX)

_CELL_COLUMNS = {
    "file_id": LONG,
    "agency_id": LONG,
    "report_month": TEXT,
    "sheet_name": TEXT,
    "row_idx": INT,
    "col_idx": INT,
    "cell_text": TEXT,
}
WORKBOOK_CELLS_SCHEMA = build_schema(**_CELL_COLUMNS, required=_CELL_COLUMNS)


class IngestResult(NamedTuple):
    """The persisted Bronze rows and report of rejected files."""

    rows: DataFrame
    rejected: DataFrame


def get_bronze_table(
    spark: SparkSession, bronze_dir: str, dataset: str
) -> VersionedTable:
    require_report_dataset(dataset)
    return VersionedTable(
        spark,
        f"{bronze_dir}/{dataset}_bronze",
        BRONZE[dataset],
        month_column="report_month",
    )


def read_archived_sheets(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    """Read the CSV files of the given datasets from the `landed_files` table."""
    return read_table(spark, data_dir, "landed_files").filter(
        col("dataset").isin(*datasets) & is_ingestible_file(CSV)
    )


def replay_archived_files(
    archive: DataFrame, extension: str, dataset: str | None = None
) -> DataFrame:
    """Restore the archived files of one format to a new landing folder and read them back."""
    spark = archive.sparkSession
    landing_dir = resolve_output_dir(archive.sparkSession)
    restore_landing_folder(
        archive.filter(is_ingestible_file(extension)),
        landing_dir,
        [dataset] if dataset else [],
    )
    return read_landing_folder(spark, landing_dir, dataset)


def decode_content(files: DataFrame) -> DataFrame:
    """Cast each file's `content` to a string, and set `rejection` if it is not valid UTF-8."""
    text = col("content").cast("string")
    return files.withColumns(
        {
            "rejection": first_matching_label({UNREADABLE: ~is_valid_utf8(text)}),
            "content": text,
        }
    )


def ingest_folder(
    spark: SparkSession,
    dataset: str,
    landing_dir: str,
    bronze_dir: str,
    formats: Collection[str] = ALL_FORMATS,
    program: str = "",
) -> IngestResult:
    """Rebuild a dataset's Bronze table from its landing folder. Lock files and other formats are skipped."""
    require_report_dataset(dataset)
    files = read_landing_folder(
        spark, landing_dir, dataset, is_ingestible_file(*formats)
    )
    return ingest_sheets(files, dataset, bronze_dir, formats, program)


def ingest_sheets(
    files: DataFrame,
    dataset: str,
    bronze_dir: str,
    formats: Collection[str] = ALL_FORMATS,
    program: str = "",
) -> IngestResult:
    """Rebuild a dataset's Bronze table from its files of the given formats."""
    if not formats or not set(formats) <= set(ALL_FORMATS):
        raise ValueError(
            f"Expected some of the formats {', '.join(ALL_FORMATS)}, got {formats!r}"
        )
    table = get_bronze_table(files.sparkSession, bronze_dir, dataset)
    files = files.filter(col("dataset") == dataset)
    with ExitStack() as stack:
        line_dfs = []
        if CSV in formats:
            csv_files = decode_content(files.filter(is_ingestible_file(CSV)))
            line_dfs.append(
                stack.enter_context(
                    scratch_copy(sheets.parse_sheet_lines(csv_files, program))
                )
            )
        if excel_formats := [extension for extension in formats if extension != CSV]:
            with scratch_copy(
                extract_sheet_cells(
                    sheets.validate_file_metadata(
                        files.filter(is_ingestible_file(*excel_formats))
                    ),
                    program,
                )
            ) as cells:
                line_dfs.append(
                    stack.enter_context(
                        scratch_copy(extract_workbook_lines(cells, program))
                    )
                )
        rejected = write_report(
            union_all(*map(sheets.rejected_files, line_dfs)),
            f"{bronze_dir}/{dataset}_rejected",
        )
        return IngestResult(
            table.overwrite(
                union_all(*(sheets.bronze_rows(df, dataset) for df in line_dfs))
            ),
            rejected,
        )


def ingest_workbook_cells(workbooks: DataFrame, bronze_dir: str) -> IngestResult:
    """Rebuild the Bronze table that stores every cell of each workbook's data sheet with its row and column index."""
    table = VersionedTable(
        workbooks.sparkSession,
        f"{bronze_dir}/workbook_cells",
        WORKBOOK_CELLS_SCHEMA,
        "report_month",
    )
    with scratch_copy(
        extract_sheet_cells(sheets.validate_file_metadata(workbooks))
    ) as cells:
        rejected = write_report(
            sheets.rejected_files(cells), f"{bronze_dir}/workbook_cells_rejected"
        )
        return IngestResult(
            table.overwrite(cells.filter(isnotnull("row_idx")).select(*_CELL_COLUMNS)),
            rejected,
        )
