"""Bronze jobs. Ingestion jobs extract archived files to a landing directory and read them from there."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.combine import union_with_label
from casemill.operators.profile import profile_text_columns
from casemill.plans.bronze import county_lists, ingest, inspection, profiling, sheets
from casemill.session import resolve_output_dir
from casemill.sources.landing import CSV, XLS, XLSX
from casemill.sources.store import write_report
from casemill.sources.tables import read_table, read_tables
from casemill.vocabulary import COUNTY_LIST, ELIGIBILITY, REPORT_DATASETS, TIMELINESS


def bronze_eligibility_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load caseload sheets into Bronze, dropping titles and footers and leaving values unchanged."""
    files = _read_landed_sheets(spark, data_dir, ELIGIBILITY)
    return ingest.ingest_sheets(
        files, ELIGIBILITY, resolve_output_dir(spark, out_dir), [CSV]
    ).rows


def bronze_timeliness_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load processing reports into Bronze as raw cell grids with their source row index."""
    files = _read_landed_sheets(spark, data_dir, TIMELINESS)
    return ingest.ingest_sheets(
        files, TIMELINESS, resolve_output_dir(spark, out_dir), [CSV]
    ).rows


def excel_workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the data sheet of each .xlsx workbook into Bronze, one row per cell."""
    workbooks = ingest.replay_archived_files(
        read_table(spark, data_dir, "excel_workbooks"), XLSX
    )
    return ingest.ingest_workbook_cells(
        workbooks, resolve_output_dir(spark, out_dir)
    ).rows


def excel_timeliness_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load Excel processing reports into Bronze using the same grid schema as the CSV reports."""
    workbooks = read_table(spark, data_dir, "excel_workbooks")
    return ingest.ingest_sheets(
        workbooks, TIMELINESS, resolve_output_dir(spark, out_dir), [XLS, XLSX]
    ).rows


def rejected_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets that ingestion would reject and why, so that they can be requested again."""
    return sheets.rejected_files(
        sheets.parse_sheet_lines(
            ingest.read_archived_sheets(spark, data_dir, *REPORT_DATASETS)
        )
    )


def county_reference_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered county lists, publishing valid records and quarantining the rest for review."""
    files = _read_landed_sheets(spark, data_dir, COUNTY_LIST)
    return county_lists.load_county_lists(
        ingest.decode_content(files), resolve_output_dir(spark, out_dir)
    )


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its report month, whether it is readable and whether it is a duplicate."""
    return inspection.build_file_inventory(read_table(spark, data_dir, "landed_files"))


def header_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find caseload sheets whose columns differ from the standard layout."""
    return inspection.detect_header_drift(
        ingest.read_archived_sheets(spark, data_dir, ELIGIBILITY)
    )


def workbook_kind_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect processing reports by keyword and flag files that landed in the wrong folder."""
    return inspection.detect_report_type(read_table(spark, data_dir, "landed_files"))


def report_month_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the month in each report's file name with the months in the sheet content."""
    return inspection.crosscheck_months(
        ingest.read_archived_sheets(spark, data_dir, *REPORT_DATASETS)
    )


def report_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing Bronze report months from file names and summarize them per workbook."""
    bronze_tables = {
        dataset: read_table(spark, data_dir, f"{dataset}_bronze")
        for dataset in REPORT_DATASETS
    }
    return union_with_label(
        "dataset",
        {
            dataset: profiling.summarize_month_sources(df)
            for dataset, df in bronze_tables.items()
        },
    )


def reporting_entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the names on caseload sheets as counties, non-geographic entities, unrecognized or missing."""
    return profiling.classify_reporting_entities(
        *read_tables(spark, data_dir, "eligibility_bronze", "county_reference")
    )


def bronze_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every text column of the Bronze tables and write the result as a report."""
    table_names = [f"{dataset}_bronze" for dataset in REPORT_DATASETS]
    profile = union_with_label(
        "table_name",
        {
            name: profile_text_columns(read_table(spark, data_dir, name))
            for name in table_names
        },
    )
    return write_report(profile, f"{resolve_output_dir(spark, out_dir)}/bronze_profile")


def _read_landed_sheets(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return ingest.replay_archived_files(
        ingest.read_archived_sheets(spark, data_dir, dataset), CSV, dataset
    )
