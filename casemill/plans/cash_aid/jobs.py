"""Cash-aid jobs. Each extracts the archived workbooks to a landing directory and reads them from there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemill.operators.combine import union_with_label
from casemill.plans.bronze.ingest import replay_archived_files
from casemill.plans.cash_aid.enrollment import (
    compare_with_food_benefits,
    publish_cash_aid,
)
from casemill.plans.cash_aid.sheets import ingest_cash_aid
from casemill.session import resolve_output_dir
from casemill.sources.landing import XLSX
from casemill.sources.tables import read_table, read_tables
from casemill.vocabulary import CASH_AID


def cash_aid_sheet_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the county rows of the cash-aid workbooks, reporting rejected files and skipped rows."""
    archive, counties = read_tables(
        spark, data_dir, "cash_aid_workbooks", "county_reference"
    )
    workbooks = replay_archived_files(
        archive.withColumn("dataset", lit(CASH_AID)), XLSX, CASH_AID
    )
    return ingest_cash_aid(
        workbooks, counties, resolve_output_dir(spark, out_dir)
    ).enrollment


def cash_aid_enrollment_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the cash-aid workbooks and publish the county summary and the monthly trend by sub-program."""
    out_dir = resolve_output_dir(spark, out_dir)
    counties = read_table(spark, data_dir, "county_reference")
    published = publish_cash_aid(
        cash_aid_sheet_ingest(spark, data_dir, out_dir),
        counties,
        f"{out_dir}/cash_aid_reports",
    )
    return union_with_label(
        "report",
        {
            "county_summary": published.county_summary,
            "monthly_trend": published.monthly_trend,
        },
    )


def cross_program_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each county and month has cases in cash aid, food benefits, both or neither."""
    enrollment = cash_aid_sheet_ingest(spark, data_dir, out_dir)
    return compare_with_food_benefits(
        enrollment,
        *read_tables(spark, data_dir, "eligibility_staged", "county_reference"),
    )
