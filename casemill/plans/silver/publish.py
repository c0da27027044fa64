"""Bronze-to-Silver pipeline: clean, validate, write the validation report, then publish.

The report is written for every agency before anything is published, and the quality gate uses that
persisted report. Agencies that pass have their Silver rows overwritten; all others keep their existing rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from casemill.functions.logic import map_lookup
from casemill.functions.text import strip
from casemill.operators.combine import union_all
from casemill.operators.conversion import convert_columns
from casemill.operators.joins import spread_join
from casemill.operators.rules import (
    PROFILE,
    RowRule,
    Rule,
    count_violations,
    rule_result,
    rule_results,
    add_status_summary,
)
from casemill.plans.bronze.profiling import backfill_report_months
from casemill.plans.gate import GateResult
from casemill.plans.silver import caseload, sections
from casemill.plans.silver.validation import TOTAL_RECONCILIATION, build_validation
from casemill.schemas import BRONZE, SILVER
from casemill.session import run_concurrently
from casemill.sources.store import VersionedTable, new_release, scratch_copy, write_json
from casemill.sources.tables import read_path, read_tables
from casemill.vocabulary import (
    ELIGIBILITY,
    FAIL,
    PASS,
    TIMELINESS,
    WORKBOOK_KEY,
    require_report_dataset,
)

TYPE_CONVERSION = "TYPE_CONVERSION"

RULE_MESSAGES = {
    "NOT_EMPTY": "No county row is left after cleaning.",
    "WORKBOOK_LAYOUT": "A workbook departs from the report's layout; the part `workbooks` says how.",
    TYPE_CONVERSION: "A count is not whole, or an amount or percentage cannot be read.",
    "COUNTY_NAME_REQUIRED": "A row names no county.",
    "REPORT_MONTH_REQUIRED": "A row has no month of the form YYYY-MM.",
    "REQUIRED_NUMERIC_FIELDS": "Cases, individuals or payments are missing.",
    "NON_NEGATIVE_VALUES": "Cases, individuals or payments are negative.",
    "VALID_REPORTING_ENTITY": "A name is not on the agency's county list.",
    "REQUIRED_FIELDS": "The type, region, month, file or a count is missing.",
    "SOURCE_PERCENT_WARNING": "No percentage is printed, so the counts cannot be held against it.",
    "NON_NEGATIVE_COUNTS": "A count is negative.",
    "COUNT_RELATIONSHIP": "More cases are timely than were disposed.",
    "ZERO_DENOMINATOR": "Cases are timely although none was disposed.",
    "PROCESSING_TYPE": "The type is neither Applications nor Redeterminations.",
    "REGION_WARNING": "A reporting unit is no region. It is published, but will not reach Gold.",
    "PERCENT_RECONCILIATION": "The printed percentage differs from timely over disposed.",
    "GRAIN_UNIQUENESS": "A region is reported more than once for a month and type.",
    TOTAL_RECONCILIATION: "A printed TOTAL is not the sum of its details; the part `totals` says which.",
}


class PublishResult(NamedTuple):
    """The Silver table after a run, and the quality gate result for each agency."""

    rows: DataFrame
    gate: GateResult


def publish_silver(
    spark: SparkSession,
    dataset: str,
    bronze_path: str,
    silver_path: str,
    report_path: str,
    data_dir: str | None = None,
    program: str = "",
    restore_months: bool = False,
) -> PublishResult:
    """Publish a Bronze dataset to Silver. Caseload data requires the correction and county tables in `data_dir`.

    A row with a missing month blocks its agency, unless `restore_months` backfills it from the file name.
    """
    require_report_dataset(dataset)
    bronze_df = read_path(spark, bronze_path, BRONZE[dataset])
    if restore_months:
        bronze_df = backfill_report_months(bronze_df)
    if dataset == TIMELINESS:
        return publish_processing(
            bronze_df, silver_path, report_path, program, bronze_path
        )
    if data_dir is None:
        raise ValueError(
            "Caseload rows need the folder that holds name_corrections and county_reference"
        )
    lookup_dfs = read_tables(spark, data_dir, "name_corrections", "county_reference")
    return publish_caseload(
        bronze_df, *lookup_dfs, silver_path, report_path, bronze_path
    )


def publish_caseload(
    bronze_df: DataFrame,
    corrections_df: DataFrame,
    counties_df: DataFrame,
    silver_path: str,
    report_path: str,
    bronze_path: str | None = None,
) -> PublishResult:
    """Publish caseload rows. The `agencies` report contains the paths, rule results and removed row counts."""
    trimmed_df = caseload.county_rows(bronze_df).withColumns(
        {name: strip(name) for name in ("report_month", "county_name")}
    )
    with scratch_copy(
        convert_columns(
            caseload.correct_names(trimmed_df, corrections_df), caseload.CONVERSIONS
        )
    ) as cleaned_df:
        with new_release(bronze_df.sparkSession, report_path) as release_dir:
            report_df = _write_report(
                _build_caseload_report(bronze_df, cleaned_df, counties_df),
                bronze_path,
                silver_path,
                release_dir,
            )
        return _publish_passing_agencies(
            ELIGIBILITY, cleaned_df, report_df, silver_path
        )


def publish_processing(
    bronze_df: DataFrame,
    silver_path: str,
    report_path: str,
    program: str = "",
    bronze_path: str | None = None,
) -> PublishResult:
    """Publish processing rows.

    The report has four parts: `agencies` with the paths, rule results and warnings, `workbooks` with
    each workbook's layout status, `printed_totals` with every TOTAL row as raw strings, and `totals` with
    each section's TOTAL reconciled against the sum of its detail rows.
    """
    spark = bronze_df.sparkSession
    is_total = col("role") == sections.TOTAL
    classified_df = sections.classify_rows(bronze_df, program).withColumn(
        "printed", when(is_total, struct(*sections.TEXT_COLUMNS))
    )
    with scratch_copy(sections.cast_report_rows(classified_df)) as typed_df:
        details_df = typed_df.filter(col("role") == sections.DETAIL)
        raw_totals_df = typed_df.filter(is_total).select(
            *WORKBOOK_KEY, "row_idx", "reporting_month", "processing_type", "printed.*"
        )
        with new_release(spark, report_path) as release_dir:
            workbooks_df, totals_df, _ = run_concurrently(
                spark,
                lambda: write_json(
                    sections.summarize_workbook_structure(typed_df),
                    f"{release_dir}/workbooks",
                ),
                lambda: write_json(
                    sections.reconcile_totals(typed_df), f"{release_dir}/totals"
                ),
                lambda: write_json(raw_totals_df, f"{release_dir}/printed_totals"),
            )
            report_df = _write_report(
                _build_processing_report(details_df, workbooks_df, totals_df),
                bronze_path,
                silver_path,
                release_dir,
            )
        return _publish_passing_agencies(TIMELINESS, details_df, report_df, silver_path)


def _write_report(
    report_df: DataFrame, bronze_path: str | None, silver_path: str, release_dir: str
) -> DataFrame:
    """Write one self-contained record per agency, including the paths and a message for each violated rule."""

    def add_message(result: Column) -> Column:
        return result.withField(
            "message",
            when(result["failed_rows"] > 0, map_lookup(result["rule"], RULE_MESSAGES)),
        )

    paths = {
        "bronze_path": bronze_path,
        "silver_path": silver_path,
        "report_path": release_dir,
    }
    path_columns = {name: lit(path).cast("string") for name, path in paths.items()}
    return write_json(
        report_df.withColumns(
            {"rules": transform("rules", add_message), **path_columns}
        ),
        f"{release_dir}/agencies",
    )


def _build_caseload_report(
    bronze_df: DataFrame, cleaned_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    prepared_df, rules = build_validation(cleaned_df, counties_df)
    rules = [RowRule(TYPE_CONVERSION, col("error_columns") != ""), *rules]
    removal_counts_df = bronze_df.groupBy("agency_id").agg(*caseload.removal_counts())
    not_empty_violations = when(col("output_rows") == 0, col("input_rows"))
    return _report(
        prepared_df,
        rules,
        removal_counts_df,
        [rule_result("NOT_EMPTY", not_empty_violations)],
    )


def _build_processing_report(
    details_df: DataFrame, workbooks_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    prepared_df, rules = build_validation(details_df)
    # The reported totals are available here, so evaluate TOTAL_RECONCILIATION on them instead of on the detail rows.
    rules = [
        RowRule(TYPE_CONVERSION, col("conversion_error")),
        *(r for r in rules if r.name != TOTAL_RECONCILIATION),
    ]
    structure_df = (
        union_all(workbooks_df, totals_df)
        .groupBy("agency_id")
        .agg(
            count("status").alias("workbooks"),
            count_if(col("status") != sections.OK).alias("faulty_workbooks"),
            count_if(col("outcome") == "MISMATCH").alias("mismatched_totals"),
        )
    )
    structure_results = [
        rule_result("WORKBOOK_LAYOUT", col("faulty_workbooks")),
        rule_result(TOTAL_RECONCILIATION, col("mismatched_totals"), PROFILE),
    ]
    return _report(prepared_df, rules, structure_df, structure_results)


def _report(
    df: DataFrame,
    rules: list[Rule],
    structure_df: DataFrame,
    structure_results: list[Column],
) -> DataFrame:
    """Build one report row per agency in `structure_df`, including agencies with no rows left to validate."""
    return add_status_summary(
        structure_df.join(
            count_violations(df, rules, ["agency_id"]), "agency_id", "left"
        ).select(
            "agency_id",
            struct(*structure_df.drop("agency_id").columns).alias("structure"),
            zeroifnull("row_count").alias("row_count"),
            concat(array(*structure_results), rule_results(rules)).alias("rules"),
        )
    )


def _publish_passing_agencies(
    dataset: str, df: DataFrame, report_df: DataFrame, silver_path: str
) -> PublishResult:
    table = VersionedTable(
        df.sparkSession, silver_path, SILVER[dataset], bucket_by=["agency_id"]
    )
    passed_df, blocked_df = (
        report_df.filter(col("status") == status).select("agency_id")
        for status in (PASS, FAIL)
    )
    updates_df = spread_join(
        df.select(*table.schema.names), passed_df, ["agency_id"], "left_semi"
    )
    table.merge(
        passed_df,
        lambda existing_df, _: updates_df.unionByName(
            spread_join(existing_df, passed_df, ["agency_id"], "left_anti")
        ),
    )
    return PublishResult(
        table.read(), GateResult(f"{dataset} Silver", report_df, blocked_df)
    )
