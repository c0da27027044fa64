"""Silver jobs: publishing of both datasets, the individual pipeline steps, and history table maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.combine import union_with_label
from casemill.operators.conversion import count_conversion_outcomes, convert_columns
from casemill.plans.silver import caseload, sections, validation, warehouse
from casemill.plans.silver.corrections import trace_correction_chains
from casemill.plans.silver.history import CaseloadHistory, ProcessingHistory
from casemill.plans.silver.publish import PublishResult, publish_silver
from casemill.session import run_concurrently, resolve_output_dir
from casemill.sources.feeds import split_by_arrival_time
from casemill.sources.store import write_report
from casemill.sources.tables import read_table, read_tables, resolve_table_path
from casemill.vocabulary import ELIGIBILITY, REPORT_DATASETS, TIMELINESS


def silver_eligibility_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and validate Bronze caseload rows, and publish them for agencies that pass the quality gate."""
    return _publish_dataset(
        spark, ELIGIBILITY, data_dir, resolve_output_dir(spark, out_dir)
    ).rows


def silver_timeliness_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and validate processing report rows, and publish them for agencies that pass the quality gate."""
    return _publish_dataset(
        spark, TIMELINESS, data_dir, resolve_output_dir(spark, out_dir)
    ).rows


def silver_gate_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both datasets and return the quality gate results per dataset, agency and rule."""
    out_dir = resolve_output_dir(spark, out_dir)
    results = run_concurrently(
        spark,
        *(
            partial(_publish_dataset, spark, name, data_dir, out_dir)
            for name in REPORT_DATASETS
        ),
    )
    reports = (
        validation.explode_rule_results(result.gate.report) for result in results
    )
    return union_with_label("dataset", dict(zip(REPORT_DATASETS, reports)))


def eligibility_structure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning removes from each caseload workbook."""
    return caseload.summarize_structure(
        read_table(spark, data_dir, "eligibility_bronze")
    )


def eligibility_standardized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze caseload rows with text normalized and name corrections applied."""
    return caseload.standardize(
        *read_tables(spark, data_dir, "eligibility_bronze", "name_corrections")
    )


def eligibility_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast Bronze caseload measures to numeric types, listing each row's columns with conversion errors."""
    bronze_df = read_table(spark, data_dir, "eligibility_bronze")
    return convert_columns(
        bronze_df.drop("report_month", "county_name"), caseload.CONVERSIONS
    )


def conversion_failure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count caseload values per agency and column by conversion outcome: converted, blank, lost or error."""
    return count_conversion_outcomes(
        read_table(spark, data_dir, "eligibility_bronze"),
        caseload.CONVERSIONS,
        ["agency_id"],
    )


def state_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each caseload sheet's State Total with the rows above it."""
    return caseload.reconcile_state_totals(
        read_table(spark, data_dir, "eligibility_bronze")
    )


def lenient_caseload_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the parseable caseload data for counties in the reference table, bypassing the quality gate."""
    return caseload.clean_leniently(
        *read_tables(spark, data_dir, "eligibility_bronze", "county_reference")
    )


def timeliness_workbook_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout status of each processing report: OK or the first error found."""
    return sections.summarize_workbook_structure(
        _read_classified_reports(spark, data_dir)
    )


def timeliness_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detail rows of processing reports as strings."""
    return sections.detail_rows(_read_classified_reports(spark, data_dir))


def timeliness_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detail rows of processing reports, with counts and rates cast to numeric types."""
    return sections.cast_report_rows(timeliness_detail_rows(spark, data_dir))


def timeliness_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report section's TOTAL with the sum of its detail rows."""
    return sections.reconcile_totals(
        sections.cast_report_rows(_read_classified_reports(spark, data_dir))
    )


def eligibility_validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count caseload rule violations per agency and write the result as a JSON report."""
    summary_df = validation.build_validation(
        *read_tables(spark, data_dir, "eligibility_staged", "county_reference")
    ).summary()
    return validation.explode_rule_results(
        write_report(
            summary_df, f"{resolve_output_dir(spark, out_dir)}/eligibility_validation"
        )
    )


def timeliness_validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count processing rule violations per agency and write the result as a JSON report."""
    summary_df = validation.build_validation(
        read_table(spark, data_dir, "timeliness_staged")
    ).summary()
    return validation.explode_rule_results(
        write_report(
            summary_df, f"{resolve_output_dir(spark, out_dir)}/timeliness_validation"
        )
    )


def validation_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation status per agency and staged table, based on each table's actual schema."""
    counties_df = read_table(spark, data_dir, "county_reference")
    staged_dfs = {
        name: spark.read.parquet(resolve_table_path(spark, data_dir, f"{name}_staged"))
        for name in REPORT_DATASETS
    }
    summaries = {
        name: validation.build_validation(df, counties_df).summary()
        for name, df in staged_dfs.items()
    }
    return union_with_label("dataset", summaries).drop("rules")


def eligibility_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine caseload rows that violate a rule, and return them for remediation."""
    staged_df, counties_df = read_tables(
        spark, data_dir, "eligibility_staged", "county_reference"
    )
    return validation.quarantine(
        staged_df,
        f"{resolve_output_dir(spark, out_dir)}/eligibility_quarantine",
        counties_df,
    ).select(
        "agency_id",
        "source_file",
        "loaded_at",
        "report_month",
        "county_name",
        "case_count",
        "eligible_individual_count",
        "total_payments",
        "failed_rules",
    )


def timeliness_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine processing rows that violate a blocking rule, and return them for remediation."""
    staged_df = read_table(spark, data_dir, "timeliness_staged")
    return validation.quarantine(
        staged_df, f"{resolve_output_dir(spark, out_dir)}/timeliness_quarantine"
    ).select(
        "agency_id",
        "source_file",
        "loaded_at",
        *validation.REPORT_GRAIN,
        "disposed_count",
        "timely_count",
        "source_percent",
        "failed_rules",
    )


def name_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name corrections transitively to detect incomplete chains and cycles."""
    return trace_correction_chains(
        *read_tables(spark, data_dir, "name_corrections", "county_reference")
    )


def warehouse_typed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new staged files into the warehouse tables and return control totals for all loaded data."""
    warehouse_dir = resolve_output_dir(spark, out_dir)

    def load_dataset(dataset: str) -> DataFrame:
        staged_path = resolve_table_path(spark, data_dir, f"{dataset}_staged")
        return warehouse.compute_control_totals(
            warehouse.load_staged_files(spark, dataset, staged_path, warehouse_dir),
            dataset,
        )

    control_totals = run_concurrently(
        spark, *(partial(load_dataset, dataset) for dataset in REPORT_DATASETS)
    )
    return union_with_label("dataset", dict(zip(REPORT_DATASETS, control_totals)))


def eligibility_batch_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert Bronze caseload rows that pass the quality gate into the county-month history table."""
    out_dir = resolve_output_dir(spark, out_dir)
    history = CaseloadHistory(spark, f"{out_dir}/eligibility_history")
    batch_df, _ = run_concurrently(
        spark,
        lambda: silver_eligibility_publish(spark, data_dir, out_dir),
        lambda: history.start_from(read_table(spark, data_dir, "eligibility_staged")),
    )
    history.upsert(batch_df)
    return history.read()


def timeliness_month_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Apply staged processing loads in arrival order, each overwriting all rows for its agency and month."""
    history = ProcessingHistory(
        spark, f"{resolve_output_dir(spark, out_dir)}/timeliness_history"
    )
    for batch_df in split_by_arrival_time(
        read_table(spark, data_dir, "timeliness_staged"), "loaded_at", num_batches
    ):
        history.apply(batch_df)
    return history.read()


def _publish_dataset(
    spark: SparkSession, dataset: str, data_dir: str, out_dir: str
) -> PublishResult:
    bronze_path = resolve_table_path(spark, data_dir, f"{dataset}_bronze")
    silver_path = f"{out_dir}/{dataset}_silver"
    report_path = f"{out_dir}/{dataset}_report"
    result = publish_silver(
        spark, dataset, bronze_path, silver_path, report_path, data_dir
    )
    result.gate.warn_if_blocked()
    return result


def _read_classified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return sections.classify_rows(read_table(spark, data_dir, "timeliness_bronze"))
