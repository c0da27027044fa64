"""Gold jobs: full builds, single-table refreshes and diagnostic reports for failed checks."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.combine import diff_rows, union_with_label
from casemill.operators.expectations import run_expectations
from casemill.operators.sizes import materialize_if_large
from casemill.plans.gold import acceptance, coverage, facts, mart, reconciliation
from casemill.plans.gold.county_edits import CountyDimension, find_orphaned_facts
from casemill.plans.gold.restatements import RestatedGold, build_monthly_summary
from casemill.plans.gold.star import Sources, build_star
from casemill.session import resolve_output_dir
from casemill.sources.feeds import split_by_arrival_time
from casemill.sources.tables import read_table, read_tables
from casemill.vocabulary import (
    CASELOAD_MEASURES,
    ELIGIBILITY,
    PROCESSING_MEASURES,
    TIMELINESS,
)

LAST_BUILD_AT = "2025-01-10 00:00:00"


def gold_star_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and validate the star schema, publish the agencies that pass, and return a publication summary."""
    gold = acceptance.publish_gold(
        Sources.staged(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return acceptance.summarize_publication(gold)


def restated_gold_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Replay staged loads in arrival order, refreshing Gold after each batch so corrections replace old values."""
    staged = Sources.staged(spark, data_dir)
    restated = RestatedGold(spark, resolve_output_dir(spark, out_dir))
    batches = (
        split_by_arrival_time(df, "loaded_at", increments)
        for df in (staged.eligibility, staged.timeliness)
    )
    for eligibility, timeliness in zip(*batches):
        gold = restated.refresh(Sources(eligibility, timeliness, staged.counties))
    return build_monthly_summary(gold, staged)


def gold_acceptance_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a candidate star schema and count violations per agency, without publishing."""
    _, gate = acceptance.build_and_validate_candidate(
        Sources.staged(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    gate.warn_if_blocked()
    return gate.report


def processing_mart_build_and_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the processing mart separately from trusted Gold and run its data quality tests."""
    tables = mart.build_mart(
        Sources.staged(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir)}/processing_mart",
    )
    return run_expectations(tables, mart.mart_tests())


def mart_gold_comparison(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Count the rows that differ between a freshly built processing mart and trusted Gold, per table.

    If `gold_dir` is omitted, Gold is rebuilt and published. Rows blocked by its quality gate are counted separately.
    """
    sources = Sources.staged(spark, data_dir)
    gold = (
        acceptance.read_gold(spark, gold_dir)
        if gold_dir
        else acceptance.publish_gold(sources, resolve_output_dir(spark))
    )
    return mart.compare_with_gold(
        mart.build_mart(sources, resolve_output_dir(spark)), gold
    )


def gold_dim_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the conformed month dimension, shared by all agencies and both fact tables."""
    return _refresh_table(spark, data_dir, out_dir, "dim_month")


def gold_dim_region(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the region dimension from the county reference table."""
    return _refresh_table(spark, data_dir, out_dir, "dim_region")


def gold_dim_county(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the county dimension, assigning consecutive surrogate keys."""
    return _refresh_table(spark, data_dir, out_dir, "dim_county")


def gold_fact_processing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the processing fact table and the region dimension it references."""
    return _refresh_table(spark, data_dir, out_dir, "fact_processing", "dim_region")


def gold_fact_caseload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the caseload fact table and the county dimension that supplies its surrogate keys."""
    return _refresh_table(spark, data_dir, out_dir, "fact_caseload", "dim_county")


def dim_county_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge pending county changes into the county dimension, preserving existing surrogate keys."""
    dimension = CountyDimension(
        spark, f"{resolve_output_dir(spark, out_dir)}/edited_dim_county"
    )
    dimension.start_from(read_table(spark, data_dir, "county_reference"))
    dimension.apply(read_table(spark, data_dir, "county_changes"))
    return dimension.read()


def orphan_caseload_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the caseload facts that the pending county changes would orphan."""
    return find_orphaned_facts(
        *read_tables(
            spark, data_dir, "eligibility_staged", "county_reference", "county_changes"
        )
    )


def gold_unresolved_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months, regions and counties whose rows would be dropped from Gold."""
    sources = Sources.staged(spark, data_dir)
    return coverage.find_unresolved_members(
        coverage.count_members(sources), sources.counties
    )


def county_crosswalk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each county name maps to exactly one FIPS code and region."""
    return coverage.build_county_crosswalk(
        *read_tables(spark, data_dir, "eligibility_staged", "county_reference")
    )


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a reference county for each unmatched name using fuzzy matching."""
    return coverage.suggest_county_names(
        *read_tables(spark, data_dir, "eligibility_staged", "county_reference")
    )


def caseload_fact_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the caseload facts that fail the duplicate grain, negative measure or age-band checks."""
    return reconciliation.find_caseload_exceptions(
        *read_tables(spark, data_dir, "eligibility_staged", "county_reference")
    )


def silver_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver and Gold row counts and measure totals per agency to detect dropped or duplicated data."""
    eligibility, timeliness, counties = Sources.staged(spark, data_dir)
    governed = timeliness.filter(facts.is_governed_region())
    caseload = facts.build_caseload_facts(eligibility, counties)
    processing = facts.build_processing_facts(timeliness, counties)
    return union_with_label(
        "dataset",
        {
            ELIGIBILITY: reconciliation.compare_totals(
                eligibility, caseload, CASELOAD_MEASURES
            ),
            TIMELINESS: reconciliation.compare_totals(
                governed, processing, PROCESSING_MEASURES
            ),
        },
    )


def silver_gold_grain_reconciliation(
    spark: SparkSession, data_dir: str, built_at: str = LAST_BUILD_AT
) -> DataFrame:
    """Compare Gold as of `built_at` with current Silver at the processing grain and return the mismatches."""
    timeliness, counties = read_tables(
        spark, data_dir, "timeliness_staged", "county_reference"
    )
    gold = facts.build_processing_facts(
        reconciliation.filter_loaded_before(timeliness, built_at), counties
    )
    return reconciliation.find_mismatched_cells(
        timeliness.filter(facts.is_governed_region()), gold
    )


def gold_build_diff(
    spark: SparkSession, data_dir: str, built_at: str = LAST_BUILD_AT
) -> DataFrame:
    """Diff the processing fact table as of `built_at` against a rebuild from the latest loads."""
    timeliness, counties = read_tables(
        spark, data_dir, "timeliness_staged", "county_reference"
    )
    processing = materialize_if_large(
        facts.build_processing_facts(timeliness, counties)
    )
    trusted = facts.with_processing_keys(
        reconciliation.filter_loaded_before(processing, built_at)
    )
    candidate = facts.with_processing_keys(reconciliation.get_latest_loads(processing))
    return diff_rows(trusted, candidate, "trusted_copies", "candidate_copies")


def _refresh_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str, *upstream: str
) -> DataFrame:
    path = f"{resolve_output_dir(spark, out_dir)}/{table}"
    return build_star(Sources.staged(spark, data_dir), path, [*upstream, table])[table]
