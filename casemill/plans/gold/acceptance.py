"""Acceptance checks that validate a candidate star schema before it is published as trusted Gold."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from casemill.functions.logic import unpivot_columns, verdict
from casemill.functions.months import is_valid_month
from casemill.functions.ratios import money_total
from casemill.operators.combine import union_with_label, union_all
from casemill.operators.expectations import (
    assert_expectations,
    not_null,
    expect_relationship,
    unique,
)
from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.plans.gate import GateResult
from casemill.plans.gold import facts
from casemill.plans.gold.coverage import (
    count_members,
    get_reported_months,
    find_unresolved_members,
)
from casemill.plans.gold.star import Sources, Star, build_star, read_star, publish_star
from casemill.session import run_concurrently
from casemill.sources.store import get_current_release_path, write_report
from casemill.vocabulary import (
    COMBINED_REGION_KEY,
    ELIGIBILITY,
    FAIL,
    PROCESSING_ROWS_PER_MONTH,
    PROCESSING_TYPES,
)

_RESULTS_SCHEMA = "agency_id long, check_name string, violations long, status string"

# In addition to the month, each fact table references either a region or a county.
_GEOGRAPHY_KEYS = {
    "fact_processing": ("agency_id", "region_key"),
    "fact_caseload": ("county_key",),
}


class TrustedGold(NamedTuple):
    """The published tables and per-agency gate results. `members` holds Silver member counts, for new builds only."""

    star: Star
    gate: GateResult
    members: DataFrame | None = None


def publish_gold(sources: Sources, gold_dir: str) -> TrustedGold:
    """Build a `candidate` star schema, write its `acceptance` results, and publish passing agencies to `trusted`."""
    member_counts = count_members(sources)
    candidate, gate = build_and_validate_candidate(sources, gold_dir, member_counts)
    accepted_star = exclude_blocked_agencies(candidate, gate)
    return TrustedGold(
        publish_star(
            sources.counties.sparkSession, accepted_star, trusted_path(gold_dir)
        ),
        gate,
        member_counts,
    )


def read_gold(spark: SparkSession, gold_dir: str) -> TrustedGold:
    """Read the tables and acceptance results last written by `publish_gold`."""
    results = spark.read.schema(_RESULTS_SCHEMA).json(
        get_current_release_path(spark, f"{gold_dir}/acceptance")
    )
    return TrustedGold(
        read_star(spark, trusted_path(gold_dir)), _build_gate_result(results)
    )


def trusted_path(gold_dir: str) -> str:
    return f"{gold_dir}/trusted"


def exclude_blocked_agencies(star: Star, gate: GateResult) -> Star:
    blocked = materialize_if_large(gate.blocked)
    return {
        name: (
            spread_join(df, blocked, ["agency_id"], "left_anti")
            if "agency_id" in df.columns
            else df
        )
        for name, df in star.items()
    }


def build_and_validate_candidate(
    sources: Sources, gold_dir: str, member_counts: DataFrame | None = None
) -> tuple[Star, GateResult]:
    """Build a `candidate` star schema, validate each agency, and write the results and the `count_unresolved_facts` report.

    Any other key violation indicates a build bug and raises. `member_counts` is computed from the sources if omitted.
    """
    member_counts = count_members(sources) if member_counts is None else member_counts
    star = build_star(
        sources, f"{gold_dir}/candidate", months=get_reported_months(member_counts)
    )
    keys = count_fact_keys(star)
    report, *_ = run_concurrently(
        sources.counties.sparkSession,
        lambda: write_report(
            run_acceptance_checks(star, member_counts, sources.counties),
            f"{gold_dir}/acceptance",
        ),
        lambda: write_report(
            count_unresolved_facts(star, keys), f"{gold_dir}/acceptance_unresolved"
        ),
        lambda: assert_key_integrity(star, keys),
    )
    return star, _build_gate_result(report)


def count_fact_keys(star: Star) -> Star:
    """Count the rows (`fact_rows`) per foreign key value, scanning each fact table once.

    Each output row counts either a month key or a geography key, with nulls in the other key's columns.
    """

    def count_by_key(fact: DataFrame, geography_key: Sequence[str]) -> DataFrame:
        grouped = fact.groupingSets(
            [geography_key, ["month_key"]], *geography_key, "month_key"
        )
        return materialize_if_large(grouped.agg(F.count("*").alias("fact_rows")))

    return {
        name: count_by_key(star[name], geography_key)
        for name, geography_key in _GEOGRAPHY_KEYS.items()
    }


def count_unresolved_facts(star: Star, keys: Star) -> DataFrame:
    """Count combined-region facts for each agency that has no county list and therefore no `dim_region` rows."""
    combined_region_counts = (
        keys["fact_processing"]
        .filter(col("region_key") == COMBINED_REGION_KEY)
        .drop("month_key")
    )
    return combined_region_counts.join(
        star["dim_region"], ["agency_id", "region_key"], "left_anti"
    )


def run_acceptance_checks(
    star: Star, member_counts: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return the `violations` and `status` of each check for every agency with member counts or reference counties."""
    metrics = union_all(
        _county_stats(star["dim_county"]),
        _processing_stats(star["fact_processing"]),
        _caseload_stats(star["fact_caseload"]),
        _silver_stats(member_counts),
        find_unresolved_members(member_counts, counties).select(
            "agency_id", lit(1).alias("unresolved")
        ),
    )

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name))

    violations = {
        "DUPLICATE_FIPS": sum_or_zero("repeated_codes"),
        "NULL_COUNTY_KEYS": sum_or_zero("incomplete_counties"),
        "UNRESOLVED_MEMBERS": sum_or_zero("unresolved"),
        "PROCESSING_GRAIN": sum_or_zero("repeated_processing"),
        "CASELOAD_GRAIN": sum_or_zero("repeated_caseload"),
        "PROCESSING_TYPE": sum_or_zero("unknown_types"),
        "PROCESSING_COUNTS": sum_or_zero("impossible_counts"),
        "NEGATIVE_MEASURES": sum_or_zero("negative_measures"),
        "AGE_BANDS": sum_or_zero("age_mismatches"),
        "PROCESSING_POPULATION": F.abs(
            sum_or_zero("processing_rows")
            - PROCESSING_ROWS_PER_MONTH * sum_or_zero("months")
        ),
        "CASELOAD_POPULATION": F.abs(
            sum_or_zero("caseload_rows")
            - sum_or_zero("county_rows") * sum_or_zero("months")
        ),
        "CASELOAD_RECONCILIATION": F.abs(
            sum_or_zero("caseload_rows") - sum_or_zero("staged_rows")
        ),
    }
    return (
        metrics.groupBy("agency_id")
        .agg(
            unpivot_columns(
                "check_name",
                {name: {"violations": count} for name, count in violations.items()},
            )
        )
        .withColumn("status", verdict(col("violations") > 0))
    )


def assert_key_integrity(star: Star, keys: Star | None = None) -> None:
    """Assert that dimension keys are unique and non-null and that foreign keys resolve. `keys` is computed if omitted.

    An agency without a county list has no `dim_region` rows, yet may still report on the combined region.
    That is a source data issue rather than a build bug, so it fails the agency's acceptance checks instead.
    """
    agency_key = ["agency_id"]
    keys = keys or count_fact_keys(star)
    reported_regions = keys["fact_processing"].select(*agency_key, "region_key")
    regions_to_check = reported_regions.join(
        star["dim_region"].select(*agency_key).distinct(), agency_key
    )
    assert_expectations(
        {**star, **keys, "reported_regions": regions_to_check},
        [
            not_null("dim_month", "month_key"),
            unique("dim_month", "month_key"),
            not_null("dim_region", "region_key"),
            unique("dim_region", "region_key", agency_key),
            unique("dim_region", "region_code", agency_key),
            not_null("dim_county", "county_key"),
            unique("dim_county", "county_key"),
            expect_relationship("dim_county", "region_key", "dim_region", agency_key),
            expect_relationship(
                "reported_regions", "region_key", "dim_region", agency_key
            ),
            expect_relationship(
                "fact_processing", "month_key", "dim_month", counted_in="fact_rows"
            ),
            expect_relationship(
                "fact_caseload", "county_key", "dim_county", counted_in="fact_rows"
            ),
            expect_relationship(
                "fact_caseload", "month_key", "dim_month", counted_in="fact_rows"
            ),
        ],
    )


def summarize_publication(gold: TrustedGold) -> DataFrame:
    """Return each agency's number of failed checks and its row counts and totals in trusted Gold."""
    tables = {
        "region_rows": gold.star["dim_region"].select("agency_id"),
        "county_rows": gold.star["dim_county"].select("agency_id"),
        "processing_rows": gold.star["fact_processing"].select(
            "agency_id", "disposed_count"
        ),
        "caseload_rows": gold.star["fact_caseload"].select(
            "agency_id", "total_payments"
        ),
    }
    failed_count = count_if(col("status") == FAIL)
    return (
        union_all(
            gold.gate.report.select("agency_id", "status"),
            union_with_label("counted_as", tables),
        )
        .groupBy("agency_id")
        .agg(
            failed_count.alias("failed_checks"),
            (failed_count == 0).alias("published"),
            *(count_if(col("counted_as") == name).alias(name) for name in tables),
            F.sum("disposed_count").alias("total_disposed"),
            money_total("total_payments").alias("total_payments"),
        )
    )


def _build_gate_result(results: DataFrame) -> GateResult:
    return GateResult(
        "Gold",
        results,
        results.filter(col("status") == FAIL).select("agency_id").distinct(),
    )


def _county_stats(dim_county: DataFrame) -> DataFrame:
    has_null_key = isnull("county_fips") | isnull("region_key")
    return _cells(
        dim_county, ["agency_id", "county_fips"], incomplete=has_null_key
    ).agg(
        F.sum("copies").alias("county_rows"),
        count_if((col("copies") > 1) & isnotnull("county_fips")).alias(
            "repeated_codes"
        ),
        F.sum("incomplete").alias("incomplete_counties"),
    )


def _processing_stats(fact: DataFrame) -> DataFrame:
    processing_type = col("processing_type")
    return _cells(
        fact, facts.PROCESSING_GRAIN, impossible=facts.has_invalid_counts()
    ).agg(
        F.sum("copies").alias("processing_rows"),
        count_if(col("copies") > 1).alias("repeated_processing"),
        count_distinct(
            when(~processing_type.isin(*PROCESSING_TYPES), processing_type)
        ).alias("unknown_types"),
        F.sum("impossible").alias("impossible_counts"),
    )


def _caseload_stats(fact: DataFrame) -> DataFrame:
    violation_conditions = {
        "negative": facts.has_negative_measure(),
        "mismatched": facts.has_age_mismatch(),
    }
    return _cells(fact, facts.CASELOAD_GRAIN, **violation_conditions).agg(
        F.sum("copies").alias("caseload_rows"),
        count_if(col("copies") > 1).alias("repeated_caseload"),
        F.sum("negative").alias("negative_measures"),
        F.sum("mismatched").alias("age_mismatches"),
    )


def _silver_stats(member_counts: DataFrame) -> DataFrame:
    staged_count = F.sum(when(col("dataset") == ELIGIBILITY, col("row_count")))
    monthly_counts = (
        get_reported_months(member_counts)
        .groupBy("agency_id", "reporting_month")
        .agg(staged_count.alias("staged"))
    )
    return monthly_counts.groupBy("agency_id").agg(
        count_if(is_valid_month("reporting_month")).alias("months"),
        F.sum("staged").alias("staged_rows"),
    )


def _cells(rows: DataFrame, grain: Sequence[str], **conditions: Column) -> GroupedData:
    """Count all rows (`copies`) and the rows matching each condition at the given grain, then group by agency."""
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return (
        rows.groupBy(*grain)
        .agg(F.count("*").alias("copies"), *counts)
        .groupBy("agency_id")
    )
