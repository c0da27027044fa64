"""Reconcile Gold against Silver or another build, and find facts that violate data quality rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    equal_null,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from casemill.functions.logic import any_of, first_matching_label, unpivot_columns
from casemill.operators.combine import diff_rows, union_with_label, find_duplicate_keys
from casemill.operators.joins import flag_matches, spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.plans.counties import COUNTY, with_county_match
from casemill.plans.gold import facts
from casemill.plans.gold.star import Star
from casemill.schemas import MONEY_TOTAL

_SIDES = ("silver", "gold")


def compare_totals(
    silver: DataFrame, gold: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return Silver and Gold row counts and measure totals per agency, with a `reconciled` flag."""

    def aggregate_totals(df: DataFrame, side: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in measures)
        return df.groupBy("agency_id").agg(
            struct(count("*").alias("row_count"), *sums).alias(side)
        )

    def get_total(side: str, name: str) -> Column:
        total = col(f"{side}.{name}")
        return (zeroifnull(total) if name == "row_count" else total).cast(MONEY_TOTAL)

    totals = {
        name: {f"{side}_value": get_total(side, name) for side in _SIDES}
        for name in ("row_count", *measures)
    }
    return (
        aggregate_totals(silver, "silver")
        .join(aggregate_totals(gold, "gold"), "agency_id", "full")
        .select("agency_id", unpivot_columns("measure", totals))
        .withColumn("reconciled", equal_null("silver_value", "gold_value"))
    )


def find_mismatched_cells(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the (agency, region, month, type) groups that are missing from one side or whose totals differ.

    The comparison is null-safe and distinguishes a missing group from one with a null total.
    """
    grain = ("agency_id", "region_code", "reporting_month", "processing_type")
    measures = ("disposed", "timely")
    is_side = {side: col("side") == side for side in _SIDES}
    presence_conditions = {
        f"{side.upper()}_ONLY": bool_and(is_side[side]) for side in _SIDES
    }
    sums = (
        F.sum(when(is_side[side], col(f"{measure}_count"))).alias(f"{side}_{measure}")
        for measure in measures
        for side in _SIDES
    )
    has_mismatch = any_of(
        ~equal_null(f"silver_{measure}", f"gold_{measure}") for measure in measures
    )
    return (
        union_with_label("side", {"silver": silver, "gold": gold})
        .groupBy(*grain)
        .agg(
            *sums,
            first_matching_label(presence_conditions, otherwise="BOTH").alias(
                "presence"
            ),
        )
        .filter(has_mismatch | (col("presence") != "BOTH"))
    )


def compare_builds(left: Star, right: Star, labels: tuple[str, str]) -> DataFrame:
    """For each table common to both builds, count the rows found in only one of them, including duplicates.

    The count columns are named `only_in_<label>`. Both are zero if and only if the tables are equal.
    """
    count_diff = col("left_copies") - col("right_copies")
    counts = [
        zeroifnull(F.sum(greatest(diff, lit(0)))).alias(f"only_in_{label}")
        for diff, label in zip((count_diff, -count_diff), labels)
    ]
    diffs_by_table = {
        table: diff_rows(left[table], right[table], "left_copies", "right_copies").agg(
            *counts
        )
        for table in left
        if table in right
    }
    return union_with_label("model", diffs_by_table)


def filter_loaded_before(staged: DataFrame, cutoff: str) -> DataFrame:
    """Return the staged rows loaded before `cutoff`, reproducing the input of a build at that time."""
    return staged.filter(col("loaded_at") < lit(cutoff).cast("timestamp_ntz"))


def get_latest_loads(processing: DataFrame) -> DataFrame:
    """Return the rows from the latest load for each agency and month."""
    latest = processing.groupBy("agency_id", "reporting_month").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    return spread_join(
        processing, materialize_if_large(latest), latest.columns, "left_semi"
    )


def find_caseload_exceptions(eligibility: DataFrame, counties: DataFrame) -> DataFrame:
    """Return caseload facts with a duplicate county and month, a negative measure or an age-band mismatch."""
    grain = [*COUNTY, "report_month"]
    keyed_df = with_county_match(eligibility)
    flags = {
        "negative_measure": facts.has_negative_measure(),
        "age_mismatch": facts.has_age_mismatch(),
    }
    # Flag and filter first so that only the few exception rows are joined to the counties.
    exceptions = (
        flag_matches(
            keyed_df,
            materialize_if_large(find_duplicate_keys(keyed_df, grain)),
            grain,
            "duplicate_grain",
        )
        .withColumns(flags)
        .filter(any_of(col(flag) for flag in ("duplicate_grain", *flags)))
    )
    return facts.build_caseload_facts(
        materialize_if_large(exceptions), counties
    ).select(
        "agency_id",
        "county_fips",
        col("reporting_month").alias("report_month"),
        "source_file",
        "case_count",
        "eligible_individual_count",
        facts.age_band_sum().alias("band_sum"),
        "duplicate_grain",
        *flags,
    )
