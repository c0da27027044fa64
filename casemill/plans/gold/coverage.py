"""Dimension coverage checks: find Silver values with no dimension match, which the fact builds silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from casemill.functions.logic import first_matching_label, is_true
from casemill.functions.months import is_valid_month
from casemill.functions.text import match_key
from casemill.operators.combine import union_with_label, union_all
from casemill.operators.spelling import find_nearest_spelling
from casemill.plans.counties import (
    COUNTY,
    has_county_region,
    listed_names,
    filter_named_counties,
)
from casemill.plans.gold.facts import is_governed_region
from casemill.plans.gold.star import Sources
from casemill.sources.store import materialize
from casemill.vocabulary import COMBINED_REGION, ELIGIBILITY, TIMELINESS

# Maps each dataset's dimensions to their natural key columns.
_MEMBER_COLUMNS = {
    ELIGIBILITY: {"MONTH": "reporting_month", "COUNTY": "county_name"},
    TIMELINESS: {"MONTH": "reporting_month", "REGION": "region_code"},
}


def count_members(sources: Sources) -> DataFrame:
    """Return the materialized Silver `row_count` per agency, dataset, dimension and `member`.

    Apart from the facts, this is all a Gold build needs from Silver, and it scans each dataset only once.
    """

    def unpivot(df: DataFrame, columns: dict[str, str]) -> DataFrame:
        pairs = (
            struct(lit(dim).alias("dimension"), df[name].alias("member"))
            for dim, name in columns.items()
        )
        return df.select("agency_id", inline(array(*pairs)))

    unpivoted = {
        dataset: unpivot(df, _MEMBER_COLUMNS[dataset])
        for dataset, df in sources.reports().items()
    }
    by_member = union_with_label("dataset", unpivoted).groupBy(
        "agency_id", "dataset", "dimension", "member"
    )
    return materialize(by_member.agg(count("*").alias("row_count")))


def get_reported_months(member_counts: DataFrame) -> DataFrame:
    """Return the month members, including invalid ones, with a `reporting_month` column."""
    return member_counts.filter(col("dimension") == "MONTH").withColumn(
        "reporting_month", col("member")
    )


def find_unresolved_members(member_counts: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the month, region and county members that have no match in their dimension."""
    months = get_reported_months(member_counts).filter(
        ~is_true(is_valid_month("reporting_month"))
    )
    regions = (
        member_counts.filter(col("dimension") == "REGION")
        .withColumn("region_code", col("member"))
        .filter(is_governed_region() & (col("region_code") != COMBINED_REGION))
        .join(
            counties.select("agency_id", "region_code").distinct(),
            ["agency_id", "region_code"],
            "left_anti",
        )
    )
    county_names = member_counts.filter(col("dimension") == "COUNTY").withColumn(
        "county_match", match_key("member")
    )
    return union_all(
        months, regions, _filter_unlisted_names(county_names, counties)
    ).select(*member_counts.columns)


def build_county_crosswalk(eligibility: DataFrame, counties: DataFrame) -> DataFrame:
    """Return each county name in Silver or the reference table with its FIPS code, region and mapping status."""
    reference_mappings = (
        filter_named_counties(counties)
        .groupBy(*COUNTY, "county_fips", "region_code")
        .count()
        .groupBy(*COUNTY)
        .agg(
            F.sum("count").alias("reference_rows"),
            count("*").alias("mappings"),
            *(
                when(count("*") == 1, F.max(name)).alias(name)
                for name in ("county_fips", "region_code")
            ),
        )
    )
    status_conditions = {
        "UNMATCHED": col("reference_rows") == 0,
        "AMBIGUOUS": col("mappings") > 1,
        "DUPLICATE": col("reference_rows") > 1,
        "INCOMPLETE": isnull("county_fips") | ~is_true(has_county_region()),
        "NOT_REPORTED": col("staged_rows") == 0,
    }
    return (
        _count_reported_names(eligibility, "staged_rows")
        .join(reference_mappings, list(COUNTY), "full")
        .fillna(0, ["staged_rows", "reference_rows"])
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise="MAPPED")
        )
        .drop("mappings")
    )


def suggest_county_names(eligibility: DataFrame, counties: DataFrame) -> DataFrame:
    """Return unmatched Silver county names with the agency's closest reference name within edit distance 2, if any."""
    unmatched = materialize(
        _filter_unlisted_names(
            _count_reported_names(eligibility, "row_count"), counties
        )
    )
    suggestions = find_nearest_spelling(
        unmatched, listed_names(counties), ["agency_id"], "county_match"
    )
    return unmatched.join(suggestions, list(COUNTY), "left")


def _count_reported_names(eligibility: DataFrame, count_col: str) -> DataFrame:
    return (
        filter_named_counties(eligibility)
        .groupBy(*COUNTY)
        .agg(count("*").alias(count_col))
    )


def _filter_unlisted_names(county_names: DataFrame, counties: DataFrame) -> DataFrame:
    return county_names.join(listed_names(counties), list(COUNTY), "left_anti")
