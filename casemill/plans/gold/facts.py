"""Build the processing and caseload fact tables from qualifying Silver rows.

`build_processing_facts` and `build_caseload_facts` keep the natural keys, so reports that need no
surrogate keys can run directly on Silver. The fact tables hold the same rows with dimension keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_add, zeroifnull

from casemill.functions.logic import any_of, is_true
from casemill.functions.months import is_valid_month, to_month_key
from casemill.operators.joins import flag_matches, spread_join
from casemill.plans.counties import COUNTY, with_county_match
from casemill.plans.gold.dimensions import region_key
from casemill.vocabulary import (
    AGE_BANDS,
    CASELOAD_MEASURES,
    COMBINED_REGION,
    GOVERNED_REGIONS,
    PROCESSING_MEASURES,
)

PROCESSING_GRAIN = ("agency_id", "region_key", "month_key", "processing_type")
CASELOAD_GRAIN = ("agency_id", "county_key", "month_key")


def is_governed_region() -> Column:
    return col("region_code").isin(*GOVERNED_REGIONS)


def with_reporting_month(eligibility: DataFrame) -> DataFrame:
    """Rename `report_month` to `reporting_month`, the name both datasets use from Gold onward."""
    return eligibility.withColumnRenamed("report_month", "reporting_month")


def build_processing_facts(timeliness: DataFrame, regions: DataFrame) -> DataFrame:
    """Return rows with a valid month and a governed region that exists for the agency.

    The combined region needs no match in `regions`, which can be any table with `agency_id` and
    `region_code`, such as the county reference table.
    """
    governed = timeliness.filter(
        is_governed_region() & is_valid_month("reporting_month")
    )
    return (
        flag_matches(governed, regions, ["agency_id", "region_code"], "_has_region")
        .filter(col("_has_region") | (col("region_code") == COMBINED_REGION))
        .drop("_has_region")
    )


def build_caseload_facts(eligibility: DataFrame, counties: DataFrame) -> DataFrame:
    """Join rows with a valid month to `counties` by agency and county name, producing one row per match."""
    valid_df = with_reporting_month(eligibility).filter(
        is_valid_month("reporting_month")
    )
    return spread_join(
        with_county_match(valid_df).drop("county_name"),
        with_county_match(counties),
        COUNTY,
    )


def with_processing_keys(facts: DataFrame) -> DataFrame:
    dimension_keys = {
        "region_key": region_key(),
        "month_key": to_month_key("reporting_month"),
    }
    return facts.withColumns(dimension_keys).select(
        *PROCESSING_GRAIN, *PROCESSING_MEASURES
    )


def fact_processing(timeliness: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Build the fact table of counts by region, month and type. Rates are non-additive, so they are not stored."""
    return with_processing_keys(build_processing_facts(timeliness, dim_region))


def fact_caseload(eligibility: DataFrame, dim_county: DataFrame) -> DataFrame:
    """Build the fact table of enrollment and payments by county and month."""
    facts = build_caseload_facts(eligibility, dim_county)
    return facts.withColumn("month_key", to_month_key("reporting_month")).select(
        *CASELOAD_GRAIN, *CASELOAD_MEASURES
    )


def has_invalid_counts() -> Column:
    disposed = col("disposed_count")
    timely = col("timely_count")
    return is_true((disposed < 0) | (timely < 0) | (timely > disposed))


def has_negative_measure() -> Column:
    return is_true(any_of(col(name) < 0 for name in CASELOAD_MEASURES))


def age_band_sum() -> Column:
    """Sum the five age bands, treating nulls as zero."""
    return reduce(try_add, (zeroifnull(name) for name in AGE_BANDS.values()))


def has_age_mismatch() -> Column:
    return ~age_band_sum().eqNullSafe(zeroifnull("eligible_individual_count"))
