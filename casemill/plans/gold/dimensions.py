"""The month, region and county dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    when,
)

from casemill.functions import months
from casemill.operators.combine import union_all
from casemill.operators.ordering import add_row_numbers
from casemill.plans.counties import has_county_region
from casemill.vocabulary import COMBINED_REGION, COMBINED_REGION_KEY


def region_key() -> Column:
    """Return the key for `region_code`, or null if it is neither a county region nor the combined region."""
    code = col("region_code")
    return when(code == COMBINED_REGION, COMBINED_REGION_KEY).when(
        has_county_region(), code.try_cast("int")
    )


def region_name(code: Column) -> Column:
    return concat(lit("Region "), code)


def dim_month(*reports: DataFrame) -> DataFrame:
    """Build the month dimension with one row per valid `reporting_month` found in any report."""
    month = col("reporting_month")
    return (
        union_all(*(report.select(month) for report in reports))
        .filter(months.is_valid_month(month))
        .distinct()
        .select(
            months.to_month_key(month).alias("month_key"),
            month,
            months.extract_year(month).alias("year"),
            months.extract_quarter(month).alias("quarter"),
            months.extract_month_number(month).alias("month_number"),
            months.extract_month_name(month).alias("month_name"),
        )
    )


def dim_region(counties: DataFrame) -> DataFrame:
    """Build the region dimension from each agency's county regions, plus one combined region per agency."""
    region_codes = array(
        when(has_county_region(), col("region_code")), lit(COMBINED_REGION)
    )
    return (
        counties.select("agency_id", explode(region_codes).alias("region_code"))
        .filter(isnotnull("region_code"))
        .distinct()
        .select(
            "agency_id",
            region_key().alias("region_key"),
            "region_code",
            region_name(col("region_code")).alias("region_name"),
        )
    )


def assign_county_keys(counties: DataFrame) -> DataFrame:
    """Assign a consecutive surrogate `county_key` that depends only on the reference table's contents."""
    sort_cols = ("agency_id", "county_fips", "county_name", "region_code")
    return add_row_numbers(
        counties.select(*sort_cols),
        [asc_nulls_last(name) for name in sort_cols],
        "county_key",
    )


def dim_county(counties: DataFrame) -> DataFrame:
    """Build the county dimension with one row per county reference row.

    Duplicates and missing values are retained so that the acceptance checks can detect them.
    An existing `county_key`, such as one from a stored dimension, is preserved.
    """
    keyed_counties = (
        counties if "county_key" in counties.columns else assign_county_keys(counties)
    )
    return keyed_counties.select(
        "county_key",
        "agency_id",
        "county_fips",
        "county_name",
        when(has_county_region(), region_key()).alias("region_key"),
    )
