"""County reference lookups shared across layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from casemill.functions.text import label_key, match_key
from casemill.operators.joins import flag_matches
from casemill.vocabulary import COUNTY_REGIONS

COUNTY = ("agency_id", "county_match")


def with_county_match(df: DataFrame) -> DataFrame:
    """Add `county_match`, the normalized county name that forms the join key with `agency_id`."""
    return df.withColumn("county_match", match_key("county_name"))


def filter_named_counties(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `county_name` and add `county_match`."""
    return with_county_match(df.filter(col("county_name").isNotNull()))


def listed_names(counties: DataFrame) -> DataFrame:
    """Return the distinct (`agency_id`, `county_match`) pairs in the county reference."""
    return filter_named_counties(counties).select(*COUNTY).distinct()


def has_county_region() -> Column:
    return col("region_code").isin(*COUNTY_REGIONS)


def flag_listed_counties(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add `is_listed`, true if `county_name` is in the agency's county list, ignoring case and padding."""
    normalized_name = label_key("county_name")
    keyed_df = df.withColumn("_label", normalized_name)
    keyed_counties = counties.withColumn("_label", normalized_name)
    return flag_matches(
        keyed_df, keyed_counties, ["agency_id", "_label"], "is_listed"
    ).drop("_label")
