"""Profiling of report months and reporting entities in Bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct

from casemill.functions.logic import first_matching_label, is_true
from casemill.functions.months import month_in_path
from casemill.functions.text import label_key
from casemill.operators.sizes import materialize_if_large
from casemill.plans.counties import flag_listed_counties
from casemill.vocabulary import NON_GEOGRAPHIC_NAMES, WORKBOOK_KEY


def resolve_months(df: DataFrame) -> DataFrame:
    """Add `resolved_month`: `report_month` if present, otherwise the month in the file name (`name_month`)."""
    origin_conditions = {
        "OWN": col("report_month").isNotNull(),
        "NAME": col("name_month").isNotNull(),
    }
    return df.withColumn("name_month", month_in_path("source_file")).withColumns(
        {
            "resolved_month": coalesce("report_month", "name_month"),
            "month_origin": first_matching_label(origin_conditions, "NONE"),
        }
    )


def backfill_report_months(bronze: DataFrame) -> DataFrame:
    """Fill null `report_month` values in Bronze rows from the file name."""
    return (
        resolve_months(bronze)
        .withColumn("report_month", col("resolved_month"))
        .select(*bronze.columns)
    )


def summarize_month_sources(bronze: DataFrame) -> DataFrame:
    """Count rows per workbook and `report_month`, then apply `resolve_months` to each group."""
    return resolve_months(
        bronze.groupBy(*WORKBOOK_KEY, "report_month").agg(count("*").alias("row_count"))
    )


def classify_reporting_entities(bronze: DataFrame, counties: DataFrame) -> DataFrame:
    """Return each agency's raw `county_name` values with their row count, file count and entity class."""
    name_counts = bronze.groupBy("agency_id", "county_name").agg(
        count("*").alias("row_count"), count_distinct("source_file").alias("file_count")
    )
    normalized_name = label_key("county_name")
    class_conditions = {
        "MISSING": ~is_true(normalized_name != ""),
        "NON_GEOGRAPHIC": normalized_name.isin(*NON_GEOGRAPHIC_NAMES),
        "COUNTY": col("is_listed"),
    }
    return (
        flag_listed_counties(materialize_if_large(name_counts), counties)
        .withColumn(
            "entity_class",
            first_matching_label(class_conditions, otherwise="UNRECOGNIZED"),
        )
        .drop("is_listed")
    )
