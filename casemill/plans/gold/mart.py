"""The processing mart: a standalone build of the processing tables, with declarative data quality tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.combine import union_with_label
from casemill.operators.expectations import (
    Expectation,
    expect_no_rows,
    not_null,
    expect_relationship,
    unique,
    expect_unique,
)
from casemill.plans.gold import facts
from casemill.plans.gold.acceptance import TrustedGold, exclude_blocked_agencies
from casemill.plans.gold.reconciliation import compare_builds
from casemill.plans.gold.star import PROCESSING_MART, Sources, Star, build_star
from casemill.vocabulary import PROCESSING_MEASURES

STAGING_VIEW = "stg_timeliness"
STAGING_COLUMNS = (
    "agency_id",
    "region_code",
    "reporting_month",
    "processing_type",
    *PROCESSING_MEASURES,
)


def build_mart(sources: Sources, path: str) -> Star:
    """Write the mart's three tables, reading the timeliness source only through its staging view."""
    sources.timeliness.select(*STAGING_COLUMNS).createOrReplaceTempView(STAGING_VIEW)
    staging = sources.timeliness.sparkSession.table(STAGING_VIEW)
    return build_star(sources._replace(timeliness=staging), path, PROCESSING_MART)


def compare_with_gold(mart: Star, gold: TrustedGold) -> DataFrame:
    """Count the rows found only in the mart or only in Gold, per table. Both are zero if and only if they match.

    The mart has no quality gate, so its rows for blocked agencies are counted separately as `held_back_rows`.
    """
    agency_rows = union_with_label(
        "model", {name: df for name, df in mart.items() if "agency_id" in df.columns}
    )
    blocked_by_agency = (
        agency_rows.groupBy("model", "agency_id")
        .count()
        .join(gold.gate.blocked, "agency_id")
    )
    blocked_by_table = blocked_by_agency.groupBy("model").agg(
        F.sum("count").alias("held_back_rows")
    )
    differences = compare_builds(
        exclude_blocked_agencies(mart, gold.gate), gold.star, ("mart", "gold")
    )
    return differences.join(blocked_by_table, "model", "left").fillna(0)


def mart_tests() -> list[Expectation]:
    agency_key = ["agency_id"]
    return [
        not_null("dim_month", "month_key"),
        unique("dim_month", "month_key"),
        not_null("dim_month", "reporting_month"),
        unique("dim_month", "reporting_month"),
        not_null("dim_region", "region_key"),
        unique("dim_region", "region_key", agency_key),
        not_null("dim_region", "region_code"),
        unique("dim_region", "region_code", agency_key),
        not_null("fact_processing", "region_key"),
        expect_relationship("fact_processing", "region_key", "dim_region", agency_key),
        not_null("fact_processing", "month_key"),
        expect_relationship("fact_processing", "month_key", "dim_month"),
        not_null("fact_processing", "processing_type"),
        not_null("fact_processing", "disposed_count"),
        not_null("fact_processing", "timely_count"),
        expect_no_rows("fact_processing", "counts_valid", facts.has_invalid_counts()),
        expect_unique("fact_processing", facts.PROCESSING_GRAIN),
    ]
