"""Load facts for metrics and reports from trusted Gold, or build them on demand from staged Silver."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemill.functions.text import match_key
from casemill.plans.counties import has_county_region
from casemill.plans.gold import facts
from casemill.plans.gold.acceptance import trusted_path
from casemill.plans.gold.star import ALL_TABLES, Sources, Star, build_star, read_star
from casemill.plans.semantic.views import caseload_view, processing_view
from casemill.session import resolve_output_dir
from casemill.sources.tables import read_tables


def processing(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Return processing facts with `region_code` and `reporting_month`, from trusted Gold if `gold_dir` is set."""
    if gold_dir:
        return processing_view(read_star(spark, trusted_path(gold_dir)))
    return facts.build_processing_facts(
        *read_tables(spark, data_dir, "timeliness_staged", "county_reference")
    )


def caseload(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    county: str | None = None,
) -> DataFrame:
    """Return caseload facts with county, region and `reporting_month`, from trusted Gold if `gold_dir` is set.

    The optional `county` name filter is applied before any joins.
    """
    county_filter = (
        lit(True)
        if county is None
        else match_key("county_name") == match_key(lit(county))
    )
    if gold_dir:
        trusted_star = read_star(spark, trusted_path(gold_dir))
        return caseload_view(
            trusted_star
            | {"dim_county": trusted_star["dim_county"].filter(county_filter)}
        )
    eligibility, counties = read_tables(
        spark, data_dir, "eligibility_staged", "county_reference"
    )
    return facts.build_caseload_facts(
        eligibility.filter(county_filter),
        counties.filter(county_filter & has_county_region()),
    )


def star(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    tables: Collection[str] = ALL_TABLES,
) -> Star:
    """Return persisted star schema tables: trusted Gold if `gold_dir` is set, else a new build for all agencies."""
    if gold_dir:
        return read_star(spark, trusted_path(gold_dir))
    return build_star(
        Sources.staged(spark, data_dir), resolve_output_dir(spark), tables
    )
