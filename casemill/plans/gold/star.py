"""Define the star schema tables and build them in dependency order."""

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.sizes import is_small_input
from casemill.plans.gold import dimensions, facts
from casemill.schemas import (
    CASELOAD_MEASURE_TYPES,
    INT,
    LONG,
    TEXT,
    enforce_schema,
    build_schema,
)
from casemill.session import run_concurrently
from casemill.sources.filesystem import HadoopFolder
from casemill.sources.store import (
    get_current_release_path,
    new_release,
    write_parquet,
    write_partitioned,
)
from casemill.sources.tables import read_tables
from casemill.vocabulary import ELIGIBILITY, TIMELINESS

SCHEMAS = {
    "dim_month": build_schema(
        month_key=INT,
        reporting_month=TEXT,
        year=INT,
        quarter=TEXT,
        month_number=INT,
        month_name=TEXT,
        required=(
            "month_key",
            "reporting_month",
            "year",
            "quarter",
            "month_number",
            "month_name",
        ),
    ),
    "dim_region": build_schema(
        agency_id=LONG,
        region_key=INT,
        region_code=TEXT,
        region_name=TEXT,
        required=("agency_id", "region_key", "region_code", "region_name"),
    ),
    "dim_county": build_schema(
        county_key=LONG,
        agency_id=LONG,
        county_fips=TEXT,
        county_name=TEXT,
        region_key=INT,
        required=("county_key", "agency_id"),
    ),
    "fact_processing": build_schema(
        agency_id=LONG,
        region_key=INT,
        month_key=INT,
        processing_type=TEXT,
        disposed_count=LONG,
        timely_count=LONG,
        required=("agency_id", "region_key", "month_key"),
    ),
    "fact_caseload": build_schema(
        agency_id=LONG,
        county_key=LONG,
        month_key=INT,
        **CASELOAD_MEASURE_TYPES,
        required=facts.CASELOAD_GRAIN,
    ),
}

ALL_TABLES = tuple(SCHEMAS)
PROCESSING_MART = ("dim_month", "dim_region", "fact_processing")
CASELOAD_MART = ("dim_month", "dim_region", "dim_county", "fact_caseload")

# Use zstd for the fact tables, which hold nearly all the data and are rewritten on every build.
_COMPRESSION = {"fact_processing": "zstd", "fact_caseload": "zstd"}

Star = dict[str, DataFrame]


class Sources(NamedTuple):
    """Silver inputs to a star schema build. A dataset may be None if its fact table is not built."""

    eligibility: DataFrame | None
    timeliness: DataFrame | None
    counties: DataFrame

    @classmethod
    def staged(cls, spark: SparkSession, data_dir: str) -> "Sources":
        return cls(
            *read_tables(
                spark,
                data_dir,
                "eligibility_staged",
                "timeliness_staged",
                "county_reference",
            )
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the available datasets by name, each with a `reporting_month` column."""
        datasets = {ELIGIBILITY: self.eligibility, TIMELINESS: self.timeliness}
        return {
            name: facts.with_reporting_month(df)
            for name, df in datasets.items()
            if df is not None
        }


def build_star(
    sources: Sources,
    path: str,
    tables: Collection[str] = ALL_TABLES,
    months: DataFrame | None = None,
) -> Star:
    """Fully rebuild the given tables as a single release. Fact builds read the written dimensions.

    Pass `months`, containing every `reporting_month` in the sources, to avoid an extra source scan.
    """
    spark, star = sources.counties.sparkSession, {}
    month_sources = sources.reports().values() if months is None else [months]
    dimension_builders = {
        "dim_month": lambda: dimensions.dim_month(*month_sources),
        "dim_region": lambda: dimensions.dim_region(sources.counties),
        "dim_county": lambda: dimensions.dim_county(sources.counties),
    }
    fact_builders = {
        "fact_processing": lambda: facts.fact_processing(
            sources.timeliness, star["dim_region"]
        ),
        "fact_caseload": lambda: facts.fact_caseload(
            sources.eligibility, star["dim_county"]
        ),
    }

    def write(name: str, build: Callable[[], DataFrame]) -> None:
        star[name] = write_parquet(
            enforce_schema(build(), SCHEMAS[name]),
            f"{folder}/{name}",
            _COMPRESSION.get(name),
        )

    with new_release(spark, path) as folder:
        for builders in (dimension_builders, fact_builders):
            run_concurrently(
                spark,
                *(
                    partial(write, name, build)
                    for name, build in builders.items()
                    if name in tables
                ),
            )
    return {name: star[name] for name in tables}


def publish_star(spark: SparkSession, star: Star, path: str) -> Star:
    """Publish the tables for downstream readers as a single release.

    Surrogate keys change between builds, so tables from different builds must never be mixed.
    Fact tables are partitioned by month so that date-range queries can prune partitions.
    """

    def write(name: str) -> None:
        df = enforce_schema(star[name], SCHEMAS[name])
        if name.startswith("fact_"):
            # Rebalance only small fact tables; in large ones, each task has enough rows to avoid small files.
            df = df.hint("rebalance", "month_key") if is_small_input(df) else df
            write_partitioned(df, f"{folder}/{name}", "month_key", _COMPRESSION[name])
        else:
            df.write.parquet(f"{folder}/{name}")

    with new_release(spark, path) as folder:
        run_concurrently(spark, *(partial(write, name) for name in star))
    return read_star(spark, path)


def read_star(spark: SparkSession, path: str) -> Star:
    """Read the tables in the current release."""
    folder = get_current_release_path(spark, path)
    return {
        name: spark.read.schema(SCHEMAS[name])
        .parquet(f"{folder}/{name}")
        .select(*SCHEMAS[name].names)
        for name in HadoopFolder(spark, folder).names()
    }
