"""File outputs for downstream tools: dashboard extracts and the research export."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.operators.combine import diff_rows, union_with_label
from casemill.operators.expectations import ExpectationError
from casemill.plans.semantic import metrics
from casemill.plans.semantic.views import CASELOAD, PROCESSING
from casemill.schemas import (
    CASELOAD_MEASURE_TYPES,
    LONG,
    TEXT,
    enforce_schema,
    build_schema,
)
from casemill.session import run_concurrently, limit_listing_parallelism
from casemill.sources.store import get_current_release_path, new_release, write_parquet

EXPORT_SCHEMA = build_schema(
    agency_id=LONG,
    county_fips=TEXT,
    county_name=TEXT,
    region_code=TEXT,
    report_month=TEXT,
    **CASELOAD_MEASURE_TYPES,
    required=("agency_id", "report_month"),
)

# Fields may contain newlines, and multiline CSV files are not splittable on read, so cap the file size.
EXPORT_ROWS_PER_FILE = 1_000_000

# Quotes are escaped by doubling, per RFC 4180. Null is written as an empty field, and an empty string as "".
_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def refresh_extracts(
    views: Mapping[str, DataFrame], year: int, path: str
) -> dict[str, DataFrame]:
    """Replace both extracts with one year of their views, publishing only if the control totals reconcile."""
    spark = views[PROCESSING].sparkSession
    # Filter on the fact table's own month key so the predicate is pushed down and the scan skips other years.
    in_year = col("month_key").between(year * 100 + 1, year * 100 + 12)
    filtered_views = {name: view.filter(in_year) for name, view in views.items()}
    with new_release(spark, path) as release_dir:
        write_tasks = (
            partial(write_parquet, df, f"{release_dir}/{name}")
            for name, df in filtered_views.items()
        )
        extracts = dict(zip(filtered_views, run_concurrently(spark, *write_tasks)))
        if not diff_rows(
            compute_control_totals(extracts),
            compute_control_totals(filtered_views),
            "written",
            "served",
        ).isEmpty():
            raise ExpectationError(
                "The written extracts differ from their views; the earlier ones stay current"
            )
    return extracts


def compute_control_totals(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the monthly control totals that a dashboard built on the extracts must match."""
    metrics_by_extract = {
        PROCESSING: {
            "volume": metrics.total("disposed_count"),
            "total_timely": metrics.total("timely_count"),
        },
        CASELOAD: {
            "volume": metrics.total("case_count"),
            "total_payments": metrics.total("total_payments"),
        },
    }
    totals_by_extract = {
        name: metrics.evaluate_metrics(
            df,
            ["agency_id", metrics.MONTH],
            row_count=metrics.fact_count(),
            **metrics_by_extract[name],
        )
        for name, df in extracts.items()
    }
    return union_with_label("extract_name", totals_by_extract)


def write_export(facts: DataFrame, path: str) -> None:
    """Replace the export with the given caseload facts, written as CSV partitioned by agency."""
    export_df = facts.withColumnRenamed("reporting_month", "report_month").select(
        *EXPORT_SCHEMA.names
    )
    with new_release(facts.sparkSession, path) as release_dir:
        # The rebalance hint writes one file per small agency and splits a large agency across tasks.
        writer = (
            enforce_schema(export_df, EXPORT_SCHEMA)
            .hint("rebalance", "agency_id")
            .write.partitionBy("agency_id")
        )
        writer.options(**_CSV_FORMAT, maxRecordsPerFile=EXPORT_ROWS_PER_FILE).csv(
            release_dir
        )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export with its values exactly as written."""
    # Spark reads both an empty field and any string equal to nullValue as null. A random sentinel
    # that cannot occur in the data prevents empty strings from being read as null.
    reader = spark.read.schema(EXPORT_SCHEMA).options(
        **_CSV_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    with limit_listing_parallelism(spark):
        return reader.csv(
            get_current_release_path(spark, path), mode="FAILFAST"
        ).select(*EXPORT_SCHEMA.names)
