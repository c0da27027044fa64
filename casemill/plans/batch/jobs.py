"""End-to-end jobs over the archive of landed files. Pass the same `out_dir` and `run_id` to resume a run."""

from pyspark.sql import DataFrame, SparkSession

from casemill.plans.batch.layers import run_batch
from casemill.plans.bronze.ingest import read_archived_sheets
from casemill.plans.gold.star import Star
from casemill.plans.reports.caseload import compute_monthly_totals
from casemill.plans.reports.processing import monthly_trend
from casemill.plans.semantic.views import caseload_view, processing_view
from casemill.session import resolve_output_dir
from casemill.vocabulary import ELIGIBILITY, TIMELINESS


def files_to_caseload_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the landed caseload sheets through every layer and return monthly totals from Gold."""
    return compute_monthly_totals(
        caseload_view(_run_pipeline(spark, ELIGIBILITY, data_dir, out_dir, run_id))
    )


def files_to_timeliness_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the landed processing reports through every layer and return monthly timeliness rates from Gold."""
    trend = monthly_trend(
        processing_view(_run_pipeline(spark, TIMELINESS, data_dir, out_dir, run_id))
    )
    return trend.withColumnRenamed("row_count", "region_count").drop("timeliness_pct")


def _run_pipeline(
    spark: SparkSession,
    dataset: str,
    data_dir: str,
    out_dir: str | None,
    run_id: str | None,
) -> Star:
    files = read_archived_sheets(spark, data_dir, dataset)
    return run_batch(
        files, dataset, data_dir, resolve_output_dir(spark, out_dir), run_id
    ).star
