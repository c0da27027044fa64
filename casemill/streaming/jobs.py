"""Streaming jobs that replay historical data through a consumer. Use `consumers.run_consumer` for live feeds."""

from pyspark.sql import DataFrame, SparkSession

from casemill.session import resolve_output_dir
from casemill.sources.tables import read_table
from casemill.streaming.alerts import FailureAlerts
from casemill.streaming.bronze import BronzeIngestion
from casemill.streaming.caseload import LatestCaseload
from casemill.streaming.consumers import backfill
from casemill.streaming.timeliness import TimelinessRates


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each landed file exactly once as it arrives and record it in the ingestion ledger."""
    files_df = read_table(spark, data_dir, "landed_files")
    ledger_df = backfill(
        BronzeIngestion,
        files_df,
        "received_at",
        f"{resolve_output_dir(spark, out_dir)}/bronze_stream",
    )
    return ledger_df.drop("file_name", "rejection")


def stream_latest_caseload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest caseload record per county and month as loads arrive."""
    staged_df = read_table(spark, data_dir, "eligibility_staged")
    return backfill(
        LatestCaseload,
        staged_df,
        "loaded_at",
        f"{resolve_output_dir(spark, out_dir)}/caseload_stream",
    )


def stream_timeliness_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep monthly timeliness rates up to date as regional figures and their restatements arrive."""
    staged_df = read_table(spark, data_dir, "timeliness_staged")
    return backfill(
        TimelinessRates,
        staged_df,
        "loaded_at",
        f"{resolve_output_dir(spark, out_dir)}/timeliness_stream",
    )


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per failed check and month as monitoring results arrive."""
    results_df = read_table(spark, data_dir, "monitoring_results")
    return backfill(
        FailureAlerts,
        results_df,
        "run_timestamp",
        f"{resolve_output_dir(spark, out_dir)}/alerts_stream",
    )
