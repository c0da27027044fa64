"""Restatement handling: merge loads into the current Silver tables and rebuild Gold from those tables only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, zeroifnull

from casemill.functions.months import is_valid_month
from casemill.functions.ratios import money_total
from casemill.operators.combine import union_with_label, union_all
from casemill.plans.gold.acceptance import TrustedGold, publish_gold
from casemill.plans.gold.coverage import get_reported_months
from casemill.plans.gold.star import Sources
from casemill.plans.silver.history import (
    CurrentCaseload,
    ProcessingHistory,
    has_county_month,
)
from casemill.session import run_concurrently
from casemill.vocabulary import FAIL


class RestatedGold:
    """Maintains the current Silver tables for both datasets and the Gold built from them in one directory."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        self.gold_dir = gold_dir
        self.caseload = CurrentCaseload(spark, f"{gold_dir}/current_caseload")
        self.processing = ProcessingHistory(spark, f"{gold_dir}/current_processing")

    def refresh(self, loads: Sources) -> TrustedGold:
        """Merge staged loads and republish Gold. The merge is idempotent and accepts out-of-order loads."""
        run_concurrently(
            loads.counties.sparkSession,
            lambda: self.caseload.apply(loads.eligibility),
            lambda: self.processing.apply(loads.timeliness),
        )
        return publish_gold(self.current(loads.counties), self.gold_dir)

    def current(self, counties: DataFrame) -> Sources:
        caseload = self.caseload.table.read().withColumnRenamed(
            "county_match", "county_name"
        )
        return Sources(caseload, self.processing.rows.read(), counties)


def build_monthly_summary(gold: TrustedGold, staged: Sources) -> DataFrame:
    """Summarize the quality gate result, superseded staged rows and Gold totals per agency and month.

    `gold` must be the result of the latest refresh, which already holds the current Silver row counts.
    """
    # Safe to broadcast: there is only one row per calendar month.
    months = broadcast(gold.star["dim_month"].select("month_key", "reporting_month"))
    valid_staged = staged._replace(
        eligibility=staged.eligibility.filter(has_county_month())
    )
    dfs_by_origin = {
        "staged": union_all(*valid_staged.reports().values()).select(
            "agency_id", "reporting_month"
        ),
        "current": get_reported_months(gold.members).select(
            "agency_id", "reporting_month", "row_count"
        ),
        "caseload": gold.star["fact_caseload"].join(months, "month_key"),
        "processing": gold.star["fact_processing"].join(months, "month_key"),
    }
    counts = {name: count_if(col("origin") == name) for name in dfs_by_origin}
    metrics = {
        "superseded_rows": counts["staged"] - zeroifnull(F.sum("row_count")),
        "caseload_rows": counts["caseload"],
        "processing_rows": counts["processing"],
        "total_cases": F.sum("case_count"),
        "total_payments": money_total("total_payments"),
        "total_disposed": F.sum("disposed_count"),
        "total_timely": F.sum("timely_count"),
    }
    failed_count = count_if(col("status") == FAIL)
    gate_results = gold.gate.report.groupBy("agency_id").agg(
        failed_count.alias("failed_checks"), (failed_count == 0).alias("published")
    )
    return (
        union_with_label("origin", dfs_by_origin)
        .filter(is_valid_month("reporting_month"))
        .groupBy("agency_id", "reporting_month")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(gate_results, "agency_id")
        .select("agency_id", "reporting_month", "failed_checks", "published", *metrics)
    )
