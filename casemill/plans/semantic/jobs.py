"""Semantic layer jobs. They read trusted Gold when `gold_dir` is set, and all staged Silver data otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.operators.combine import union_with_label
from casemill.plans.gold.star import CASELOAD_MART, PROCESSING_MART
from casemill.plans.monitoring.evidence import EvidenceLog
from casemill.plans.semantic import proof, rollups, serving
from casemill.plans.semantic.views import CASELOAD, PROCESSING, publish_views
from casemill.session import resolve_output_dir
from casemill.sources.store import write_report
from casemill.vocabulary import APPLICATIONS


def semantic_processing_metrics(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish the view `processing_metrics`: each processing fact with its rate and benchmark."""
    return publish_views(serving.star(spark, data_dir, gold_dir, PROCESSING_MART))[
        PROCESSING
    ]


def semantic_caseload_metrics(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish the `caseload_metrics` view: caseload facts with their county, region and payment per case."""
    return publish_views(serving.star(spark, data_dir, gold_dir, CASELOAD_MART))[
        CASELOAD
    ]


def semantic_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gold_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Reconcile both views against their Gold fact tables and record the results in the evidence log."""
    star = serving.star(spark, data_dir, gold_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    reconciled = write_report(
        proof.reconcile_views(star, publish_views(star)),
        f"{out_dir}/view_reconciliation",
    )
    EvidenceLog(spark, out_dir).record(proof.to_findings(reconciled), "views", run_id)
    return reconciled


def timeliness_metric_rollup(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Roll up the timeliness rate for each region and agency by month, quarter and year."""
    return rollups.roll_up_timeliness(serving.processing(spark, data_dir, gold_dir))


def caseload_period_rollup(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Roll up closing enrollment, average enrollment and total payments by quarter and year."""
    return rollups.roll_up_caseload(serving.caseload(spark, data_dir, gold_dir))


def weighted_vs_naive_ratios(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compare the unweighted average of each ratio metric with its ratio of sums."""
    applications = serving.processing(spark, data_dir, gold_dir).filter(
        col("processing_type") == APPLICATIONS
    )
    facts_by_metric = {
        "timeliness_rate": applications,
        "avg_payment_per_case": serving.caseload(spark, data_dir, gold_dir),
    }
    return union_with_label(
        "metric",
        {
            metric: rollups.compare_naive_and_weighted_ratios(facts, metric)
            for metric, facts in facts_by_metric.items()
        },
    )


def region_workload_vs_caseload(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compare each region's monthly disposed counts with its caseload."""
    return rollups.compare_workload_with_caseload(
        serving.processing(spark, data_dir, gold_dir),
        serving.caseload(spark, data_dir, gold_dir),
    )
