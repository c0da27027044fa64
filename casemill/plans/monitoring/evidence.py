"""The append-only log of check results, and queries to validate and summarize it."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    when,
)

from casemill.functions.logic import (
    any_of,
    first_matching_label,
    is_true,
    map_lookup,
    verdict,
)
from casemill.functions.months import utc_now
from casemill.operators.joins import spread_join
from casemill.operators.ordering import (
    SLICE_COLUMN,
    row_number_per_group,
    add_running_total,
    add_group_slices,
)
from casemill.operators.sizes import materialize_if_large
from casemill.schemas import MONITORING_RESULTS
from casemill.sources.store import VersionedTable
from casemill.vocabulary import FAIL, PASS, WARN

SEVERITIES = {PASS: "INFO", WARN: "MEDIUM", FAIL: "HIGH"}

REQUIRED_COLUMNS = (
    "run_id",
    "run_timestamp",
    "health_domain",
    "check_name",
    "object_name",
    "status",
    "severity",
)

_CHECK_KEY = ("agency_id", "check_name")


def with_severity(results: DataFrame) -> DataFrame:
    return results.withColumn("severity", map_lookup("status", SEVERITIES))


class EvidenceLog:
    """The append-only `monitoring_results` table stored under a given directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(
            spark, f"{base_dir}/monitoring_results", MONITORING_RESULTS
        )

    def record(
        self,
        findings: DataFrame,
        suite: str,
        run_id: int | None = None,
        month: str | None = None,
    ) -> None:
        """Add run metadata to the findings of a check suite and append them to the log.

        The append is idempotent per run, suite and month, so retrying an interrupted run writes no
        duplicates. `run_id` defaults to the current epoch time in microseconds.
        """
        run_id = time.time_ns() // 1000 if run_id is None else run_id
        run_metadata = {
            "run_id": lit(run_id).cast("long"),
            "run_timestamp": utc_now(),
            "reporting_month": lit(month and f"{month}-01").cast("date"),
        }
        results = (
            with_severity(findings)
            .withColumns(run_metadata)
            .select(*MONITORING_RESULTS.names)
        )
        self.table.append(results, batch=f"{run_id}/{suite}/{month}")

    def history(self) -> DataFrame:
        """Return all check results, newest first."""
        return self.table.read().orderBy(desc("run_timestamp"), *_CHECK_KEY)


def audit_evidence(evidence: DataFrame) -> DataFrame:
    """Count, per agency, the results with an invalid status, an invalid severity or a null required column."""
    violations = {
        "invalid_status_count": ~is_true(col("status").isin(*SEVERITIES)),
        "invalid_severity_count": ~is_true(col("severity").isin(*SEVERITIES.values())),
        "incomplete_result_count": any_of(isnull(name) for name in REQUIRED_COLUMNS),
    }
    return (
        evidence.groupBy("agency_id")
        .agg(
            count("*").alias("result_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .withColumn(
            "gate_status", verdict(any_of(col(name) > 0 for name in violations))
        )
    )


def summarize_evidence(evidence: DataFrame) -> DataFrame:
    """Return the result count and latest run time per agency, health domain and status."""
    return evidence.groupBy("agency_id", "health_domain", "status").agg(
        count("*").alias("check_count"), F.max("run_timestamp").alias("last_run_at")
    )


def get_actionable_results(evidence: DataFrame) -> DataFrame:
    """Return warnings and failures with a per-agency `recency_rank` by run time, where 1 is the newest."""
    issues = evidence.filter(col("status").isin(WARN, FAIL))
    run_timestamps = issues.select("agency_id", "run_timestamp").distinct()
    ranks = row_number_per_group(
        run_timestamps,
        ["agency_id"],
        [desc_nulls_last("run_timestamp")],
        "recency_rank",
    )
    ranked = spread_join(
        issues, ranks, run_timestamps.columns, "left", nulls_match=True
    )
    return ranked.withColumn("needs_alert", col("status") == FAIL)


def group_incidents(evidence: DataFrame) -> DataFrame:
    """Group each check's consecutive non-passing results into incidents, resolved by the next PASS.

    This is a gaps-and-islands grouping: observations with the same number of preceding passes
    form one incident, followed by the pass that resolves it.
    """
    run_timestamp = col("run_timestamp")
    passed = col("passed")
    failed = col("failed")
    observations = (
        evidence.filter(
            isnotnull("check_name")
            & run_timestamp.isNotNull()
            & col("status").isin(*SEVERITIES)
        )
        .groupBy(*_CHECK_KEY, run_timestamp)
        .agg(
            bool_and(col("status") == PASS).alias("passed"),
            bool_or(col("status") == FAIL).alias("failed"),
        )
    )
    incidents = (
        add_running_total(
            add_group_slices(observations, _CHECK_KEY, [run_timestamp]),
            _CHECK_KEY,
            [run_timestamp],
            passed.cast("int"),
            "passes",
        )
        .groupBy(
            *_CHECK_KEY, (col("passes") - passed.cast("int")).alias("passes_before")
        )
        .agg(
            F.min(SLICE_COLUMN).alias(SLICE_COLUMN),
            F.min(run_timestamp).alias("started_at"),
            F.max(when(~passed, run_timestamp)).alias("last_seen_at"),
            count_if(~passed).alias("observations"),
            first_matching_label({FAIL: bool_or(failed)}, otherwise=WARN).alias(
                "worst_status"
            ),
            F.max(when(passed, run_timestamp)).alias("resolved_at"),
        )
        .filter(col("observations") > 0)
    )
    return add_running_total(
        materialize_if_large(incidents),
        _CHECK_KEY,
        ["started_at"],
        lit(1),
        "incident_number",
    ).select(
        *_CHECK_KEY,
        "incident_number",
        "started_at",
        "last_seen_at",
        "observations",
        "worst_status",
        "resolved_at",
    )
