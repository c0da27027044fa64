"""Job health checks. These cover the monitoring job too, since it raises no alerts if it never runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    least,
    lit,
    sequence,
    when,
)

from casemill.functions.logic import is_true, verdict
from casemill.operators.chains import resolve_chains
from casemill.operators.combine import max_row_per_key
from casemill.operators.joins import spread_join
from casemill.operators.ordering import add_row_numbers
from casemill.operators.sizes import materialize_if_large

SUCCESS = "SUCCESS"
MONITORING_JOB = "monitoring"
MONTHLY_JOBS = ("silver", "gold", MONITORING_JOB)

# The longest month (31 days) plus a short grace period.
CADENCE_DAYS = 35


def check_job_cadence(
    runs: DataFrame,
    counties: DataFrame,
    check_time: str,
    jobs: Sequence[str] = MONTHLY_JOBS,
) -> DataFrame:
    """Return the last run, last success and `status` per agency and expected job, as of `check_time`."""
    job_key = ["agency_id", "job_name"]
    as_of_time = lit(check_time).cast("timestamp_ntz")
    started_runs = runs.filter(col("started_at") < as_of_time)
    last_success = F.max(when(col("ended_at") < as_of_time, _succeeded_at())).alias(
        "last_success_at"
    )
    days_since_success = datediff(
        as_of_time.cast("date"), col("last_success_at").cast("date")
    )
    return (
        counties.select("agency_id")
        .distinct()
        .withColumn("job_name", explode(lit(list(jobs))))
        .join(
            max_row_per_key(
                started_runs, job_key, ["started_at", "run_id", "status"], last_success
            ),
            job_key,
            "left",
        )
        .select(
            *job_key,
            col("run_id").alias("last_run_id"),
            col("status").alias("last_status"),
            "last_success_at",
            days_since_success.alias("days_since_success"),
            (~is_true(days_since_success <= CADENCE_DAYS)).alias("overdue"),
        )
        .withColumn(
            "status", verdict(col("overdue") | ~col("last_status").eqNullSafe(SUCCESS))
        )
    )


def find_missing_checks(
    runs: DataFrame, evidence: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return, for each monitoring run, the catalog checks that have no recorded result."""
    run_key = ["agency_id", "run_id"]
    checks = add_row_numbers(
        catalog.select("check_name", "health_domain"), ["check_name"], "check_number"
    )
    expected_count = checks.count()
    recorded_checks = materialize_if_large(
        spread_join(
            evidence.select(*run_key, "check_name"), checks, ["check_name"]
        ).distinct()
    )
    missing_checks = (
        runs.filter(col("job_name") == MONITORING_JOB)
        .join(
            recorded_checks.groupBy(*run_key).agg(count("*").alias("checks_recorded")),
            run_key,
            "left",
        )
        .fillna(0, "checks_recorded")
        .filter(col("checks_recorded") < expected_count)
        .withColumn(
            "check_number", explode(sequence(lit(1).cast("long"), lit(expected_count)))
        )
        .join(recorded_checks, [*run_key, "check_number"], "left_anti")
    )
    return spread_join(
        materialize_if_large(missing_checks), checks, ["check_number"], "left"
    ).select(
        "run_id",
        "agency_id",
        "check_name",
        "health_domain",
        "started_at",
        col("status").alias("run_status"),
        "checks_recorded",
    )


def summarize_retry_chains(runs: DataFrame) -> DataFrame:
    """Return the attempt count and recovery time for the root run of each retry chain."""
    edges = runs.select(col("run_id").alias("node"), col("retry_of").alias("target"))
    # A retry whose parent run was purged from the log becomes the root of its own chain.
    valid_edges = spread_join(
        edges, runs.select(col("run_id").alias("target")), ["target"], "left_semi"
    )
    retry_stats = (
        resolve_chains(materialize_if_large(valid_edges))
        .join(runs, col("node") == col("run_id"))
        .groupBy(col("end").alias("run_id"))
        .agg(
            (count("*") + 1).alias("attempts"),
            F.max("hops").alias("max_depth"),
            F.min(_succeeded_at()).alias("retry_succeeded_at"),
        )
    )
    recovered_at = least(_succeeded_at(), "retry_succeeded_at")
    return runs.join(retry_stats, "run_id").select(
        col("run_id").alias("root_run_id"),
        "agency_id",
        "job_name",
        "attempts",
        "max_depth",
        recovered_at.alias("recovered_at"),
        (recovered_at - col("started_at")).cast("long").alias("recovery_seconds"),
    )


def _succeeded_at() -> Column:
    return when(col("status") == SUCCESS, col("ended_at"))
