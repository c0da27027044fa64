"""Maintain one alert per failed check and month from streamed monitoring results. No notifications are sent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from casemill.operators.combine import max_row_per_key
from casemill.schemas import (
    DATE,
    LONG,
    MONITORING_RESULTS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from casemill.sources.store import VersionedTable
from casemill.vocabulary import FAIL

_ALERT_KEY = {"agency_id": LONG, "check_name": TEXT, "reporting_month": DATE}
_PERIOD_FIELDS = {"first_failed_at": TIMESTAMP, "last_failed_at": TIMESTAMP}
_DETAIL_FIELDS = {"actual_value": TEXT, "message": TEXT}

FAILURES_SCHEMA = build_schema(
    **_ALERT_KEY,
    run_id=LONG,
    **_PERIOD_FIELDS,
    **_DETAIL_FIELDS,
    required=("agency_id",),
)
ALERTS_SCHEMA = build_schema(
    **_ALERT_KEY,
    **_PERIOD_FIELDS,
    failing_runs=LONG,
    **_DETAIL_FIELDS,
    required=("agency_id",),
)


class FailureAlerts:
    """Maintains the alerts table, backed by one row per alert and failing run to avoid double counting."""

    source = MONITORING_RESULTS

    def __init__(self, spark: SparkSession, folder: str):
        self.failures = VersionedTable(
            spark,
            f"{folder}/failures",
            FAILURES_SCHEMA,
            "reporting_month",
            ["agency_id"],
        )
        self.alerts = VersionedTable(
            spark, f"{folder}/alerts", ALERTS_SCHEMA, "reporting_month", ["agency_id"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        failed_df = batch_df.filter(col("status") == FAIL).withColumns(
            dict.fromkeys(_PERIOD_FIELDS, col("run_timestamp"))
        )
        failures_df = self.failures.merge(
            failed_df.select(*FAILURES_SCHEMA.names),
            lambda stored, arrived: _aggregate_failures(
                stored.unionByName(arrived), [*_ALERT_KEY, "run_id"]
            ),
        )
        alerts_df = _aggregate_failures(
            failures_df, list(_ALERT_KEY), count("run_id").alias("failing_runs")
        )
        self.alerts.upsert(alerts_df, list(_ALERT_KEY))

    def read(self) -> DataFrame:
        return self.alerts.read()


def _aggregate_failures(
    failures_df: DataFrame, key_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with the first and last failure times and the latest failure's details."""
    first_failed_at = F.min("first_failed_at").alias("first_failed_at")
    return max_row_per_key(
        failures_df,
        key_cols,
        ["last_failed_at", *_DETAIL_FIELDS],
        first_failed_at,
        *extra_aggs,
    )
