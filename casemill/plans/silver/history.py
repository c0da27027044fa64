"""Incrementally update the Silver history tables when agencies restate their reports.

Caseload data is restated per county and processing data a whole month at a time. In both cases
only the partitions affected by a batch are rewritten, and reapplying a batch is safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from casemill.functions.logic import first_matching_label, is_true
from casemill.functions.months import is_valid_month
from casemill.operators.combine import max_row_per_key
from casemill.operators.joins import spread_join
from casemill.operators.sizes import materialize_if_large
from casemill.plans.counties import COUNTY, with_county_match
from casemill.schemas import (
    CASELOAD_MEASURE_TYPES,
    LONG,
    TEXT,
    TIMELINESS_STAGED,
    TIMESTAMP,
    build_schema,
)
from casemill.session import run_concurrently
from casemill.sources.keyed import KeyedTable
from casemill.sources.store import VersionedTable
from casemill.vocabulary import AGENCY_MONTH_KEY, CASELOAD_MEASURES

COUNTY_MONTH = (*COUNTY, "report_month")
COUNTY_MONTH_TYPES = {"agency_id": LONG, "county_match": TEXT, "report_month": TEXT}

_LOAD_TYPES = {
    "agency_id": LONG,
    "reporting_month": TEXT,
    "loaded_at": TIMESTAMP,
    "source_file": TEXT,
}
_LOADS_SCHEMA = build_schema(**_LOAD_TYPES, required=_LOAD_TYPES)


def has_county_month() -> Column:
    """Return whether a caseload row has a non-null county name and a valid report month."""
    return col("county_name").isNotNull() & is_true(is_valid_month("report_month"))


class CaseloadHistory:
    """A versioned table with one row per agency, county and month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            **COUNTY_MONTH_TYPES,
            **CASELOAD_MEASURE_TYPES,
            merge_action=TEXT,
            merged_in=LONG,
            required=COUNTY_MONTH,
        )
        self.table = VersionedTable(spark, path, schema, "report_month", ["agency_id"])

    def start_from(self, staged: DataFrame) -> None:
        """Initialize the table with the latest load for each county and month, unless it already exists."""
        if not self.table.exists():
            latest_rows = _deduplicate_county_months(
                staged.filter(has_county_month()), "loaded_at"
            )
            self.table.overwrite(
                latest_rows.withColumns(
                    {"merge_action": lit("KEPT"), "merged_in": lit(1).cast(LONG)}
                )
            )

    def upsert(self, silver: DataFrame) -> None:
        """Upsert published Silver rows, keeping the row with the highest (`source_file`, `row_idx`) per key."""
        next_version = self.table.version().number + 1

        def pack_measures(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(
                *COUNTY_MONTH, struct(*CASELOAD_MEASURES).alias(struct_name)
            )

        def merge_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
            action_conditions = {"KEPT": isnull("new"), "INSERTED": isnull("old")}
            return (
                pack_measures(existing, "old")
                .join(
                    pack_measures(
                        _deduplicate_county_months(batch, "source_file", "row_idx"),
                        "new",
                    ),
                    list(COUNTY_MONTH),
                    "full",
                )
                .withColumn("current", coalesce("new", "old"))
                .select(
                    *COUNTY_MONTH,
                    "current.*",
                    first_matching_label(action_conditions, otherwise="UPDATED").alias(
                        "merge_action"
                    ),
                    lit(next_version).cast(LONG).alias("merged_in"),
                )
            )

        self.table.merge(silver, merge_batch)

    def read(self) -> DataFrame:
        """Return all rows, each with its `merge_action` from the latest merge."""
        in_latest_merge = col("merged_in") == self.table.version().number
        action = when(in_latest_merge, col("merge_action")).otherwise("KEPT")
        return self.table.read().withColumn("merge_action", action).drop("merged_in")


class CurrentCaseload:
    """A keyed table with the latest staged load and the first load timestamp for each county and month."""

    def __init__(self, spark: SparkSession, path: str):
        timestamp_types = {"loaded_at": TIMESTAMP, "first_loaded_at": TIMESTAMP}
        schema = build_schema(
            **COUNTY_MONTH_TYPES,
            **CASELOAD_MEASURE_TYPES,
            **timestamp_types,
            required=(*COUNTY_MONTH, *timestamp_types),
        )
        self.table = KeyedTable(spark, path, schema, "report_month", ["agency_id"])

    def apply(self, staged: DataFrame) -> None:
        """Upsert staged loads, which may arrive out of order. Rows without a county or valid month are skipped."""

        def keep_latest(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
            first_loaded_at = F.min("first_loaded_at").alias("first_loaded_at")
            return max_row_per_key(
                df, key_cols, ["loaded_at", *CASELOAD_MEASURES], first_loaded_at
            )

        valid_rows = with_county_match(staged.filter(has_county_month())).withColumn(
            "first_loaded_at", col("loaded_at")
        )
        self.table.reduce(
            valid_rows.select(*self.table.schema.names), COUNTY_MONTH, keep_latest
        )


class ProcessingHistory:
    """A versioned table that holds only the rows of the latest load for each agency and month.

    A load is the set of rows sharing an agency, month, `loaded_at` and `source_file`, and must
    arrive in a single batch. Loads may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = VersionedTable(
            spark, f"{path}/rows", TIMELINESS_STAGED, "reporting_month", ["agency_id"]
        )
        self.loads = VersionedTable(
            spark, f"{path}/loads", _LOADS_SCHEMA, "reporting_month", ["agency_id"]
        )

    def apply(self, staged: DataFrame) -> None:
        """Merge an incremental batch of loads. Safe to retry after an interruption."""
        batch = staged.filter(is_valid_month("reporting_month"))
        # The load keys identify the affected partitions and superseded rows, so the batch needs only one more scan.
        incoming_loads = _distinct_loads(batch)
        run_concurrently(
            staged.sparkSession,
            lambda: self.rows.merge(
                incoming_loads,
                lambda existing, loads: _keep_latest_loads(existing, batch, loads),
            ),
            lambda: self.loads.merge(
                incoming_loads,
                lambda existing, incoming: existing.unionByName(incoming).distinct(),
            ),
        )

    def read(self) -> DataFrame:
        """Return the current rows with the number of superseded loads for their agency and month."""
        superseded_counts = (
            self.loads.read()
            .groupBy(*AGENCY_MONTH_KEY)
            .agg((count("*") - 1).alias("replaced_loads"))
        )
        non_key_cols = [
            name for name in TIMELINESS_STAGED.names if name not in AGENCY_MONTH_KEY
        ]
        return spread_join(
            self.rows.read().select(*AGENCY_MONTH_KEY, *non_key_cols),
            superseded_counts,
            AGENCY_MONTH_KEY,
            "left",
        )


def _deduplicate_county_months(df: DataFrame, *order_cols: str) -> DataFrame:
    return max_row_per_key(
        with_county_match(df), COUNTY_MONTH, [*order_cols, *CASELOAD_MEASURES]
    ).drop(*order_cols)


def _distinct_loads(df: DataFrame) -> DataFrame:
    return materialize_if_large(df.select(*_LOAD_TYPES).distinct())


def _keep_latest_loads(
    existing: DataFrame, batch: DataFrame, incoming_loads: DataFrame
) -> DataFrame:
    def union_with_new_flag(old: DataFrame, new: DataFrame) -> DataFrame:
        # A replayed load ties with its stored copy; `is_new` breaks the tie so only one is kept.
        return old.withColumn("is_new", lit(False)).unionByName(
            new.withColumn("is_new", lit(True))
        )

    all_rows = union_with_new_flag(existing, batch)
    all_loads = union_with_new_flag(_distinct_loads(existing), incoming_loads)
    order_cols = ["loaded_at", "source_file", "is_new"]
    load_key = [*AGENCY_MONTH_KEY, *order_cols]
    # Anti-join on superseded loads: there are far fewer than current ones, so they stay broadcastable at larger scale.
    superseded_loads = all_loads.exceptAll(
        max_row_per_key(all_loads, AGENCY_MONTH_KEY, order_cols)
    )
    return spread_join(
        all_rows.dropna(subset=load_key),
        materialize_if_large(superseded_loads),
        load_key,
        "left_anti",
    ).drop("is_new")
