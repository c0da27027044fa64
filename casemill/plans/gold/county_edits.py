"""Merge county list changes into the county dimension while keeping surrogate keys stable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from casemill.functions.logic import first_matching_label
from casemill.functions.ratios import money_total
from casemill.operators.combine import max_row_per_key, union_all
from casemill.operators.joins import spread_join
from casemill.operators.ordering import add_row_numbers
from casemill.operators.sizes import materialize_if_large
from casemill.plans.gold.dimensions import assign_county_keys
from casemill.plans.gold.facts import build_caseload_facts
from casemill.schemas import LONG, TEXT, build_schema
from casemill.sources.store import VersionedTable

RETIRE = "retire"
RETIRED = "RETIRED"

_BUSINESS_KEY = ("agency_id", "county_fips")
_ATTRIBUTES = ("county_name", "region_code")

_SCHEMA = build_schema(
    county_key=LONG,
    agency_id=LONG,
    county_fips=TEXT,
    county_name=TEXT,
    region_code=TEXT,
    merge_action=TEXT,
    required=("county_key", "agency_id", "merge_action"),
)


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest change per business key, ordered by `changed_at` and then `change_id`."""
    return max_row_per_key(
        changes, _BUSINESS_KEY, ["changed_at", "change_id", "change_type", *_ATTRIBUTES]
    )


class CountyDimension:
    """A persisted county dimension. Retired rows are soft-deleted so that their surrogate keys are never reused."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA)

    def start_from(self, counties: DataFrame) -> None:
        """Initialize the table from the county list if it does not exist yet."""
        if not self.table.exists():
            self.table.overwrite(
                assign_county_keys(counties).withColumn("merge_action", lit("KEPT"))
            )

    def apply(self, changes: DataFrame) -> None:
        """Upsert and retire counties. The merge is idempotent for keys and attributes."""
        all_counties = self.table.read()
        active_counties = self.read()
        latest_edits = get_latest_edits(changes)
        pending_edits = latest_edits.select(
            *_BUSINESS_KEY, struct("change_type", *_ATTRIBUTES).alias("edit")
        )
        action_conditions = {
            "KEPT": isnull("edit"),
            RETIRED: col("edit.change_type") == RETIRE,
        }
        merged_attributes = {
            name: when(col("merge_action") == "UPDATED", col(f"edit.{name}")).otherwise(
                col(name)
            )
            for name in _ATTRIBUTES
        }
        updated = (
            spread_join(active_counties, pending_edits, _BUSINESS_KEY, "left")
            .withColumn(
                "merge_action",
                first_matching_label(action_conditions, otherwise="UPDATED"),
            )
            .withColumns(merged_attributes)
        )
        upserts = latest_edits.filter(col("change_type") != RETIRE)
        new_counties = upserts.join(
            active_counties.select(*_BUSINESS_KEY).distinct(),
            list(_BUSINESS_KEY),
            "left_anti",
        )
        max_key = all_counties.agg(F.max("county_key")).first()[0] or 0
        inserted = add_row_numbers(
            new_counties, _BUSINESS_KEY, "county_key", start=max_key + 1
        )
        merged = union_all(
            updated,
            inserted.withColumn("merge_action", lit("INSERTED")),
            all_counties.filter(col("merge_action") == RETIRED),
        )
        self.table.overwrite(merged.select(*_SCHEMA.names))

    def read(self) -> DataFrame:
        """Return the active counties, each with its `merge_action` from the latest merge."""
        return self.table.read().filter(col("merge_action") != RETIRED)


def find_orphaned_facts(
    eligibility: DataFrame, counties: DataFrame, changes: DataFrame
) -> DataFrame:
    """Summarize the caseload facts that would be orphaned for each county that the changes retire."""
    retirements = get_latest_edits(changes).filter(col("change_type") == RETIRE)
    return (
        build_caseload_facts(
            eligibility,
            materialize_if_large(
                spread_join(counties, retirements, _BUSINESS_KEY, "left_semi")
            ),
        )
        .groupBy(*_BUSINESS_KEY)
        .agg(
            count("*").alias("orphan_rows"),
            F.min("reporting_month").alias("first_month"),
            F.max("reporting_month").alias("last_month"),
            money_total("total_payments").alias("total_payments"),
        )
    )
