"""Maintain monthly timeliness rates from a stream of regional figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.functions.months import is_valid_month
from casemill.operators.combine import max_row_per_key
from casemill.plans.gold.facts import is_governed_region
from casemill.plans.reports.processing import compute_monthly_rates
from casemill.schemas import (
    DOUBLE,
    LONG,
    TEXT,
    TIMELINESS_STAGED,
    TIMESTAMP,
    build_schema,
)
from casemill.sources.store import VersionedTable
from casemill.vocabulary import PROCESSING_MEASURES, PROCESSING_TYPES

_RATE_KEY = {"agency_id": LONG, "reporting_month": TEXT, "processing_type": TEXT}
_FIGURE_KEY = {**_RATE_KEY, "region_code": TEXT}

FIGURES_SCHEMA = build_schema(
    **_FIGURE_KEY,
    loaded_at=TIMESTAMP,
    disposed_count=LONG,
    timely_count=LONG,
    required=_FIGURE_KEY,
)
RATES_SCHEMA = build_schema(
    **_RATE_KEY,
    region_count=LONG,
    total_disposed=LONG,
    total_timely=LONG,
    timeliness_rate=DOUBLE,
    required=_RATE_KEY,
)


class TimelinessRates:
    """Keeps the latest figures per region and recomputes the monthly rates from them.

    A running sum would be incorrect because a restatement must replace a region's figures, not add to them.
    """

    source = TIMELINESS_STAGED

    def __init__(self, spark: SparkSession, folder: str):
        self.figures = VersionedTable(
            spark, f"{folder}/figures", FIGURES_SCHEMA, "reporting_month", ["agency_id"]
        )
        self.rates = VersionedTable(
            spark, f"{folder}/rates", RATES_SCHEMA, "reporting_month", ["agency_id"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        valid_df = batch_df.filter(
            is_valid_month("reporting_month")
            & is_governed_region()
            & col("processing_type").isin(*PROCESSING_TYPES)
        )
        figures_df = self.figures.merge(
            valid_df.select(*FIGURES_SCHEMA.names), _merge_latest_figures
        )
        self.rates.upsert(
            compute_monthly_rates(figures_df).withColumnRenamed(
                "row_count", "region_count"
            ),
            list(_RATE_KEY),
        )

    def read(self) -> DataFrame:
        return self.rates.read()


def _merge_latest_figures(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return max_row_per_key(
        stored.unionByName(arrived),
        list(_FIGURE_KEY),
        ["loaded_at", *PROCESSING_MEASURES],
    )
