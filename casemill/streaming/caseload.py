"""Maintain the current caseload per county and month from a stream of staged loads."""

from pyspark.sql import DataFrame, SparkSession

from casemill.plans.silver.history import CurrentCaseload, has_county_month
from casemill.schemas import ELIGIBILITY_STAGED
from casemill.session import run_concurrently
from casemill.sources.store import VersionedTable


class LatestCaseload:
    """Keeps the latest record per county and month, and quarantines rows missing either key."""

    source = ELIGIBILITY_STAGED

    def __init__(self, spark: SparkSession, folder: str):
        self.current = CurrentCaseload(spark, f"{folder}/current")
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", ELIGIBILITY_STAGED
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.current.apply(batch_df),
            lambda: self.quarantine.append(
                batch_df.filter(~has_county_month()), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.current.table.read()
