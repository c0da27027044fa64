"""Run one dataset through all layers. Each stage reads only the persisted output of the previous stage."""

import logging
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from casemill.plans.batch.stage_log import StageLog
from casemill.plans.bronze.ingest import get_bronze_table, ingest_sheets
from casemill.plans.gold.star import (
    CASELOAD_MART,
    PROCESSING_MART,
    Sources,
    Star,
    build_star,
    read_star,
)
from casemill.plans.silver.publish import publish_silver
from casemill.schemas import SILVER
from casemill.sources.landing import CSV
from casemill.sources.tables import read_path, read_table
from casemill.vocabulary import ELIGIBILITY

log = logging.getLogger(__name__)


class BatchResult(NamedTuple):
    """The dataset's Gold tables, with counts of rejected files and blocked agencies."""

    star: Star
    rejected_files: int
    blocked_agencies: int


def run_batch(
    files: DataFrame,
    dataset: str,
    data_dir: str,
    out_dir: str,
    run_id: str | None = None,
    program: str = "",
    formats: Collection[str] = (CSV,),
) -> BatchResult:
    """Process source files of the given formats through to Gold, using the county list and corrections in `data_dir`.

    Pass the `run_id` of an interrupted run to resume after its last completed stage.
    """
    spark = files.sparkSession
    bronze_path = get_bronze_table(spark, out_dir, dataset).path
    silver_path, report_path, gold_path = (
        f"{out_dir}/{dataset}_{name}" for name in ("silver", "report", "gold")
    )

    def run_bronze() -> dict:
        return {
            "rejected_files": ingest_sheets(
                files, dataset, out_dir, formats, program
            ).rejected.count()
        }

    def run_silver() -> dict:
        published = publish_silver(
            spark, dataset, bronze_path, silver_path, report_path, data_dir, program
        )
        return {"blocked_agencies": published.gate.warn_if_blocked()}

    def run_gold() -> dict:
        silver_df = read_path(spark, silver_path, SILVER[dataset])
        counties = read_table(spark, data_dir, "county_reference")
        if dataset == ELIGIBILITY:
            star = build_star(
                Sources(silver_df, None, counties), gold_path, CASELOAD_MART
            )
        else:
            star = build_star(
                Sources(None, silver_df, counties), gold_path, PROCESSING_MART
            )
        return {"tables": list(star)}

    run_id = run_id or uuid.uuid4().hex
    log.info("Running the %s batch as run %s", dataset, run_id)
    stage_log = StageLog(spark, f"{out_dir}/{dataset}_runs/{run_id}")
    metrics = (
        stage_log.run("bronze", run_bronze)
        | stage_log.run("silver", run_silver)
        | stage_log.run("gold", run_gold)
    )
    return BatchResult(
        read_star(spark, gold_path),
        metrics["rejected_files"],
        metrics["blocked_agencies"],
    )
