"""Streaming ingestion of landed files into the Bronze layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from casemill.functions.logic import first_matching_label
from casemill.operators.combine import union_with_label, find_duplicate_keys
from casemill.plans.bronze.ingest import get_bronze_table
from casemill.plans.bronze.sheets import FILE_COLUMNS, bronze_rows, parse_sheet_lines
from casemill.schemas import LANDED_FILES, LONG, TEXT, build_schema
from casemill.session import run_concurrently
from casemill.sources.landing import CSV, is_ingestible_file
from casemill.sources.store import VersionedTable, materialize, scratch_copy
from casemill.vocabulary import REPORT_DATASETS

LEDGER_SCHEMA = build_schema(
    file_id=LONG,
    agency_id=LONG,
    dataset=TEXT,
    file_name=TEXT,
    report_month=TEXT,
    status=TEXT,
    rejection=TEXT,
    bronze_rows=LONG,
    required=("file_id", "status", "bronze_rows"),
)


class BronzeIngestion:
    """Maintains the two Bronze tables and an ingestion ledger with one row per file received."""

    source = LANDED_FILES

    def __init__(self, spark: SparkSession, folder: str):
        self.bronze = {
            dataset: get_bronze_table(spark, folder, dataset)
            for dataset in REPORT_DATASETS
        }
        self.ledger = VersionedTable(
            spark, f"{folder}/ledger", LEDGER_SCHEMA, bucket_by=["file_id"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Ingest the files that are not yet in the ledger.

        The ledger is written last. A batch replayed before that write sees the same files as new,
        and each Bronze table skips the append if it has already committed that batch ID.
        """
        is_sheet = col("dataset").isin(*REPORT_DATASETS) & is_ingestible_file(CSV)
        # Compare IDs only, reading just the matching ledger buckets. Usually there are no duplicates to exclude.
        ids_df = batch_df.select("file_id")
        seen_ids_df = (
            self.ledger.read_beside(ids_df)
            .select("file_id")
            .join(ids_df, "file_id", "left_semi")
        )
        duplicate_ids_df = materialize(
            union_with_label(
                "seen_in",
                {
                    "ledger": seen_ids_df,
                    "batch": find_duplicate_keys(ids_df, ["file_id"]),
                },
            )
        )
        files_df = batch_df.withColumn("content", when(is_sheet, col("content")))
        new_duplicate_ids_df = (
            duplicate_ids_df.groupBy("file_id")
            .agg(F.max("seen_in").alias("seen_in"))
            .filter("seen_in = 'batch'")
        )
        deduplicated_df = files_df.join(
            new_duplicate_ids_df, "file_id", "left_semi"
        ).dropDuplicates(["file_id"])
        new_files_df = files_df.join(
            duplicate_ids_df, "file_id", "left_anti"
        ).unionByName(deduplicated_df)
        with scratch_copy(
            parse_sheet_lines(new_files_df).withColumn(
                "rejection", when(is_sheet, col("rejection"))
            )
        ) as lines_df:
            append_tasks = (
                partial(
                    table.append,
                    bronze_rows(lines_df.filter(col("dataset") == dataset), dataset),
                    batch_id,
                )
                for dataset, table in self.bronze.items()
            )
            run_concurrently(batch_df.sparkSession, *append_tasks)
            status_conditions = {
                "SKIPPED": ~is_sheet,
                "REJECTED": isnotnull("rejection"),
            }
            entries_df = lines_df.groupBy(*FILE_COLUMNS, "rejection").agg(
                count("row_idx").alias("bronze_rows")
            )
            self.ledger.append(
                entries_df.withColumn(
                    "status",
                    first_matching_label(status_conditions, otherwise="INGESTED"),
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.ledger.read()
