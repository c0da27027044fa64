"""Exactly-once loading of staged Parquet files into the typed warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, to_json, xxhash64

from casemill.functions.months import utc_now
from casemill.functions.ratios import money_total
from casemill.operators.combine import max_row_per_key
from casemill.operators.joins import spread_join
from casemill.schemas import MONEY, STAGED, WIDE_COUNT, override_column_types
from casemill.sources.feeds import Feed, consume_batches
from casemill.sources.filesystem import HadoopFolder
from casemill.sources.store import VersionedTable, materialize
from casemill.vocabulary import ELIGIBILITY, WORKBOOK_KEY, require_report_dataset

WAREHOUSE_SCHEMAS = {
    dataset: override_column_types(schema, avg_payment_per_case=MONEY)
    for dataset, schema in STAGED.items()
}


def stage(silver_df: DataFrame, dataset: str, staged_path: str) -> None:
    """Append the Silver rows of new or changed workbooks to staging, with `loaded_at` set to the current time."""
    require_report_dataset(dataset)
    spark = silver_df.sparkSession
    schema = STAGED[dataset]
    if HadoopFolder(spark, staged_path).names():
        # Sum the row hashes so that the digest is independent of row order.
        row_json = to_json(
            struct(*(name for name in schema.names if name != "loaded_at"))
        )
        digest = F.sum(xxhash64(row_json).cast(WIDE_COUNT)).alias("digest")
        loads_df = (
            spark.read.schema(schema)
            .parquet(staged_path)
            .groupBy(*WORKBOOK_KEY, "loaded_at")
            .agg(digest)
        )
        latest_loads_df = max_row_per_key(
            loads_df, WORKBOOK_KEY, ["loaded_at", "digest"]
        )
        changed_df = (
            silver_df.groupBy(*WORKBOOK_KEY)
            .agg(digest)
            .join(latest_loads_df, [*WORKBOOK_KEY, "digest"], "left_anti")
        )
        silver_df = spread_join(
            silver_df, materialize(changed_df), WORKBOOK_KEY, "left_semi"
        )
    silver_df.withColumn("loaded_at", utc_now()).select(*schema.names).write.parquet(
        staged_path, mode="append"
    )


def load_staged_files(
    spark: SparkSession, dataset: str, staged_path: str, warehouse_dir: str
) -> DataFrame:
    """Incrementally load new files from `staged_path` and return the full warehouse table."""
    require_report_dataset(dataset)
    table = VersionedTable(
        spark, f"{warehouse_dir}/{dataset}_loaded", WAREHOUSE_SCHEMAS[dataset]
    )
    staged_df = Feed(staged_path).open(spark, STAGED[dataset])
    # Casting a double to decimal rounds its shortest decimal representation, so 1.005 becomes 1.01.
    typed_df = staged_df.select(
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in table.schema
        )
    )
    consume_batches(typed_df, table.append, f"{table.path}/progress")
    return table.read()


def compute_control_totals(loaded_df: DataFrame, dataset: str) -> DataFrame:
    """Compute control totals per source file for reconciliation against the source."""
    if dataset == ELIGIBILITY:
        month_col = "report_month"
        volume_col = "case_count"
        amount_cols = {
            "total_payments": "total_payments",
            "average_checksum": "avg_payment_per_case",
        }
    else:
        month_col, volume_col, amount_cols = "reporting_month", "disposed_count", {}
    return loaded_df.groupBy(*WORKBOOK_KEY).agg(
        count("*").alias("row_count"),
        count_distinct(month_col).alias("month_count"),
        F.sum(volume_col).alias("volume"),
        *(money_total(column).alias(name) for name, column in amount_cols.items()),
    )
