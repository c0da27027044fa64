"""Input tables for the corpus jobs.

- `documents`: doc_id, text, source, and any other columns
- `benchmark`: item_id, text
- `conversations`: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
