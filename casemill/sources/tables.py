"""Read input tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill.schemas import INPUT_TABLES
from casemill.sources.filesystem import HadoopFolder
from casemill.sources.store import VersionedTable


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, preferring plain Parquet at `<name>.parquet` over a job output at `<name>`."""
    folder = HadoopFolder(spark, data_dir)
    is_job_output = not folder.has(f"{name}.parquet") and folder.has(name)
    return f"{data_dir}/{name}" if is_job_output else f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_path(
        spark, resolve_table_path(spark, data_dir, name), INPUT_TABLES[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `path` as a versioned table if one exists there, otherwise as plain Parquet."""
    table = VersionedTable(spark, path, schema)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)
