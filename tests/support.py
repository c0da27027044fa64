"""Helpers for building test data, comparing results and inspecting query plans."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill import schemas
from casemill.sources import store
from casemill.vocabulary import AGE_BANDS, GOVERNED_REGIONS, PROCESSING_TYPES

LOADED_AT = datetime(2024, 2, 5, 8)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def county_list(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.COUNTY_REFERENCE, rows)


def make_caseload_row(**overrides) -> dict:
    """Build a valid staged caseload row, with optional column overrides."""
    row = {
        "agency_id": 1,
        "county_name": "Ash",
        "case_count": 4,
        "eligible_individual_count": 10,
    }
    row |= dict.fromkeys(AGE_BANDS.values(), 2)
    row |= {
        "total_payments": Decimal("100.00"),
        "report_month": "2024-01",
        "source_file": "a",
        "loaded_at": LOADED_AT,
    }
    return row | overrides


def make_processing_row(**overrides) -> dict:
    """Build a valid staged processing row, with optional column overrides."""
    row = {
        "agency_id": 1,
        "processing_type": "Applications",
        "region_code": "01",
        "disposed_count": 100,
    }
    row |= {"timely_count": 90, "source_percent": 0.9, "reporting_month": "2024-01"}
    return row | {"source_file": "a", "loaded_at": LOADED_AT} | overrides


def make_processing_month(**overrides) -> list[dict]:
    """Build all twenty rows for one agency and month, one per region and processing type."""
    pairs = (
        (region, processing_type)
        for region in GOVERNED_REGIONS
        for processing_type in PROCESSING_TYPES
    )
    return [
        make_processing_row(
            region_code=region, processing_type=processing_type, **overrides
        )
        for region, processing_type in pairs
    ]


def write_landing_files(
    folder: Path, dataset: str, agency: int | str, files: dict[str, str | bytes]
) -> str:
    """Write an agency's files to a landing folder under `folder`, and return the landing folder path."""
    agency_dir = folder / "landing" / dataset / str(agency)
    agency_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (agency_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder / "landing")


@contextmanager
def stopped_before_commit(path_ending: str) -> Iterator[None]:
    """Inject a failure just before committing a path that ends with `path_ending`, and expect the block to raise."""
    original_commit = store._commit

    def commit_or_fail(spark, path, *args):
        if path.endswith(path_ending):
            raise OSError("stopped for the test")
        original_commit(spark, path, *args)

    with patch.object(store, "_commit", commit_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def collect_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_values(df: DataFrame, column: str | Column) -> list:
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (1, str(value))
        return (0, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Doubles use a tolerance because summation order can vary."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right and type(left) is type(right)

    expected = sort_rows(expected)
    for left, right in zip(sort_rows(actual), expected):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_written_to(folder: str) -> Iterator[list[str]]:
    """Capture the final plan of each Parquet write in the block whose path contains `folder`."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **options):
        if folder in path:
            plans.append(get_final_plan(writer._df))
        original_write(writer, path, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def track_reads(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of `df` and a function that reports how many times it has been scanned so far."""
    spark, total_rows = df.sparkSession, df.count()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / total_rows


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
