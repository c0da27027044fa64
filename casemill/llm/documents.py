"""Shared helpers for document tables, which have a `doc_id`, a `text` and any pass-through columns.

A null text is treated as empty. Rows with the same doc_id and text are duplicates of one document,
and a null doc_id sorts last.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from casemill.session import ship_package

# Approximate amount of text that NumPy processes at a time, which bounds task memory. A text is never split.
BLOCK_BYTES = 2 << 20

# Names of the columns returned by `document_key_columns`.
KEY_COLUMNS = ["id", "digest"]

NULL_ID_SENTINEL = (1 << 63) - 1


def text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key_columns() -> dict[str, Column]:
    """Return the two non-null key columns that identify a document and define the corpus sort order."""
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        "digest": xxhash64(text()),
    }


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), *alias_columns(**columns))


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and append the results. A result replaces an input column of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # Use two selects: in a single one, a lambda would resolve an intermediate column to a same-named input column.
    computed = packed.select("row", struct(*alias_columns(**results)).alias("results"))
    return computed.select(
        *(col("row")[name].alias(name) for name in names), "results.*"
    )


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds `limit` by less than the size of their last element."""
    block_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    return block_slices(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of the `text` column as an Arrow UDF. It must return one value per text."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_blocks(texts, block_bytes):
                yield func(texts[block]).cast(arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call into every filter on its result.
    return arrow_udf(evaluate, spark_type).asNondeterministic()(text())


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], output_schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields any number of column dictionaries per batch."""
    ship_package(df.sparkSession)
    spark_schema = DataType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in func(batch):
                yield pa.record_batch(columns).select(arrow_schema.names).cast(
                    arrow_schema
                )

    return df.mapInArrow(evaluate, spark_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    output_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows to any number of output rows. The `text` column must be non-null."""
    return map_batches(
        df,
        lambda batch: (
            func(batch[block]) for block in text_blocks(batch["text"], block_bytes)
        ),
        output_schema,
    )


def take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the `KEY_COLUMNS` of a batch at the given row indices."""
    return {name: batch[name].take(row_indices) for name in KEY_COLUMNS}


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` lists by `parent_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )
