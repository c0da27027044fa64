"""Row numbering and running totals that never move a whole table or group into one task.

Rows are range-partitioned into slices of similar size. Each slice computes a local result and then
adds the total of the preceding slices as an offset. Range boundaries are sampled, so the slices are
materialized: both steps, and any retried task, must see the same partitioning.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from casemill.operators.joins import join_on
from casemill.sources.store import materialize

SLICE_COLUMN = "_slice"

# monotonically_increasing_id() stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Number all rows from `start` without gaps. Tied rows get consecutive numbers."""
    # Break ties by input partition ID so that large runs of identical rows do not cause skew.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    sliced_df = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                output_column: monotonically_increasing_id().bitwiseAND(
                    _ROW_OFFSET_MASK
                ),
            }
        )
    )
    slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=start,
    )
    return sliced_df.withColumn(
        output_column, col(output_column) + get(lit(list(offsets)), SLICE_COLUMN)
    ).drop(SLICE_COLUMN)


def add_group_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the `SLICE_COLUMN` that `add_running_total` requires. It is non-decreasing in each group's sort order."""
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def add_running_total(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of a non-null `value` within each group, including the current row."""
    slice_window = (
        Window.partitionBy(*group_by, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced_df.groupBy(*group_by, SLICE_COLUMN)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *group_by,
            SLICE_COLUMN,
            F.sum("_subtotal").over(offset_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    # Only a slice's first group can start in an earlier slice, so `offsets` has at most one row per slice.
    local_totals = sliced_df.withColumn(output_column, F.sum(value).over(slice_window))
    totals = join_on(
        local_totals,
        broadcast(offsets),
        [*group_by, SLICE_COLUMN],
        "left",
        nulls_match=True,
    )
    return totals.withColumn(
        output_column, col(output_column) + zeroifnull("_carried")
    ).drop("_carried")


def row_number_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, for groups of any size."""
    return add_running_total(
        add_group_slices(df, group_by, order_by),
        group_by,
        order_by,
        lit(1),
        output_column,
    ).drop(SLICE_COLUMN)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    When `n` is within the window group limit threshold, Spark keeps only `n` rows per group before the shuffle.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = row_number_per_group(df, group_by, order_by, output_column)
    else:
        ranked = df.withColumn(
            output_column,
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    return ranked.filter(col(output_column) <= n).withColumn(
        output_column, col(output_column).cast("int")
    )
