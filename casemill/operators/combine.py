"""Union, diff and deduplicate DataFrames, using aggregations that Spark partially computes before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Followed by a `groupBy`, this acts as a multi-way full outer join with null-safe key equality,
    in a single shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies the source of each row."""
    return union_all(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with its maximum `order_by` values, compared lexicographically with nulls lowest.

    `extra_aggs` are additional aggregates computed over all rows for the key.
    """
    grouped = df.groupBy(*key).agg(
        F.max(struct(*order_by)).alias("_greatest"), *extra_aggs
    )
    return grouped.select(
        *("_greatest.*" if name == "_greatest" else name for name in grouped.columns)
    )


def diff_rows(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return each distinct row whose count differs between the two DataFrames, with both counts."""
    tagged = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    return (
        tagged.groupBy(*left.columns)
        .agg(
            count_if("_is_left").alias(left_count_col),
            count_if(~col("_is_left")).alias(right_count_col),
        )
        .filter(col(left_count_col) != col(right_count_col))
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count in `copies`. Nulls compare as equal."""
    return df.groupBy(*key).agg(count("*").alias("copies")).filter(col("copies") > 1)
