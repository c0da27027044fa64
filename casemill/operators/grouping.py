"""Skew-aware repartitioning that co-locates only the groups small enough for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull

from casemill.operators.sizes import is_small_input, get_shuffle_partitions

# Hash partitioning assigns groups at random, so partitions are balanced only if each holds many groups.
_GROUPS_PER_PARTITION = 16


def partition_small_groups(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows of small groups, repartitioned by `column`, and the remaining rows, unshuffled.

    On the first DataFrame, aggregates and windows whose keys include the column need no further shuffle.
    Groups are counted eagerly, so pass join results through `materialize_if_large`. A small input
    is not worth counting and goes entirely into the second DataFrame, as do rows with a null key.
    """
    if is_small_input(df):
        return df.limit(0), df
    num_partitions = get_shuffle_partitions(df)
    num_buckets = num_partitions * _GROUPS_PER_PARTITION
    # The rollup adds the grand total, which sorts first. Fewer than `num_buckets` groups can exceed total / num_buckets.
    top_counts = df.rollup(column).count().orderBy(desc("count")).take(num_buckets)
    hot_keys = [
        value
        for value, count in top_counts
        if value is not None and count * num_buckets > top_counts[0]["count"]
    ]
    skip_shuffle = col(column).isin(hot_keys) | isnull(column)
    # Co-located rows compress well. Without an explicit partition count, Spark would coalesce them into larger sorts.
    return df.filter(~skip_shuffle).repartition(num_partitions, column), df.filter(
        skip_shuffle
    )
