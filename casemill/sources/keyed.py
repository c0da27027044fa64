"""Tables with one row per key that merge an increment using two scans and a single shuffle."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from casemill.operators.joins import join_on
from casemill.operators.sizes import is_small_input, will_broadcast
from casemill.sources.store import VersionedTable, scratch_copy

# Approximate cap on the rows sorted per task, regardless of increment size, so the sort fits in memory.
_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 25_000

# Rows copied without a shuffle stay in separate files. Above this many files per partition, they are compacted.
_FILES_PER_PARTITION = 16

# Tasks that share a partition mostly get whole slices of it, which co-locates groups and improves compression.
_SLICES_PER_PARTITION = 16

# Each group has its own HyperLogLog sketch of distinct keys, so trade accuracy for a small sketch.
_SKETCH_ERROR = 0.1


class KeyedTable(VersionedTable):
    """A table partitioned by month whose key includes `month_column` and the `bucket_by` columns.

    A group is the set of rows with equal values in these columns.
    """

    def reduce(
        self,
        increment_df: DataFrame,
        key: Sequence[str],
        aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> None:
        """Merge an increment into the table, aggregating existing and incoming rows to one row per key.

        `aggregate_fn(df, columns)` aggregates rows by the given columns. It must leave a single row
        unchanged, and return the same result if some of the rows were pre-aggregated.
        """
        base = self.version()
        row_slice = self._slice(base.buckets)
        distinct_keys = approx_count_distinct(xxhash64(*key), _SKETCH_ERROR)
        counts_df = increment_df.groupBy(self._group).agg(
            F.count("*").alias("_rows"), distinct_keys.alias("_keys")
        )
        with scratch_copy(counts_df) as groups_df:
            slice_stats = groups_df.groupBy(row_slice).sum("_rows", "_keys").collect()
            # All rows of a key go to one task, so pre-aggregate slices with many duplicates to limit skew.
            hot_slices = self._repetitive(slice_stats)
            if hot_slices:
                is_hot = row_slice["id"].isin(
                    [slice_key.id for slice_key in hot_slices]
                )
                increment_df = increment_df.filter(~is_hot).unionByName(
                    aggregate_fn(increment_df.filter(is_hot), key)
                )
            slice_sizes = Counter(
                {
                    slice_key: num_keys if slice_key in hot_slices else num_rows
                    for slice_key, num_rows, num_keys in slice_stats
                }
            )
            affected_folders = base.folders_of(
                {slice_key.part for slice_key in slice_sizes}
            )
            with self._split(
                self._read(affected_folders), len(affected_folders), groups_df
            ) as (matched_df, unmatched_df, matched_counts_df):
                slice_sizes.update(
                    dict(matched_counts_df.groupBy(row_slice).sum("_rows").collect())
                )
                shuffled_df = self._in_ranges(
                    matched_df.unionByName(increment_df).withColumn(
                        "_slice", row_slice["id"]
                    ),
                    key,
                    slice_sizes,
                )
                reduced_df = aggregate_fn(shuffled_df, [*key, "_task"]).drop("_task")
                new_folders = self._write(
                    reduced_df.unionByName(unmatched_df), base.buckets, gathered=True
                )
        self._swap(base, affected_folders, new_folders)

    @property
    def _group(self) -> list[str]:
        return [self.month_column, *self.bucket_by]

    def _slice(self, num_buckets: int) -> Column:
        """Return a struct of the row's partition (`part`) and the `id` of the hash slice that holds its group."""
        group_columns = (
            col(name).cast(self.schema[name].dataType) for name in self._group
        )
        partition = self._part(num_buckets)
        slice_index = pmod(F.hash(*group_columns), lit(_SLICES_PER_PARTITION))
        return struct(
            partition.alias("part"), xxhash64(partition, slice_index).alias("id")
        )

    def _tasks(self, rows: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK
        )
        return max(math.ceil(rows / _ROWS_PER_TASK), parallelism, 1)

    def _repetitive(self, slice_stats: Sequence[Row]) -> set[Row]:
        """Return the slices worth an extra scan because their duplicates would inflate the shuffle or skew a task."""
        total_rows = sum(num_rows for _, num_rows, _ in slice_stats)
        duplicate_counts = {
            slice_key: num_rows - num_keys
            for slice_key, num_rows, num_keys in slice_stats
            if num_rows - num_keys > min(num_rows / 5, _ROWS_PER_TASK)
        }
        threshold = (
            0
            if sum(duplicate_counts.values()) > total_rows / 5
            else total_rows / self._tasks(total_rows) / 5
        )
        return {
            slice_key
            for slice_key, count in duplicate_counts.items()
            if count > threshold
        }

    def _in_ranges(
        self, rows: DataFrame, key: Sequence[str], slice_sizes: Counter[Row]
    ) -> DataFrame:
        """Range-partition rows by slice, assigning an equal-sized range to each `_task`.

        Ranges co-locate rows by both key and table partition, so one shuffle serves the aggregation and the write.
        Bounds are computed from `slice_sizes`, whereas `repartitionByRange` would scan all rows to sample them.
        """
        num_tasks = self._tasks(slice_sizes.total())
        slice_keys = sorted(slice_sizes)
        if num_tasks == 1:
            return rows.drop("_slice").repartition(1).withColumn("_task", lit(0))
        offsets = accumulate(
            (slice_sizes[slice_key] for slice_key in slice_keys), initial=0
        )
        ranges = {
            slice_key.id: f"({slice_key.id}L, {offset}L, {slice_sizes[slice_key]}L)"
            for slice_key, offset in zip(slice_keys, offsets)
        }
        # Safe to broadcast: the slice count is bounded by the number of months and the bucket limit.
        slices_df = broadcast(
            self.spark.sql(
                f"VALUES {', '.join(ranges.values())} AS slices(_slice, _start, _size)"
            )
        )
        position = col("_start") + pmod(xxhash64(*key), "_size")
        assigned_df = slices_df.join(rows, "_slice").withColumn(
            "_task", (position * num_tasks / slice_sizes.total()).cast("int")
        )
        return assigned_df.drop(*slices_df.columns).repartitionById(num_tasks, "_task")

    @contextmanager
    def _split(
        self, existing_df: DataFrame, parts: int, groups_df: DataFrame
    ) -> Iterator[tuple[DataFrame, ...]]:
        """Split existing rows into those the incoming groups may change and those that can be copied without a shuffle.

        The third DataFrame holds the row counts of the first in `_rows`, along with the group columns.
        """
        full_rewrite = (
            existing_df,
            existing_df.limit(0),
            existing_df.withColumn("_rows", lit(1)),
        )
        if (
            not parts
            or is_small_input(existing_df)
            or len(existing_df.inputFiles()) > _FILES_PER_PARTITION * parts
        ):
            yield full_rewrite
            return
        counts_df = existing_df.groupBy(self._group).agg(F.count("*").alias("_rows"))
        # Force a sort-merge join: incoming groups grow with the input, but compress so well that Spark would broadcast them.
        incoming_groups_df = groups_df.select(self._group).hint("merge")
        with scratch_copy(
            join_on(counts_df, incoming_groups_df, self._group, nulls_match=True)
        ) as matched_counts_df:
            matched_groups_df = matched_counts_df.select(self._group)
            split_dfs = (
                join_on(
                    existing_df, matched_groups_df, self._group, how, nulls_match=True
                )
                for how in ("left_semi", "left_anti")
            )
            yield (
                (*split_dfs, matched_counts_df)
                if will_broadcast(matched_groups_df)
                else full_rewrite
            )
