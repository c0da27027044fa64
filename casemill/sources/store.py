"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves a corrupt table.
Here, each write goes to a new folder under `data/` and is committed by a numbered manifest under
`_versions/` that lists the output's folders. Until the manifest exists, readers see the previous
version. Versions are never deleted. Concurrent writers to the same output are not supported.
"""

import hashlib
import json
import math
import uuid
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, substring, when, xxhash64
from pyspark.sql.types import StructType

from casemill.functions.months import is_valid_month
from casemill.schemas import enforce_schema
from casemill.session import get_shared_dir, resolve_output_dir, writing_unsorted
from casemill.sources.filesystem import HadoopFolder

# Each row group is read by one task. Small row groups allow a single task's output, such as
# the rows of one very long sheet, to be read in parallel.
_PARQUET_OPTIONS = {"parquet.block.row.count.limit": 100_000}

BUCKET_BYTES = 32 << 20
_MAX_BUCKETS = 1024
_UNDATED_MONTH = "undated"

# Size-tiered compaction: an append merges a partition's similarly sized folders once there are this many.
_COMPACTION_FACTOR = 8

# When rebucketing, a task splits each file it reads into at most this many. Larger splits use a shuffle.
_LOCAL_SPLIT_FACTOR = 8


class Version(NamedTuple):
    """A snapshot of an output's folders. Tables also record folder sizes, the bucket count and any appended batch ID."""

    number: int
    folders: dict[str, int]
    buckets: int = 1
    batch: str | None = None

    def folders_of(self, parts: Collection[str]) -> set[str]:
        return {name for name in self.folders if _parse_partition(name) in parts}


def get_latest_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version, or an empty version 0 if there are no commits."""
    versions_dir = HadoopFolder(spark, f"{path}/_versions")
    # Version numbers are contiguous, so use exponential search instead of listing a stream's long history.
    upper_bound = 1
    while versions_dir.has(_version_file_name(upper_bound)):
        upper_bound *= 2
    number = bisect(
        range(1, upper_bound),
        False,
        upper_bound // 2,
        key=lambda candidate: not versions_dir.has(_version_file_name(candidate)),
    )
    return _read_version(spark, path, number) if number else Version(0, {})


@contextmanager
def new_release(
    spark: SparkSession, path: str, keep_earlier: bool = False
) -> Iterator[str]:
    """Yield a new folder path and commit it as the current release if the block succeeds."""
    base = get_latest_version(spark, path)
    folder = _new_data_folder()
    yield f"{path}/{folder}"
    _commit(spark, path, base, {folder: 0} | (base.folders if keep_earlier else {}))


def get_current_release_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed release."""
    folders = get_latest_version(spark, path).folders
    if not folders:
        raise FileNotFoundError(f"Nothing has been released at {path}")
    return f"{path}/{next(iter(folders))}"


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders from older versions and uncommitted writes that the current version does not reference."""
    version = get_latest_version(spark, path)
    if not version.number:
        raise FileNotFoundError(f"There is no stored output at {path}")
    active_dirs = {"/".join(folder.split("/")[:2]) for folder in version.folders}
    candidates = [
        f"data/{name}" for name in HadoopFolder(spark, f"{path}/data").names()
    ]
    for data_dir in sorted(active_dirs.difference(version.folders)):
        candidates += [
            f"{data_dir}/{partition}"
            for partition in HadoopFolder(spark, f"{path}/{data_dir}").names()
        ]
    return [
        f"{path}/{name}"
        for name in candidates
        if name not in active_dirs and name not in version.folders
    ]


def write_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write rows to a new folder as Parquet and return a DataFrame that reads them back."""
    rows.write.options(**_PARQUET_OPTIONS).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, partition_column: str, compression: str | None = None
) -> None:
    """Write rows to a new folder as Parquet, partitioned by `partition_column`, without a shuffle."""
    with writing_unsorted(rows.sparkSession):
        rows.write.options(**_PARQUET_OPTIONS).parquet(
            path, partitionBy=partition_column, compression=compression
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared directory, so they are computed once and survive executor loss."""
    return write_parquet(rows, resolve_output_dir(rows.sparkSession))


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits."""
    spark = rows.sparkSession
    with HadoopFolder(spark, get_shared_dir(spark)).scratch() as folder:
        yield write_parquet(rows, f"{folder}/rows")


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder as JSON Lines and return a DataFrame that reads them back."""
    rows.write.json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Commit a JSON report as a new release and return a DataFrame that reads it back. Earlier reports are retained."""
    with new_release(report.sparkSession, path) as folder:
        return write_json(report, folder)


class VersionedTable:
    """A versioned Parquet table with a declared schema, whose partitions are rewritten independently.

    Rows are partitioned by the month of `month_column` and a hash bucket of the `bucket_by` columns.
    The bucket count doubles as the table grows, keeping partitions at or below roughly `bucket_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        month_column: str | None = None,
        bucket_by: Sequence[str] = (),
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.month_column = month_column
        self.bucket_by = bucket_by
        self.bucket_bytes = bucket_bytes

    def version(self) -> Version:
        return get_latest_version(self.spark, self.path)

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `months`. Later writes do not affect the result."""
        return self._read(
            name
            for name in self.version().folders
            if months is None or _parse_month(name) in months
        )

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the partitions that `rows` map to."""
        return self._read(self._touched(self.version(), rows))

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Replace all rows and return the new snapshot."""
        base = self.version()
        self._replace(base, base.folders, rows)
        return self.read()

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append rows idempotently, skipping the write if this batch ID was already committed."""
        base = self.version()
        # Each attempt writes a marker file named after the version it intends to commit.
        attempts_dir = HadoopFolder(
            self.spark,
            f"{self.path}/_batches/{hashlib.sha256(batch.encode()).hexdigest()}",
        )
        attempted_versions = set(map(int, attempts_dir.names()))
        if any(
            _read_version(self.spark, self.path, number).batch == batch
            for number in attempted_versions - {base.number + 1}
        ):
            return
        if base.number + 1 not in attempted_versions:
            attempts_dir.create_text(str(base.number + 1), batch)
        tiers = {
            name: (_parse_partition(name), int(math.log(size + 1, _COMPACTION_FACTOR)))
            for name, size in base.folders.items()
        }
        tier_counts = Counter(tiers.values())
        folders_to_compact = {
            name
            for name, tier in tiers.items()
            if tier_counts[tier] >= _COMPACTION_FACTOR
        }
        rows = (
            enforce_schema(rows, self.schema).union(self._read(folders_to_compact))
            if folders_to_compact
            else rows
        )
        self._replace(base, folders_to_compact, rows, batch)

    def merge(
        self,
        increment_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the affected partitions as `merge_fn(existing_df, increment_df)` and return their rows."""
        base = self.version()
        affected_folders = self._touched(base, increment_df)
        return self._replace(
            base, affected_folders, merge_fn(self._read(affected_folders), increment_df)
        )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by `key` using null-safe equality. The key must determine the partition."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[name].eqNullSafe(updates_df[name]) for name in key
            ]
            return existing_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)

        self.merge(rows, merge_by_key)

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in folders]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if paths else df.limit(0)

    def _part(self, num_buckets: int) -> Column:
        # Null and invalid months share one partition value, so the calendar bounds the partition count.
        date_string = (
            col(self.month_column).cast("string") if self.month_column else lit("")
        )
        month = substring(date_string, 1, len("YYYY-MM"))
        bucket_columns = (
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        bucket = (
            pmod(xxhash64(*bucket_columns), lit(num_buckets))
            if num_buckets > 1
            else lit(0)
        )
        return concat_ws(
            "_", when(is_valid_month(month), month).otherwise(_UNDATED_MONTH), bucket
        )

    def _touched(self, base: Version, rows: DataFrame) -> set[str]:
        partitions = (
            {
                partition
                for (partition,) in rows.select(self._part(base.buckets))
                .distinct()
                .collect()
            }
            if base.folders
            else ()
        )
        return base.folders_of(partitions)

    def _replace(
        self,
        base: Version,
        old_folders: Collection[str],
        rows: DataFrame,
        batch: str | None = None,
    ) -> DataFrame:
        new_folders = self._write(rows, base.buckets)
        self._swap(base, old_folders, new_folders, batch)
        return self._read(new_folders)

    def _swap(
        self,
        base: Version,
        old_folders: Collection[str],
        new_folders: dict[str, int],
        batch: str | None = None,
    ) -> None:
        folders = {
            name: size for name, size in base.folders.items() if name not in old_folders
        } | new_folders
        bytes_per_month = sum(folders.values()) / max(
            len(set(map(_parse_month, folders))), 1
        )
        num_buckets = base.buckets
        while (
            self.bucket_by
            and bytes_per_month > num_buckets * self.bucket_bytes
            and num_buckets < _MAX_BUCKETS
        ):
            num_buckets *= 2
        if num_buckets > base.buckets:
            folders = self._write(
                self._read(folders),
                num_buckets,
                gathered=num_buckets <= _LOCAL_SPLIT_FACTOR * base.buckets,
            )
        if folders != base.folders or batch or not base.number:
            _commit(self.spark, self.path, base, folders, num_buckets, batch)

    def _write(
        self, rows: DataFrame, num_buckets: int, gathered: bool = False
    ) -> dict[str, int]:
        """Write rows to a new folder. Set `gathered` to skip the shuffle if each task holds only a few partitions."""
        folder = _new_data_folder()
        target_path = f"{self.path}/{folder}"
        rows = enforce_schema(rows, self.schema)
        if self.month_column or num_buckets > 1:
            partitioned_df = rows.withColumn("part", self._part(num_buckets))
            # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
            write_partitioned(
                (
                    partitioned_df
                    if gathered
                    else partitioned_df.hint("rebalance", "part")
                ),
                target_path,
                "part",
            )
        else:
            rows.write.options(**_PARQUET_OPTIONS).parquet(
                f"{target_path}/part={_UNDATED_MONTH}_0"
            )
        target_dir = HadoopFolder(self.spark, target_path)
        return {
            f"{folder}/{name}": target_dir.size(name) for name in target_dir.names()
        }


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _read_version(spark: SparkSession, path: str, number: int) -> Version:
    return Version(
        **json.loads(
            HadoopFolder(spark, f"{path}/_versions").read_text(
                _version_file_name(number)
            )
        )
    )


def _new_data_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _parse_partition(folder: str) -> str:
    return folder.rpartition("part=")[2]


def _parse_month(folder: str) -> str:
    return _parse_partition(folder).partition("_")[0]


def _commit(spark: SparkSession, path: str, base: Version, *content) -> None:
    version = Version(base.number + 1, *content)
    HadoopFolder(spark, f"{path}/_versions").create_text(
        _version_file_name(version.number), json.dumps(version._asdict())
    )
