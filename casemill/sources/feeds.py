"""Stream a directory of Parquet files, and replay historical data as such a feed."""

import math
import posixpath
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from casemill.functions.logic import is_true
from casemill.sources.filesystem import HadoopFolder
from casemill.sources.store import (
    get_current_release_path,
    get_latest_version,
    new_release,
    write_partitioned,
)


class Feed(NamedTuple):
    """A streaming source over a Parquet file or directory. Without `files_per_batch`, one batch reads all files."""

    path: str
    files_per_batch: int | None = None

    def open(self, spark: SparkSession, schema: StructType) -> DataFrame:
        parent_dir, name = posixpath.split(self.path.rstrip("/"))
        if not HadoopFolder(spark, parent_dir or ".").has(name):
            raise FileNotFoundError(f"There is no feed at {self.path}")
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern, which can also match a single file; a plain path must be a directory.
        return reader.parquet(posixpath.join(parent_dir, f"{{{name}}}"))


def consume_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Call `process_batch` with the rows and ID of each micro-batch not yet committed in `checkpoint_dir`.

    By default, return once all available data is processed. With a `trigger_interval` such as
    '5 minutes', keep polling for new files until the query is stopped.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint directory, so prefix them with the unique query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}/{batch_id}")

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def create_replay_feed(
    history_df: DataFrame, arrival_column: str, num_batches: int, path: str
) -> Feed:
    """Return a feed that replays historical data in about `num_batches` batches. It is written to `path` only once."""
    spark = history_df.sparkSession
    if not get_latest_version(spark, path).number:
        with new_release(spark, path) as release_dir:
            periods_df = history_df.withColumn(
                "period", _arrival_period_index(history_df, arrival_column, num_batches)
            )
            write_partitioned(periods_df, release_dir, "period")
    release_dir = get_current_release_path(spark, path)
    num_files = (
        spark.read.schema(history_df.schema)
        .parquet(release_dir)
        .select("_metadata.file_path")
        .distinct()
        .count()
    )
    return Feed(release_dir, math.ceil(num_files / num_batches))


def split_by_arrival_time(
    history_df: DataFrame, arrival_column: str, num_periods: int
) -> list[DataFrame]:
    """Split historical data into consecutive periods of similar size. Rows with equal timestamps stay together."""
    period = _arrival_period_index(history_df, arrival_column, num_periods)
    return [history_df.filter(period == index) for index in range(num_periods)]


def _arrival_period_index(
    history_df: DataFrame, arrival_column: str, num_periods: int
) -> Column:
    if num_periods < 1:
        raise ValueError("A history needs at least one period")
    epoch_seconds = (
        col(arrival_column) - lit("1970-01-01").cast("timestamp_ntz")
    ).cast("long")
    probabilities = [index / num_periods for index in range(1, num_periods)]
    boundaries = (
        history_df.select(epoch_seconds.alias("seconds")).approxQuantile(
            "seconds", probabilities, 0.01
        )
        if probabilities
        else []
    )
    return sum(
        (is_true(epoch_seconds > boundary).cast("int") for boundary in boundaries),
        lit(0),
    )
