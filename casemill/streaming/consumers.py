"""Run stream consumers against a live feed or a replay of historical data."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill.sources.feeds import Feed, consume_batches, create_replay_feed


class StreamConsumer(Protocol):
    """Maintains persisted tables from a stream of rows with the `source` schema."""

    source: StructType

    def __init__(self, spark: SparkSession, folder: str): ...

    def absorb(self, batch_df: DataFrame, batch_id: str, /) -> None:
        """Process one micro-batch. After a restart, the same rows are redelivered with the same batch ID."""

    def read(self) -> DataFrame:
        """Return the current result table."""


def run_consumer(
    spark: SparkSession,
    consumer_cls: type[StreamConsumer],
    feed: Feed,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update the tables in `folder` from a feed, resuming from the last checkpoint."""
    consumer = consumer_cls(spark, folder)
    consume_batches(
        feed.open(spark, consumer_cls.source),
        consumer.absorb,
        f"{folder}/progress",
        trigger_interval,
    )
    return consumer.read()


def backfill(
    consumer_cls: type[StreamConsumer],
    history_df: DataFrame,
    arrival_time_col: str,
    folder: str,
    batches: int = 3,
) -> DataFrame:
    """Backfill the tables in `folder` by replaying `history_df` in approximately `batches` micro-batches.

    A folder is backfilled only once. Calling this again resumes an interrupted backfill; rows added
    to the history since the first call must be ingested through `run_consumer`.
    """
    spark = history_df.sparkSession
    consumer = consumer_cls(spark, folder)
    feed = create_replay_feed(history_df, arrival_time_col, batches, f"{folder}/replay")
    consume_batches(
        feed.open(spark, consumer_cls.source),
        consumer.absorb,
        f"{folder}/replay_progress",
    )
    return consumer.read()
