"""A persistent log of a run's stages, used to resume an interrupted run."""

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from casemill.sources.filesystem import HadoopFolder

log = logging.getLogger(__name__)


class StageLog:
    """A log stored as a directory with one small JSON file per stage attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, path)

    def entries(self) -> list[dict]:
        """Return all logged attempts, oldest first."""
        return [
            json.loads(self._folder.read_text(name)) for name in self._folder.names()
        ]

    def run(self, stage: str, action: Callable[[], dict]) -> dict:
        """Run a stage unless it has already succeeded, and return its metrics in either case.

        A stage interrupted before its entry is written runs again, so it must be idempotent.
        """
        previous_entries = self.entries()
        for entry in previous_entries:
            if entry["stage"] == stage and entry["status"] == "SUCCESS":
                log.info("Stage %s finished earlier and is skipped", stage)
                return entry["figures"]
        entry = {"stage": stage, "started_at": _utc_timestamp()}
        try:
            entry.update(figures=action(), status="SUCCESS")
            return entry["figures"]
        except BaseException as error:
            entry.update(status="FAILED", error=f"{type(error).__name__}: {error}")
            raise
        finally:
            log.info("Stage %s ended with %s", stage, entry["status"])
            self._folder.create_text(
                f"{len(previous_entries):06d}-{stage}.json",
                json.dumps({**entry, "ended_at": _utc_timestamp()}),
            )


def _utc_timestamp() -> str:
    return datetime.now(UTC).isoformat()
