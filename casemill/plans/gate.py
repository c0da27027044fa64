"""Result and error types for data quality gates."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class GateError(RuntimeError):
    """Raised when a quality gate has blocked at least one agency."""


class GateResult(NamedTuple):
    """A quality gate's persisted `report` and the `agency_id` of each `blocked` agency.

    Agencies are validated independently, and a gate never raises on its own, so one agency's bad
    file does not block the others. Use `raise_if_blocked` for all-or-nothing behavior.
    """

    name: str
    report: DataFrame
    blocked: DataFrame

    def warn_if_blocked(self) -> int:
        """Log a warning if any agencies were blocked, and return their count."""
        count = self.blocked.count()
        if count:
            log.warning(
                "The %s gate blocked %d agencies; its report says why", self.name, count
            )
        return count

    def raise_if_blocked(self) -> None:
        if count := self.blocked.count():
            raise GateError(
                f"The {self.name} gate blocked {count} agencies; its report says why"
            )
