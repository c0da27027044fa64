"""Job discovery for the CLI."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_LAYERS = (
    "bronze",
    "silver",
    "gold",
    "semantic",
    "monitoring",
    "reports",
    "models",
    "batch",
    "cash_aid",
)
_MODULES = (
    *(f"casemill.plans.{layer}.jobs" for layer in _LAYERS),
    "casemill.streaming.jobs",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `jobs` modules, keyed by name and ordered by layer."""
    return {
        name: member
        for module in map(importlib.import_module, _MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
