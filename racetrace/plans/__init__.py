"""Named queries over a directory of tables.

A plan is a function ``(spark, data_dir, **parameters) -> DataFrame`` whose parameters all have defaults.
Plans never modify ``data_dir``; jobs that write output get a new directory in the shared workspace.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "loading",
    "stores",
    "stages",
    "upkeep",
    "lookups",
    "timelines",
    "charts",
    "weather",
    "results",
    "audits",
    "estimates",
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_plan(name, member)
    }


def _is_plan(name: str, member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not name.startswith("_")
    return is_public_function and "data_dir" in inspect.signature(member).parameters
