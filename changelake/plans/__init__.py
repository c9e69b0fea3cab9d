"""Ready-to-run jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output take a ``store_dir``, which defaults to a scratch directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "ingest",
    "messages",
    "silver",
    "reports",
    "replication",
    "changelog",
    "quarantine",
    "history",
    "streams",
    "forecasts",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions defined in the job modules that take ``spark`` and ``data_dir``."""
    registry = {}
    for module in (import_module(f"{__name__}.{name}") for name in _MODULES):
        for name, obj in vars(module).items():
            is_candidate = (
                inspect.isfunction(obj)
                and obj.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(obj).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                registry[name] = obj
    return registry
