"""Discovery of named queries: functions that take a session and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "jobs",
    "plans",
    "audits",
    "reports",
    "history",
    "streaming",
    "spatial",
    "entities",
    "models",
)


def discover_queries(packages: Sequence[str] = QUERY_PACKAGES) -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    queries = {}
    for package in packages:
        module = import_module(f"{__package__}.{package}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries
