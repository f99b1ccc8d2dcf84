"""Discovery of the predefined queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from requestlake import queries


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every query package, keyed by name."""
    registry = {}
    for package in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if package.ispkg:
            members = inspect.getmembers(
                importlib.import_module(package.name), inspect.isfunction
            )
            registry |= {
                name: query
                for name, query in members
                if query.__module__ == package.name
            }
    return {name: query for name, query in registry.items() if not name.startswith("_")}
