"""Catalog of built-in queries. Each takes a SparkSession and a directory of shop tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "ingest",
    "warehouse",
    "plans",
    "features",
    "training",
    "serving",
    "prediction",
    "insights",
)


def discover_queries() -> dict[str, Query]:
    """Return the queries from each package's ``queries`` module, keyed by name."""
    return collect_module_queries(
        *(import_module(f"shelfrank.{package}.queries") for package in _PACKAGES)
    )


def collect_module_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
