"""Registry of queries by name, discovered from the public functions of each package's ``queries`` module.

Each query takes a session and a folder of raw feeds, and returns a DataFrame. A *report* is a query that
writes no tables and also accepts a lakehouse configuration in place of the folder.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    return _discover_queries("sources", "jobs", "streaming") | get_reports()


def get_reports() -> dict[str, Query]:
    return _discover_queries("plans", "quality", "analytics", "models")


def get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).partition("\n")[0]


def _discover_queries(*packages: str) -> dict[str, Query]:
    modules = [
        importlib.import_module(f"playa.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
