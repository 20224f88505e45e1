"""Finding the ready-made queries: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "jobs",
    "sources",
    "operators",
    "tables",
    "plans",
    "quality",
    "market",
    "learning",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Every query by name. Each takes a session and a folder of data sets."""
    modules = [
        importlib.import_module(f"quayhouse.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """The DuckDB statement in ``sql/`` that gives the same rows, if SQL can state them."""
    file = resources.files(inspect.getmodule(query)) / "sql" / f"{query.__name__}.sql"
    return file.read_text("utf-8") if file.is_file() else None
