"""Registry of built-in queries for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from locuslake import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every function in this package with the signature `(spark, data_dir)`, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                registry[name] = function
    return dict(sorted(registry.items()))


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL from the query's module, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
