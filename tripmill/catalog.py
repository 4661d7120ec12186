"""The named queries: ready-made runs over a folder that holds the standard tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("tripmill.jobs", "tripmill.models", "tripmill.reports")
_query_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Offer a function of (session, data folder) on the command line under its own name."""
    _query_registry[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    """Every named query, in alphabetical order."""
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_query_registry.items()))


def get_sql_definition(function: Query) -> str | None:
    """A query's result as plain DuckDB SQL, where the `sql` folder beside its code states one."""
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
