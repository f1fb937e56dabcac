"""Jobs and reports. This layer holds the table-specific logic and hospital business rules.

Each package has a ``queries`` module whose functions take a SparkSession and a directory of tables
and return a DataFrame. Where a query can be expressed in SQL, the package's ``sql`` directory holds
an independent DuckDB reference implementation, which the tests compare it against.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

_PACKAGES = ("masking", "purging", "loading", "reports", "audits", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = (import_module(f"{__name__}.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def read_query_sql(package: str, name: str) -> str:
    """Read a query's reference SQL, e.g. ``read_query_sql("reports", "top_invoices")``."""
    return (files(__name__) / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
