"""Built-in queries: each takes a SparkSession and a dataset and returns a DataFrame.

Queries that publish tables write them to a scratch directory; call the matching job in
``wardlens.jobs`` or ``wardlens.streaming`` to persist them. The ``*_sql`` modules contain DuckDB
SQL reference implementations that the tests use to verify the results independently.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "fhir",
    "omop",
    "readmissions",
    "penalties",
    "population",
    "labs",
    "models",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
