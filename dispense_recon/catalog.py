"""Registry of queries, keyed by name.

A query is a public function that requires only `(spark, source)` and returns a DataFrame. Queries
are discovered by that signature, so new ones are automatically available on the command line.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "plans", "analytics", "streaming", "models")


@cache
def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in package order."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), _is_query
            )
            queries |= {
                name: query
                for name, query in functions
                if query.__module__ == module_info.name
            }
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source",
    ]
