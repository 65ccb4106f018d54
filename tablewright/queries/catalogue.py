"""Discover built-in queries and run them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright import queries
from tablewright.sources.files import file_format, write_table


class Query(NamedTuple):
    """A query function and its reference SQL, if the query can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public ``(spark, data_dir)`` function in this package, by name."""
    registry = {}
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                registry[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return registry


def export_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> None:
    """Run a built-in query on a data directory and write its result as CSV or Parquet."""
    file_format(output_path)
    registry = discover_queries()
    if name not in registry:
        raise ValueError(
            f"There is no query {name}. Choose from: {', '.join(sorted(registry))}"
        )
    write_table(registry[name].run(spark, data_dir), output_path)
