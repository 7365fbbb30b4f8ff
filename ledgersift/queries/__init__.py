"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that write layers or tables use a new directory under ``spark.checkpoint.dir`` and return
the written data; the input directory is never modified. Queries that can be expressed in SQL have
an equivalent DuckDB statement named ``<QUERY>_SQL``, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_local_func = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_local_func and list(inspect.signature(member).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = member
    return {name: query for name, query in queries.items() if not name.startswith("_")}
