"""Query entry points. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to choose the output path, call the
underlying job. Where a result can be expressed in plain SQL, the equivalent DuckDB query follows the function,
and the tests check that both return the same result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in this package's modules that take ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
