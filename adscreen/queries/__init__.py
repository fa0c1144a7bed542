"""Predefined reports and jobs that run on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the
tables in :data:`adscreen.schema.TABLE_SCHEMAS` and is never modified; queries write their output to a
new directory under ``spark.checkpoint.dir``. Each group has a ``*_sql`` module with DuckDB reference
queries for its exact results, and the tests compare the two.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_GROUPS = (
    "ingestion",
    "profiling",
    "text",
    "preparation",
    "evaluation",
    "ledger",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the :data:`QUERY_GROUPS` modules, keyed by name."""
    modules = [import_module(f"{__name__}.{group}") for group in QUERY_GROUPS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
