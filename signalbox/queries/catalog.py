"""Named query discovery for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from signalbox.queries import (
    bookings,
    files,
    loads,
    logs,
    models,
    refunds,
    table_work,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (logs, trips, bookings, refunds, models, loads, files, table_work)


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in discover_queries(module).items()
    }


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Find a module's public functions with the signature ``(spark, data_dir) -> DataFrame``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
