"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Spark pushes filters on a derived column, including inferred null checks on join keys, below the
    projection, so the same text is parsed twice. A generator blocks this predicate pushdown. Use
    this only as a top-level column that is needed anyway, because generators are never pruned.
    """
    return F.explode(F.array(value))


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how ``func`` references it."""
    return F.transform(F.array(value), func)[0]
