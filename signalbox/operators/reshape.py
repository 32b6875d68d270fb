"""Reshape DataFrames by renaming or pivoting columns."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PIVOT_COLUMNS = 10_000


def rename_columns(
    df: DataFrame, column_mapping: Mapping[str, str], at_once: bool = False
) -> DataFrame:
    """Rename columns using an old-to-new name mapping, ignoring columns that do not exist.

    Renames are applied sequentially, so later entries see the results of earlier ones. With
    ``at_once``, they all apply to the original names, which allows swapping columns. Raises
    ``ValueError`` if the result would have duplicate column names (case-insensitive).
    """
    if at_once:
        renamed = df.toDF(*(column_mapping.get(name, name) for name in df.columns))
    else:
        renamed = df.withColumnsRenamed(dict(column_mapping))
    if len({name.lower() for name in renamed.columns}) < len(renamed.columns):
        raise ValueError(
            f"renaming would leave columns with equal names: {renamed.columns}"
        )
    return renamed


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    amount_col: str,
    values: Sequence[str] | None = None,
    max_columns: int = MAX_PIVOT_COLUMNS,
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``amount_col`` per key. Missing combinations are null.

    If ``values`` is omitted, an extra pass collects the distinct values and sorts them, with null
    first in a column named ``null``. Spark cannot write columns whose names differ only in case,
    so the less frequent of any colliding values get a numeric suffix, e.g. ``North_2``.
    """
    if values is None:
        names = _unique_column_names(
            _values_by_frequency(df, pivot_col, max_columns), keys
        )
        values = sorted(names, key=lambda value: (value is not None, value))
    else:
        names = _unique_column_names(values, keys)
    pivoted = df.groupBy(*keys).pivot(pivot_col, list(values)).agg(F.sum(amount_col))
    return pivoted.toDF(*keys, *(names[value] for value in values))


def _values_by_frequency(df: DataFrame, column: str, max_columns: int) -> list:
    frequencies = df.groupBy(F.col(column).alias("value")).count()
    top_rows = frequencies.orderBy(F.desc("count"), "value").take(max_columns + 1)
    if len(top_rows) > max_columns:
        raise ValueError(
            f"{column!r} has over {max_columns} values; group by it or list some"
        )
    return [row.value for row in top_rows]


def _unique_column_names(values: Iterable, reserved: Iterable[str]) -> dict:
    used_names = {name.lower() for name in reserved}
    names = {}
    for value in values:
        base_name = "null" if value is None else str(value)
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[value] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[value].lower())
    return names
