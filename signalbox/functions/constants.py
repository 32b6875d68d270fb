"""Embed nested Python values as literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def constant(value: list | dict, data_type: DataType | str) -> Column:
    """Return a list or dict as a single literal column.

    ``lit`` builds one expression per element, which makes long lists slow to plan. This builds one
    expression regardless of length, and the optimiser constant-folds it.
    """
    return F.expr(constant_sql(value, data_type))


def constant_sql(value: list | dict, data_type: DataType | str) -> str:
    """Return the SQL equivalent of ``constant``, for expressions with many literals."""
    type_name = data_type if isinstance(data_type, str) else data_type.json()
    return f"from_json({string_literal_sql(json.dumps(value))}, {string_literal_sql(type_name)})"


def string_literal_sql(text: str) -> str:
    """Return a SQL literal for any string, hex-encoded so that no character needs escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
