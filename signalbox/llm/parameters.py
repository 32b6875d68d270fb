"""Persist model parameters as a small Parquet table, so a fitted model can be reused across runs.

The table is plain data: any Parquet reader can inspect it, and loading it executes no stored code.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def write_parameters(
    spark: SparkSession, rows: Iterable[dict], schema: str, path: str
) -> None:
    """Write rows of Python values and NumPy vectors to ``path``; fail if it already exists."""
    indexed_rows = [{"place": index, **row} for index, row in enumerate(rows)]
    arrow_schema = to_arrow_schema(StructType.fromDDL(f"place int, {schema}"))
    spark.createDataFrame(
        pa.Table.from_pylist(indexed_rows, arrow_schema)
    ).write.parquet(path)


def read_parameters(spark: SparkSession, schema: str, path: str) -> list[dict]:
    """Read the rows saved by ``write_parameters`` in order; fail if a column is missing."""
    table = (
        spark.read.parquet(path)
        .select("place", *StructType.fromDDL(schema).names)
        .toArrow()
    )
    rows = table.sort_by("place").drop_columns("place").to_struct_array()
    return [
        {name: _from_arrow_scalar(value) for name, value in row.items()} for row in rows
    ]


def _from_arrow_scalar(value: pa.Scalar) -> object:
    return (
        value.values.to_numpy() if isinstance(value, pa.ListScalar) else value.as_py()
    )
