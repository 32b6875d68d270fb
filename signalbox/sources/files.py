"""File and directory helpers for any file system that Spark supports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BYTE_ORDER_MARK = "\ufeff"


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file under ``path`` as one row: ``file_id`` (its path) and ``body``."""
    text = F.col("value")
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_id"), body.alias("body")
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return the file size in bytes, or None for a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    status = fs.getFileStatus(path)
    return status.getLen() if status.isFile() else None


def read_small_text(spark: SparkSession, file_path: str) -> str:
    """Read a small metadata file into a string."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_small_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a small metadata file atomically, so readers never see a partial write."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    _, temp_path = _resolve_hadoop_path(spark, f"{file_path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{file_path} was written by another run")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
