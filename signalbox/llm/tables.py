"""Corpus table readers and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.sources.files import file_size

# Parquet writers close a row group at about this size.
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table for processing that costs far more per row than a shuffle.

    Spark cannot split a row group, so a small single-file table is repartitioned across all cores.
    """
    df = read_corpus_table(spark, data_dir, name)
    size_bytes = file_size(spark, f"{data_dir}/{name}.parquet")
    if size_bytes and size_bytes < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def document_key() -> Column:
    """Build a join and sort key that is never null, even if ``doc_id`` or ``text`` is.

    Rows with the same id and text count as one document. Keys sort by ascending id, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct, so input columns cannot collide with internal ones."""
    return docs.select(document_key(), F.struct("*").alias("row"))
