"""Shared storage for checkpoints and intermediate tables.

Executors can be lost at any time, so data needed by later steps is never stored on them. On a
cluster, ``spark.checkpoint.dir`` must point to a directory that all nodes can access.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    directory = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not directory:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        directory = tempfile.mkdtemp(prefix="signalbox-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/signalbox/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, for plans that read it more than once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(
    df: DataFrame, prefix: str, folders_by: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This has more setup overhead than a checkpoint, but is compressed, columnar, and gives the
    optimiser accurate size statistics. Prefer it for wide rows and iterative joins. ``folders_by``
    names an optional partition column; filters on it benefit from partition pruning.
    """
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=folders_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
