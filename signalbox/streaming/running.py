"""Shared helpers for streaming jobs: sources, output tables and query startup.

A job stores its checkpoint and outputs under one ``root``, since neither is valid without the
other. When restarted with the same root, it resumes from the checkpoint.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.sources.loads import LoadStore
from signalbox.sources.tables import SCHEMAS
from signalbox.sources.workspace import is_local

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_source_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table's Parquet files from a directory and its subdirectories.

    ``files_per_batch`` splits a backlog into micro-batches, oldest files first.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir, recursiveFileLookup=True)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle, and a row is new if it has appeared in only one batch. Batches are
    identified by their start timestamp, which Spark records and reuses when it replays a batch.
    """
    is_new = F.min("_batch") == F.max("_batch")
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    return (
        timestamped.groupBy(stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class StreamRun:
    """Storage location, trigger and state store configuration for a streaming job.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the job runs until stopped.
    Otherwise it processes the available data and terminates.

    ``state_on_disk`` keeps the state in RocksDB, so that days of records need not fit in memory.
    Neither this option nor ``state_partitions`` can be changed after the first start.
    """

    root: str
    every: str | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True

    def store(self, spark: SparkSession) -> LoadStore:
        """Open the store that holds the job's tables."""
        return LoadStore(spark, f"{self.root}/tables")

    def start(
        self, stream: DataFrame, apply_load: Callable[[LoadStore, int, DataFrame], None]
    ) -> StreamingQuery:
        """Start the query, passing each uncommitted batch of updates to ``apply_load``."""
        store = None

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal store
            store = store or self.store(batch_df.sparkSession)
            if store.has(batch_id):
                # The batch is already committed, but must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_load(store, batch_id, batch_df)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _temporary_session_config(
            stream.sparkSession, self._settings(stream.sparkSession)
        ):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        n_partitions = self.state_partitions or _default_partitions(spark)
        return {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
            # No job waits for the watermark to emit results, so no-data batches are unnecessary.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **(_ROCKSDB_STATE_CONFIG if self.state_on_disk else {}),
        }


def _default_partitions(spark: SparkSession) -> int:
    """Return one partition per core locally, or the configured count on a cluster, as it may grow.

    Spark cannot coalesce small state partitions the way it does batch shuffle partitions.
    """
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_session_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the session config and restore it on exit. A stream copies the config at startup."""
    original_config = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
