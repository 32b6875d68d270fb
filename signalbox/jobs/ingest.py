"""Ingest raw files into typed tables and quarantine malformed input.

Most jobs take one row per file, with ``file_id`` and ``body``, from a table of delivered files or a
folder read by ``sources.files.read_whole_files``. Each job parses its input once and writes accepted
and quarantined rows to separate partitions in a single write, overwriting the previous output.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.evaluation import evaluate_once
from signalbox.plans.feed_quality import validate_files
from signalbox.plans.feeds import flatten_bookings, flatten_trips
from signalbox.sources.feed_json import feed_documents, parse_feed_files
from signalbox.sources.log_csv import parse_log_files, read_numbered_log_csv

_POSITION_COLUMNS = ["file_id", "doc_pos", "item_pos"]


class IngestResult(NamedTuple):
    """The accepted and quarantined rows written by an ingest job."""

    accepted: DataFrame
    quarantined: DataFrame


def ingest_log_files(files: DataFrame, output_dir: str) -> IngestResult:
    """Write valid CSV log lines as typed records, and quarantine invalid lines with a reason."""
    return _write_log_lines(parse_log_files(files), f"{output_dir}/logs")


def ingest_log_folder(spark: SparkSession, path: str, output_dir: str) -> IngestResult:
    """Ingest log files of any size from ``path``, with the same output as ``ingest_log_files``."""
    return _write_log_lines(read_numbered_log_csv(spark, path), f"{output_dir}/logs")


def ingest_trip_files(files: DataFrame, output_dir: str, zone: str) -> IngestResult:
    """Ingest trips from JSON. Files that are not an array of objects are quarantined unchanged."""
    trips = flatten_trips(
        _parse_documents(files, "trips"), zone, keep=[*_POSITION_COLUMNS, "body"]
    )
    return _write_feed_items(
        trips.drop("trip_id", "arr_delay", "dep_delay"), f"{output_dir}/trips"
    )


def ingest_booking_files(files: DataFrame, output_dir: str) -> IngestResult:
    """Ingest bookings from JSON. Files that are not an array of objects are quarantined unchanged."""
    bookings = flatten_bookings(
        _parse_documents(files, "users"), keep=[*_POSITION_COLUMNS, "body"]
    )
    return _write_feed_items(bookings.drop("booking_id"), f"{output_dir}/bookings")


def check_feed_files(files: DataFrame, output_dir: str) -> IngestResult:
    """Validate files of either ``feed`` and write each status, retaining ``body`` if not ``ok``."""
    is_ok = F.col("status") == "ok"
    statuses = validate_files(parse_feed_files(files)).select(
        "file_id",
        "feed",
        "status",
        "n_docs",
        "n_items",
        "n_mistyped",
        F.when(~is_ok, F.col("body")).alias("body"),
    )
    return _write_by_outcome(statuses, is_ok, f"{output_dir}/feed_files")


def _parse_documents(files: DataFrame, feed: str) -> DataFrame:
    """Parse files into documents. A malformed file yields one null item and retains its ``body``."""
    documents = feed_documents(files, feed)
    items = F.when(F.col("body").isNull(), F.col(feed)).otherwise(F.array(F.lit(None)))
    doc_id = F.concat_ws(":", "file_id", "doc_pos")
    return documents.withColumns({"doc_id": doc_id, feed: evaluate_once(items)})


def _write_log_lines(lines: DataFrame, path: str) -> IngestResult:
    is_valid = F.col("reason").isNull()
    lines = lines.withColumn("line", F.when(~is_valid, F.col("line")))
    accepted, quarantined = _write_by_outcome(lines, is_valid, path)
    return IngestResult(
        accepted.select("file_id", "user_id", "logs", "dt"),
        quarantined.select("file_id", "line_no", "line", "reason"),
    )


def _write_feed_items(items: DataFrame, path: str) -> IngestResult:
    accepted, quarantined = _write_by_outcome(items, F.col("body").isNull(), path)
    return IngestResult(accepted.drop("body"), quarantined.select("file_id", "body"))


def _write_by_outcome(df: DataFrame, is_accepted: Column, path: str) -> IngestResult:
    df = df.withColumn(
        "outcome", F.when(is_accepted, "accepted").otherwise("quarantined")
    )
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="outcome")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return IngestResult(
        *(
            stored_df.filter(F.col("outcome") == outcome).drop("outcome")
            for outcome in IngestResult._fields
        )
    )
