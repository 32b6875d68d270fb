"""Ingest CSV log files exactly once as they arrive, and record per-file statistics in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.sources.loads import FLAGGED, UNFLAGGED, LoadStore
from signalbox.sources.log_csv import parse_log_files
from signalbox.streaming.running import StreamRun

_LINE_SCHEMA = (
    "file_id bigint, line_no bigint, line string, user_id bigint, logs string, dt timestamp, "
    "reason string"
)
_LEDGER_SCHEMA = (
    "file_id bigint, n_good bigint, n_bad bigint, first_dt timestamp, last_dt timestamp"
)


def start_log_file_ingest(files: DataFrame, run: StreamRun) -> StreamingQuery:
    """Ingest a ``file_id, body`` stream, committing logs, quarantine and ledger atomically."""
    return run.start(files, _commit_file_batch)


def read_ingested_logs(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the valid lines of all ingested files as typed logs."""
    lines = run.store(spark).read("lines", _LINE_SCHEMA, [UNFLAGGED])
    return lines.select("file_id", "user_id", "logs", "dt")


def read_quarantined_lines(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the invalid lines of all ingested files, with line numbers and rejection reasons."""
    lines = run.store(spark).read("lines", _LINE_SCHEMA, [FLAGGED])
    return lines.select("file_id", "line_no", "line", "reason")


def read_file_ledger(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the valid and invalid line counts and time range per file, including empty files."""
    return run.store(spark).read("ledger", _LEDGER_SCHEMA)


def _commit_file_batch(store: LoadStore, batch_id: int, files: DataFrame) -> None:
    is_invalid = F.col("reason").isNotNull()
    lines = parse_log_files(files).withColumn("line", F.when(is_invalid, F.col("line")))
    written = store.append_flagged("lines", lines, is_invalid).rows
    valid_timestamp = F.when(~is_invalid, F.col("dt"))
    ledger = (
        written.unionByName(files.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            (F.count("line_no") - F.count("reason")).alias("n_good"),
            F.count("reason").alias("n_bad"),
            F.min(valid_timestamp).alias("first_dt"),
            F.max(valid_timestamp).alias("last_dt"),
        )
    )
    store.append("ledger", ledger)
    store.commit(batch_id)
