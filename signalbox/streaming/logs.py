"""Streaming jobs for log deduplication and aggregation.

A log is *on time* if it has an event time and arrived at most ``max_days_late`` days after its UTC
event date. Jobs with a lateness limit expect logs in ``received_on`` order. They keep state for a
log only while an on-time duplicate could still arrive, and route all other logs to a side output.
The daily counts job has no lateness limit and accepts all logs in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.functions.numbers import floor_div
from signalbox.functions.text import digest
from signalbox.functions.times import (
    SECONDS_PER_DAY,
    day_start_epoch_seconds,
    to_utc_date,
)
from signalbox.jobs.issue_loads import apply_log_load
from signalbox.plans.issues import BURST_SECONDS, LOG_KEY, is_timely, tag_issues
from signalbox.sources.loads import FLAGGED, UNFLAGGED, LoadStore, week_partition
from signalbox.sources.tables import SCHEMAS
from signalbox.sources.workspace import checkpoint_rows
from signalbox.streaming.running import StreamRun, deduplicate_stream

_WINDOW_KEY = ["issue_name", "window_start"]
_WINDOW_SCHEMA = "issue_name string, window_start timestamp, n_logs bigint, n_users bigint, occurrences bigint"


def start_log_dedup(
    logs: DataFrame, run: StreamRun, max_days_late: int = 7
) -> StreamingQuery:
    """Deduplicate on-time logs; see ``read_deduplicated_logs`` and ``read_rejected_logs``."""

    def process_batch(store: LoadStore, batch_id: int, batch: DataFrame) -> None:
        store.append_flagged("logs", batch, F.col("is_set_aside"))
        store.commit(batch_id)

    deduplicated = deduplicate_stream(
        _filter_on_time_logs(logs, "dt", max_days_late).select(*LOG_KEY, "clock")
    )
    return run.start(
        _union_rejected_logs(deduplicated, logs, max_days_late), process_batch
    )


def read_deduplicated_logs(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the deduplicated on-time logs written by ``start_log_dedup``."""
    return (
        run.store(spark).read("logs", SCHEMAS["app_logs"], [UNFLAGGED]).select(LOG_KEY)
    )


def read_rejected_logs(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read late or null-timestamp rows rejected by ``start_log_dedup``, including duplicates."""
    return run.store(spark).read("logs", SCHEMAS["app_logs"], [FLAGGED])


def start_window_counts(
    logs: DataFrame,
    patterns: DataFrame,
    run: StreamRun,
    max_days_late: int = 2,
    window_seconds: int = BURST_SECONDS,
) -> StreamingQuery:
    """Maintain exact match and user counts per issue and tumbling window.

    The stream emits each ``match`` once, plus one row with a null ``match`` per user, issue and
    window. This makes all metrics additive, so each batch just adds its partial counts to the
    table, including for windows that are still open. See ``read_window_counts``.
    """
    if not 1 <= window_seconds <= SECONDS_PER_DAY:
        raise ValueError("an interval must last between one second and one day")
    window_start = F.timestamp_seconds(
        floor_div(F.unix_seconds("dt"), window_seconds) * window_seconds
    )
    on_time_logs = _filter_on_time_logs(
        logs.withColumn("window_start", window_start), "window_start", max_days_late
    )
    match = F.struct("dt", "num_occurrence", digest(F.col("logs")).alias("digest"))
    issue_events = tag_issues(on_time_logs, patterns).select(
        *_WINDOW_KEY,
        "clock",
        "user_id",
        F.explode(F.array(match, F.lit(None))).alias("match"),
    )

    def process_batch(store: LoadStore, batch_id: int, batch: DataFrame) -> None:
        batch = checkpoint_rows(
            batch.withColumn("match", F.col("match.num_occurrence"))
        )
        store.append("set_aside", batch.filter("is_set_aside").select(logs.columns))
        partial_counts = (
            batch.filter(~F.col("is_set_aside"))
            .groupBy(_WINDOW_KEY)
            .agg(
                F.count("match").alias("n_logs"),
                F.count(F.when(F.isnull("match"), F.col("user_id"))).alias("n_users"),
                F.sum("match").alias("occurrences"),
            )
        )
        store.merge(
            "counts",
            partial_counts,
            week_partition(F.unix_seconds("window_start")),
            _sum_window_counts,
        )
        store.commit(batch_id)

    return run.start(
        _union_rejected_logs(deduplicate_stream(issue_events), logs, max_days_late),
        process_batch,
    )


def read_window_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the counts maintained by ``start_window_counts``."""
    return _sum_window_counts(run.store(spark).read("counts", _WINDOW_SCHEMA))


def read_uncounted_logs(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read late or null-timestamp rows rejected by ``start_window_counts``."""
    return run.store(spark).read("set_aside", SCHEMAS["app_logs"])


def start_daily_counts(
    logs: DataFrame, patterns: DataFrame, run: StreamRun, with_alerts: bool = False
) -> StreamingQuery:
    """Maintain daily counts, and optionally alerts, that match a batch run over all logs.

    A log of any age can shift its user's bins, so state can never be evicted. It is stored in
    tables instead; read them from ``run.store`` using ``jobs.issue_loads``.
    """

    def process_batch(store: LoadStore, batch_id: int, batch: DataFrame) -> None:
        apply_log_load(store, batch_id, batch, patterns, with_alerts)

    return run.start(logs, process_batch)


def _filter_on_time_logs(
    logs: DataFrame, time_column: str, max_days_late: int
) -> DataFrame:
    """Filter to on-time rows and add a watermarked ``clock`` column that drives state eviction.

    ``clock`` is ``time_column`` clamped to be later than the Unix epoch, the initial watermark.
    """
    return (
        logs.filter(is_timely(F.col("received_on"), max_days_late))
        .withColumn("clock", F.greatest(time_column, F.timestamp_seconds(F.lit(1))))
        .withWatermark("clock", _watermark_delay(max_days_late))
    )


def _union_rejected_logs(
    results: DataFrame, logs: DataFrame, max_days_late: int
) -> DataFrame:
    """Union the on-time results with the rejected logs, which are flagged by ``is_set_aside``.

    A query's watermark is the minimum across its branches. The rejected branch is watermarked on
    arrival date, which senders do not control, so a future-dated log cannot advance the watermark
    past on-time logs.
    """
    rejected = (
        logs.withColumn(
            "arrived",
            F.timestamp_seconds(day_start_epoch_seconds(F.col("received_on"))),
        )
        .withWatermark("arrived", _watermark_delay(max_days_late))
        .filter(~is_timely(to_utc_date(F.col("arrived")), max_days_late))
        .select(*logs.columns, F.lit(True).alias("is_set_aside"))
    )
    accepted = results.drop("clock").withColumn("is_set_aside", F.lit(False))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _watermark_delay(max_days_late: int) -> str:
    return f"{max_days_late + 1} days"


def _sum_window_counts(shares: DataFrame) -> DataFrame:
    metric_columns = (name for name in shares.columns if name not in _WINDOW_KEY)
    return shares.groupBy(_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
