"""Throttle events per key: report an event, then suppress repeats for a cooldown period.

Each report depends on the previous one, so this cannot be expressed as a window function. However,
a long enough gap resets the state, so sessions can be processed independently. Short sessions are
collected into an array and scanned sequentially. Long sessions, such as those of a continuously
active account, are never collected. Instead, each timestamp is linked to the one that would be
reported next, and the resulting path is traversed from the session start using joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import MICROS_PER_SECOND
from signalbox.operators.graphs import find_reachable_nodes
from signalbox.operators.joins import skew_join
from signalbox.operators.sessions import with_session
from signalbox.sources.workspace import checkpoint_rows

# Maximum number of distinct timestamps to collect into a single array.
MAX_SCAN_SESSION_SIZE = 10_000

_REPORT_TYPE = "struct<at: bigint, weight: bigint, n_events: bigint>"


def suppress_repeats(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    cooldown_seconds: int,
    max_scan_size: int = MAX_SCAN_SESSION_SIZE,
) -> DataFrame:
    """Return one row per report with its time, the maximum weight at that time and ``n_events``.

    A key's next report is its earliest event at least ``cooldown_seconds`` after the last report.
    ``n_events`` counts the reported event and those it suppresses. Keys and timestamps must not be
    null.
    """
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    deduped = checkpoint_rows(
        events.groupBy(*keys, time_col).agg(
            F.max(weight_col).cast("bigint").alias("weight"),
            F.count("*").alias("n_events"),
        )
    )
    deduped = checkpoint_rows(
        with_session(deduped, keys, time_col, cooldown_seconds).select(
            *keys,
            F.unix_micros(time_col).alias("at"),
            "weight",
            "n_events",
            F.unix_micros("session_start").alias("start"),
            (F.col("session_size") > max_scan_size).alias("is_long"),
        )
    )
    reports = _suppress_by_scan(
        deduped.filter(~F.col("is_long")), keys, cooldown_micros
    )
    long_sessions = deduped.filter("is_long")
    if long_sessions.count():
        reports = reports.unionByName(
            _suppress_by_traversal(long_sessions, keys, cooldown_micros)
        )
    return reports.select(
        *keys,
        F.timestamp_micros("at").alias(time_col),
        F.col("weight").cast(events.schema[weight_col].dataType).alias(weight_col),
        "n_events",
    )


def _suppress_by_scan(
    events: DataFrame, keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    def build_state(closed: Column, current: Column) -> Column:
        return F.struct(closed.alias("closed"), current.alias("current"))

    def update_state(acc: Column, event: Column) -> Column:
        closed, current = acc["closed"], acc["current"]
        updated = current.withField("n_events", current["n_events"] + event["n_events"])
        return (
            F.when(current.isNull(), build_state(closed, event))
            .when(
                event["at"] < current["at"] + cooldown_micros,
                build_state(closed, updated),
            )
            .otherwise(build_state(F.concat(closed, F.array(current)), event))
        )

    reports = F.aggregate(
        "instants",
        build_state(
            F.array().cast(f"array<{_REPORT_TYPE}>"), F.lit(None).cast(_REPORT_TYPE)
        ),
        update_state,
        lambda acc: F.concat(acc["closed"], F.array(acc["current"])),
    )
    return (
        events.groupBy(*keys, "start")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "weight", "n_events"))).alias(
                "instants"
            )
        )
        .select(*keys, F.inline(reports))
    )


def _suppress_by_traversal(
    events: DataFrame, keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    def build_node(time_col: str) -> Column:
        return F.struct(*keys, F.col(time_col).alias("at"))

    start_nodes = events.filter(F.col("at") == F.col("start")).select(
        build_node("at").alias("node")
    )
    edges = _successors(events, [*keys, "start"], cooldown_micros).select(
        build_node("at").alias("node"), build_node("successor").alias("next")
    )
    report_bucket = floor_div(F.col("node.at"), cooldown_micros)
    cooldown_buckets = find_reachable_nodes(start_nodes, edges).select(
        *(F.col("node")[key].alias(key) for key in keys),
        F.col("node.at").alias("report"),
        F.explode(F.array(report_bucket, report_bucket + 1)).alias("cell"),
    )
    bucketed_events = events.withColumn("cell", floor_div(F.col("at"), cooldown_micros))
    return (
        skew_join(bucketed_events, cooldown_buckets, [*keys, "cell"])
        .filter((F.col("at") - F.col("report")).between(0, cooldown_micros - 1))
        .groupBy(*keys, "report")
        .agg(
            F.min_by("weight", "at").alias("weight"),
            F.sum("n_events").alias("n_events"),
        )
        .withColumnRenamed("report", "at")
    )


def _successors(
    events: DataFrame, session_keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Pair each timestamp with the first in its session at least ``cooldown_micros`` later.

    This is a bucketed forward as-of join: each cooldown's end time is sorted together with the
    timestamps in its time bucket. Each bucket's first timestamp is also copied into the previous
    bucket, and a session never skips a bucket, so the lookup stays within one bucket. Timestamps
    without a successor are dropped.
    """
    bucket = floor_div(F.col("at"), cooldown_micros).alias("cell")
    candidates = events.select(*session_keys, bucket, F.col("at").alias("candidate"))
    lookahead_candidates = candidates.groupBy(
        *session_keys, (F.col("cell") - 1).alias("cell")
    ).agg(F.min("candidate").alias("candidate"))
    probes = events.select(*session_keys, (bucket + 1).alias("cell"), "at")
    descending_window = (
        Window.partitionBy(*session_keys, "cell")
        .orderBy(
            F.coalesce("candidate", F.col("at") + cooldown_micros).desc(),
            F.asc_nulls_first("at"),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        candidates.unionByName(lookahead_candidates)
        .unionByName(probes, allowMissingColumns=True)
        .select(
            *session_keys,
            "at",
            F.min("candidate").over(descending_window).alias("successor"),
        )
        .dropna(subset=["at", "successor"])
    )
