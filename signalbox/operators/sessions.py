"""Sessionise events per key, starting a new session when the inactivity gap is exceeded.

Events are pre-aggregated into fixed time buckets (the ``cell`` column) as wide as the gap. All
events in a bucket belong to the same session, so only buckets need sorting. The number of buckets
per key and day is capped (288 for a five-minute gap) regardless of event volume, which bounds the
size of each window partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import MICROS_PER_SECOND
from signalbox.operators.joins import skew_join


def sessionise(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per session: ``session_start``, ``session_end``, ``n_events`` and ``sums``.

    A gap of exactly ``gap_seconds`` does not end a session. Timestamps must not be null.
    """
    sums = sums or {}
    return (
        _sessionise_buckets(events, keys, time_col, gap_seconds, sums)
        .groupBy(*keys, "session_start")
        .agg(
            F.max("latest").alias("session_end"),
            *(F.sum(name).alias(name) for name in ("n_events", *sums)),
        )
    )


def with_session(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_start`` and ``session_size`` to each event, both null if any key is null."""
    session_size = F.sum("n_events").over(Window.partitionBy(*keys, "session_start"))
    buckets = _sessionise_buckets(events, keys, time_col, gap_seconds, {}).select(
        *keys, "cell", "session_start", session_size.alias("session_size")
    )
    bucketed_events = events.withColumn("cell", _time_bucket(time_col, gap_seconds))
    return skew_join(bucketed_events, buckets, [*keys, "cell"], "left").drop("cell")


def _time_bucket(time_col: str, gap_seconds: int) -> Column:
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    return floor_div(F.unix_seconds(time_col), gap_seconds)


def _sessionise_buckets(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    buckets = events.groupBy(
        *keys, _time_bucket(time_col, gap_seconds).alias("cell")
    ).agg(
        F.min(time_col).alias("earliest"),
        F.max(time_col).alias("latest"),
        F.count("*").alias("n_events"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy("cell")
    idle_micros = F.unix_micros("earliest") - F.unix_micros(
        F.lag("latest").over(key_window)
    )
    is_new_session = F.coalesce(
        idle_micros > gap_seconds * MICROS_PER_SECOND, F.lit(True)
    )
    return buckets.withColumn(
        "opening", F.when(is_new_session, F.col("earliest"))
    ).withColumn("session_start", F.max("opening").over(key_window))
