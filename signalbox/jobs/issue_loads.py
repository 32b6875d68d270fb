"""Incrementally update daily issue counts from loads of new, late and duplicate logs.

Besides the counts, the store holds each load's ticks (see ``operators.bins``), partitioned by week,
and the bin anchor for each (user, issue) key. A new match affects only its own bin or, if it moves
the anchor, subsequent bins. A load therefore processes only its own keys, and only the weeks of its
matches unless an anchor moves. It counts their hits before and after the load and adds the delta to
the stored counts.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import to_utc_date
from signalbox.jobs.issues import DAILY_SCHEMA
from signalbox.operators.bins import first_per_bin, to_ticks
from signalbox.operators.joins import prefilter_by_keys, skew_join
from signalbox.plans.issues import (
    BURST_SECONDS,
    LOG_KEY,
    USER_ISSUE,
    alerts,
    tag_issues,
)
from signalbox.sources.loads import FLAGGED, UNDATED, LoadStore, week_partition

_COUNTS_SCHEMA = f"{DAILY_SCHEMA}, n_hits bigint"
_ANCHORS_SCHEMA = "user_id bigint, issue_name string, anchor bigint"
_ALERTS_SCHEMA = "issue_name string, first_day date, alert_day date, last_day date"


def read_daily_counts(store: LoadStore) -> DataFrame:
    """Read the daily counts across all loads applied so far."""
    return store.read("counts", DAILY_SCHEMA)


def read_current_alerts(store: LoadStore) -> DataFrame:
    """Read the critical issue streaks as of the last load applied with ``with_alerts`` enabled."""
    return store.read("alerts", _ALERTS_SCHEMA)


def apply_log_load(
    store: LoadStore,
    load_no: int,
    logs: DataFrame,
    patterns: DataFrame,
    with_alerts: bool = False,
) -> None:
    """Update the counts and, optionally, the alerts. An already applied ``load_no`` is skipped."""
    if store.has(load_no):
        return
    matches = tag_issues(
        logs.select(LOG_KEY).filter(F.col("user_id").isNotNull()), patterns
    )
    ticks = to_ticks(matches, USER_ISSUE, "dt", "num_occurrence")
    new_ticks = store.append("ticks", ticks, week_partition(F.col("second"))).rows
    anchor_changed = ~F.equal_null("anchor", "old_anchor")
    n_keys, load_weeks = _get_load_scope(new_ticks)
    affected_keys = store.append_flagged(
        "anchors", _get_affected_keys(store, new_ticks, n_keys), anchor_changed
    ).rows

    def read_stored_ticks(weeks: Iterable[int]) -> DataFrame:
        return store.read("ticks", ticks.schema, weeks)

    old_ticks = prefilter_by_keys(
        read_stored_ticks(load_weeks), affected_keys.select(USER_ISSUE), n_keys
    )
    if other_weeks := store.parts("ticks") - load_weeks:
        reanchored_keys = affected_keys.filter(F.col("anchor") < F.col("old_anchor"))
        n_reanchored, first_week = reanchored_keys.agg(
            F.count("*"), week_partition(F.min("old_anchor"))
        ).first()
        candidate_ticks = read_stored_ticks(
            week for week in other_weeks if first_week <= week < UNDATED
        )
        old_ticks = old_ticks.unionByName(
            prefilter_by_keys(
                candidate_ticks, reanchored_keys.select(USER_ISSUE), n_reanchored
            )
        )
    deltas = _compute_count_deltas(old_ticks, new_ticks, affected_keys)
    counts = (
        store.read("counts", _COUNTS_SCHEMA)
        .unionByName(deltas)
        .groupBy("issue_name", "dt_trunc")
        .agg(F.sum("sum").alias("sum"), F.sum("n_hits").alias("n_hits"))
        .filter(F.col("n_hits") > 0)
    )
    counts = store.replace("counts", counts).rows
    if with_alerts:
        store.replace("alerts", alerts(counts))
    store.commit(load_no)


def _get_load_scope(new_ticks: DataFrame) -> tuple[int, set[int]]:
    """Return the load's distinct key count and the week partitions its bins can overlap."""
    boundary_weeks = (
        week_partition(F.col("second") + sign * BURST_SECONDS) for sign in (-1, 1)
    )
    n_keys, *weeks = new_ticks.agg(
        F.count_distinct(*USER_ISSUE), *map(F.collect_set, boundary_weeks)
    ).first()
    return n_keys, set().union(*weeks)


def _get_affected_keys(
    store: LoadStore, new_ticks: DataFrame, n_keys: int
) -> DataFrame:
    """Return the load's keys with their earliest second (``since``), ``old_anchor`` and ``anchor``."""
    anchors = store.read("anchors", _ANCHORS_SCHEMA, [FLAGGED])
    anchors = prefilter_by_keys(
        anchors, new_ticks.select(USER_ISSUE).distinct(), n_keys
    )
    return (
        new_ticks.unionByName(anchors, allowMissingColumns=True)
        .groupBy(USER_ISSUE)
        .agg(
            F.count("first").alias("n_ticks"),
            F.min("second").alias("since"),
            F.min("anchor").alias("old_anchor"),
        )
        .filter(F.col("n_ticks") > 0)
        .withColumn("anchor", F.least("since", "old_anchor"))
    )


def _compute_count_deltas(
    old_ticks: DataFrame, new_ticks: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Return signed hits in the affected range: -1 retracts previous hits and +1 adds current ones.

    A bin at the range boundary may be truncated, but equally for both signs, so it cancels out.
    """
    ticks = old_ticks.withColumn("signs", F.lit([-1, 1])).unionByName(
        new_ticks.withColumn("signs", F.lit([1]))
    )
    in_affected_range = F.col("second").isNull() | (
        F.col("second") > F.col("since") - BURST_SECONDS
    )
    sign = F.col("sign")
    signed_ticks = (
        skew_join(ticks, affected_keys, USER_ISSUE)
        .filter(in_affected_range)
        .withColumn("sign", F.explode("signs"))
        .withColumn(
            "anchor", F.when(sign < 0, F.col("old_anchor")).otherwise(F.col("anchor"))
        )
    )
    hits = first_per_bin(
        signed_ticks, [*USER_ISSUE, "sign"], "dt", "weight", BURST_SECONDS
    )
    return hits.select(
        "issue_name",
        to_utc_date(F.col("dt")).alias("dt_trunc"),
        (sign * F.col("weight")).alias("sum"),
        sign.alias("n_hits"),
    )
