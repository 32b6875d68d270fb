"""Bins anchored at each key's first event."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from signalbox.operators.bins import first_per_anchored_bin
from tests.building import time_at, make_df
from tests.comparing import assert_rows, get_final_plan, rows
from tests.operators.events import (
    EVENTS_SCHEMA,
    generate_bursty_events,
    build_timelines,
)


def reference_first_events(events, bin_seconds):
    for key, timeline in build_timelines(events):
        anchor = timeline[0][0].replace(microsecond=0)
        binned = [
            ((t - anchor).total_seconds() // bin_seconds, t, w) for t, w in timeline
        ]
        for bin_index, bin_events in groupby(binned, key=lambda event: event[0]):
            (_, time, weight), *remaining = bin_events
            yield key, int(bin_index), time, weight, 1 + len(remaining)


@pytest.mark.parametrize(
    "bin_seconds, hot_key_ticks",
    [(300, 10**6), (300, 100), (300, 0), (1, 100), (86_400, 100)],
)
def test_matches_python_reference_for_any_hot_key_threshold(
    spark, bin_seconds, hot_key_ticks
):
    events = generate_bursty_events(seed=bin_seconds)
    args = (["key"], "time", "weight", bin_seconds, True, hot_key_ticks)
    result = first_per_anchored_bin(make_df(spark, EVENTS_SCHEMA, events), *args)
    assert_rows(result, list(reference_first_events(events, bin_seconds)))


@pytest.mark.parametrize("hot_key_ticks", [0, 100])
def test_null_timestamps_form_one_bin_per_key(spark, hot_key_ticks):
    events = [
        ("a", None, 1),
        ("a", None, 3),
        ("a", time_at(), 2),
        ("b", None, 0),
        (None, time_at(), 4),
    ]
    args = (["key"], "time", "weight", 300, False, hot_key_ticks)
    assert_rows(
        first_per_anchored_bin(make_df(spark, EVENTS_SCHEMA, events), *args),
        [
            ("a", None, None, 3),
            ("a", 0, time_at(), 2),
            ("b", None, None, 0),
            (None, 0, time_at(), 4),
        ],
    )


def test_spreads_hot_key_across_partitions_with_single_scan(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = spark.range(90_000).select(
        F.least(F.col("id"), F.lit(1)).alias("key"),
        F.timestamp_seconds("id").alias("time"),
        (F.col("id") % 3).cast("int").alias("weight"),
    )
    bins = first_per_anchored_bin(events, ["key"], "time", "weight", 30)
    assert get_final_plan(bins).count("Range (") == 1
    partition_sizes = [
        size for _, size in rows(bins.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_rejects_zero_bin_width(spark):
    with pytest.raises(ValueError):
        first_per_anchored_bin(
            make_df(spark, EVENTS_SCHEMA, []), ["key"], "time", "weight", 0
        )
