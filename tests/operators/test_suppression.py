"""Rolling suppression gives the same result with sequential and join-based session processing."""

import pytest

from signalbox.operators.suppression import suppress_repeats
from tests.building import time_at, make_df
from tests.comparing import assert_rows
from tests.operators.events import (
    EVENTS_SCHEMA,
    generate_bursty_events,
    build_timelines,
)


def reference_suppression(events, cooldown_seconds):
    emitted = []
    for key, timeline in build_timelines(events):
        last_emitted_at = None
        for time, weight in timeline:
            if (
                last_emitted_at is None
                or (time - last_emitted_at).total_seconds() >= cooldown_seconds
            ):
                last_emitted_at = time
                emitted.append([key, time, weight, 0])
            emitted[-1][-1] += 1
    return emitted


def assert_suppressed(spark, events, max_walked):
    df = make_df(spark, EVENTS_SCHEMA, events)
    result = suppress_repeats(df, ["key"], "time", "weight", 300, max_walked)
    assert_rows(result, reference_suppression(events, 300))


@pytest.mark.parametrize("max_walked", [10_000, 100, 4])
def test_matches_python_reference(spark, max_walked):
    assert_suppressed(spark, generate_bursty_events(seed=5), max_walked)


def test_handles_key_with_no_inactivity_gap(spark):
    assert_suppressed(
        spark, [("busy", time_at(7 * n), n % 3) for n in range(1_500)], max_walked=100
    )
