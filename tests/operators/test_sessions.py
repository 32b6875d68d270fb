"""Sessionisation by inactivity gap."""

import pytest
from pyspark.sql import functions as F

from signalbox.operators.sessions import sessionise, with_session
from tests.building import MICROSECOND, time_at, make_df
from tests.comparing import assert_rows
from tests.operators.events import (
    EVENTS_SCHEMA,
    generate_bursty_events,
    build_timelines,
)


def reference_sessions(events, gap_seconds):
    for key, (first, *remaining) in build_timelines(events):
        session = [first]
        for time, weight in remaining:
            if (time - session[-1][0]).total_seconds() > gap_seconds:
                yield key, session
                session = []
            session.append((time, weight))
        yield key, session


@pytest.mark.parametrize("gap_seconds", [1, 300])
def test_sessions_match_python_reference(spark, gap_seconds):
    events = generate_bursty_events(seed=gap_seconds)
    sums = {"total": F.col("weight")}
    assert_rows(
        sessionise(
            make_df(spark, EVENTS_SCHEMA, events), ["key"], "time", gap_seconds, sums
        ),
        [
            (
                key,
                session[0][0],
                session[-1][0],
                len(session),
                sum(w for _, w in session),
            )
            for key, session in reference_sessions(events, gap_seconds)
        ],
    )


def test_adds_session_columns_to_each_event(spark):
    after_gap = time_at(600) + MICROSECOND
    events = [
        ("a", time_at(0), 1),
        ("a", time_at(300), 2),
        ("a", after_gap, 3),
        (None, time_at(0), 4),
    ]
    sessionised = with_session(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], "time", 300
    )
    assert_rows(
        sessionised.select("weight", "session_start", "session_size"),
        [(1, time_at(0), 2), (2, time_at(0), 2), (3, after_gap, 1), (4, None, None)],
    )
