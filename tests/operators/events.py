"""Random bursts of events for testing time-based operators against Python references."""

import random
from collections import defaultdict

from tests.building import time_at

EVENTS_SCHEMA = "key string, time timestamp, weight int"


def generate_bursty_events(seed, count=600):
    """Generate ``key, time, weight`` rows with a hot key, ties, and gaps of about five minutes."""
    rng = random.Random(seed)
    time_offsets = {
        "hot": 0.75,
        "calm": -7.0,
        "": 43_000.5,
        "before 1970": -1_704_890_000.25,
    }
    gaps = [0, 0, 0.25, 1, 40, 150, 299, 299.75, 300, 300.25, 900]
    events = []
    for key in rng.choices(list(time_offsets), weights=[6, 1, 1, 1], k=count):
        time_offsets[key] += rng.choice(gaps)
        events.append(
            (key, time_at(time_offsets[key]), rng.choice([0, 1, 2, 2**31 - 1]))
        )
    return rng.sample(events, count)


def build_timelines(events):
    """Group ``time, weight`` pairs by key, sorted by time and then by descending weight."""
    by_key = defaultdict(list)
    for key, time, weight in sorted(events, key=lambda event: (event[1], -event[2])):
        by_key[key].append((time, weight))
    return by_key.items()
