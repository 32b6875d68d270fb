"""Random logs, trips and bookings with low cardinality, so ties and boundary cases are common.

All data is synthetic.
"""

import math
import random
from datetime import timedelta

from tests.awkward_tables import EDGE_CASE_ROWS
from tests.building import time_at, make_booking, make_document, make_log, make_trip

# Day offsets near month and named-query period boundaries, plus seven consecutive days.
_DAYS = [-41, -40, -38, -37, -10, -9, 21, 22, 40, 41, *range(47, 54), 74, 75, 81, 82]
_DAYS_LATE = [0, 0, 0, 0, -1, 1, 2, 3, 7, 8, 14, 15, 60]
_MIDNIGHT = 43_200

_LETTERS = 'aaab \r\n";\\é🚆12'
_PATTERNS = [
    ("a", "aa"),
    ("ab", "aba"),
    ("", "b"),
    ("b\n", "\r\n"),
    ('"', ""),
    ("🚆", "\\"),
]

_STATIONS = ["A", "A", "A", "a", " A", "B", "Other", "", "🚆", "￮", None]
_DELAYS = [None, -5, 0, 0.5, 30, 59.5, 60, 60, 61, 300]
_PRICES = [None, 0.0, -3.5, 10.0, 10.0, 99.99, 1e5, math.nan, -math.inf]
_CLASSES = [None, "VIP", "VIP", "vip", "STANDART", "ECONOM"]


def generate_random_rows(seed):
    """Return rows for every source table, using EDGE_CASE_ROWS for tables not generated here."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_received_date(event_time):
        return (event_time + timedelta(days=choice(_DAYS_LATE))).date()

    def random_log_record():
        offset_seconds = choice([0, 1, 150, 300, 600]) * rng.randint(-3, 3) + choice(
            [0, 0, 0.5, -1e-6]
        )
        event_time = time_at(_MIDNIGHT + offset_seconds, days=choice(_DAYS))
        message = "".join(rng.choices(_LETTERS, k=rng.randint(0, 7)))
        return (
            choice([None, -1, 0, 2, 9, 10, 11, 2**62]),
            message,
            choice([None, *[event_time] * 20]),
        )

    def random_trip(departure_time):
        fields = {
            "platform": choice([1, 1, 2, 2**32 + 1, None]),
            "train_no": choice([None, *"123456"]),
        }
        return make_trip(
            choice(_STATIONS),
            departure_time,
            choice(_DELAYS),
            choice(_DELAYS),
            **fields,
        )

    def random_booking(departure_time):
        booking_args = (
            choice([None, "", "01", *"1234567"]),
            choice(_STATIONS),
            departure_time,
            choice(_PRICES),
        )
        return make_booking(
            *booking_args, choice(_CLASSES), platform=choice([1, 1, 2, None])
        )

    def random_document(doc_id, item_factory):
        base_time = time_at(days=choice(_DAYS))
        hour_offsets = rng.choices([0, 4, 10], k=rng.randint(0, 13))
        items = [
            item_factory(base_time + timedelta(hours=offset)) for offset in hour_offsets
        ]
        document_time = choice([None, base_time - timedelta(days=1), *[base_time] * 8])
        return make_document(
            doc_id, items, document_time, random_received_date(base_time)
        )

    log_records = rng.choices([random_log_record() for _ in range(2_000)], k=2_500)
    return {
        **EDGE_CASE_ROWS,
        "issue_patterns": _PATTERNS,
        "app_logs": [
            make_log(
                user_id,
                message,
                event_time,
                random_received_date(event_time or time_at()),
            )
            for user_id, message, event_time in log_records
        ],
        "trip_docs": [
            random_document(doc_id, random_trip) for doc_id in range(-3, 120)
        ],
        "booking_docs": [
            random_document(doc_id, random_booking) for doc_id in range(250)
        ],
    }
