"""Edge-case rows for every source table.

All data is synthetic, including the people, the keys and the deliberately malformed files.
"""

import json
import math

import pyarrow.parquet as pq

from signalbox.sources.tables import SCHEMAS
from tests.building import (
    MICROSECOND,
    make_arrow_table,
    time_at,
    make_booking,
    day,
    make_document,
    make_log,
    parse_time,
    make_trip,
)

FEBRUARY = day("2024-02-10")
MARCH = day("2024-03-05")
APRIL = day("2024-04-02")
LARGEST_ID = 2**63 - 1

ISSUE_PATTERNS = [
    ("Jam", "Jam at 2."),
    ("Jam again", "Jam again (.*)"),
    ("Echo", "aa"),
    ("Blank", ""),
    ("Збій", "Збій: 'it' \\ \"${user.name}\""),
    ("Never logged", "Never logged"),
]

APP_LOGS = [
    make_log(1, "Jam at 2.", time_at(0.9)),
    make_log(1, "Jam at 2.", time_at(0.9), MARCH),
    make_log(1, "Jam at 2. Jam at 2.", time_at(0.9)),
    make_log(1, "Jam at 2. early in the next bin", time_at(300)),
    make_log(1, "Jam at 2. late in the first bin", time_at(300) - MICROSECOND),
    make_log(1, "Jam at 2. after exactly five minutes", time_at(600)),
    make_log(1, "Jam that moves the anchor", time_at(-100), FEBRUARY),
    make_log(1, "Jam at 2. without a time", None),
    make_log(1, "Jam at 2.Jam at 2. without a time", None, MARCH),
    make_log(2, "Jam again (.*); Echo aaaaa\r\nBlank", time_at(43_100)),
    make_log(2, "Jam again, after midnight", time_at(43_250)),
    make_log(2, "jam at 2. JAM", time_at(1)),
    make_log(3, "Збій: 'it' \\ \"${user.name}\" 🚆\\", time_at(5)),
    make_log(3, "Echo aa before the epoch", parse_time("1969-12-31 23:59:59.5")),
    make_log(3, "Echo aa after the epoch", parse_time("1970-01-01 00:04:59")),
    make_log(
        4, "Echo aa from a clock far ahead", parse_time("2199-01-01"), day("2024-01-01")
    ),
    make_log(LARGEST_ID, "Echo aa", parse_time("2024-02-29 23:59:59.999999"), MARCH),
    make_log(-LARGEST_ID, "Echo", parse_time("2024-02-20")),
    make_log(None, "Jam at 2.", time_at(7)),
    make_log(None, None, None),
    make_log(None, None, None, APRIL),
    make_log(5, "", time_at(8)),
    make_log(5, "Ticket 007 of 12 sold", time_at(9)),
    make_log(6, "Ticket 8 of ١٢ sold", time_at(9)),
    *(
        make_log(7, "Blank", time_at(days=offset))
        for offset in (48, 49, 50, 51, 52, 54)
    ),
]

_MARCH_TIMESTAMP = time_at(days=55)
_MIDNIGHT = parse_time("2024-01-31 21:00")

TRIP_DOCS = [
    make_document(
        1,
        [
            make_trip(late=59.5, leaves_late=60),
            None,
            make_trip("Birch", late=60, leaves_late=59),
        ],
    ),
    make_document(2, [make_trip(late=-3, train_no="11")], received=MARCH),
    make_document(
        3,
        [
            make_trip("Cedar", late=None, leaves_late=None),
            make_trip("Cedar", platform=None),
        ],
    ),
    make_document(4, []),
    make_document(5, None),
    make_document(6, [make_trip("Other", late=90)], dated=None),
    make_document(
        7, [make_trip("Elm", late=90, train_no=None)], dated="Wed Feb 30 2024"
    ),
    make_document(
        8,
        [make_trip("Fir", platform=2**40), make_trip(None, late=70)],
        dated="Sun Jan 10 2024",
    ),
    make_document(
        9,
        [make_trip("Birch", time_at(4 * 3600), late=60, train_no="12")],
        received=FEBRUARY,
    ),
    make_document(
        10, [make_trip("Birch", time_at(8 * 3600 + 1), late=60, train_no="13")]
    ),
    make_document(
        11, [make_trip(sked_dep_time="Wed Jan 10 24:00:00 2024", act_arr_time="soon")]
    ),
    make_document(
        12, [make_trip(departs=_MIDNIGHT, late=5)], dated=parse_time("2024-02-01")
    ),
    make_document(
        13,
        [make_trip(departs=_MARCH_TIMESTAMP, late=20, leaves_late=12)],
        dated=_MARCH_TIMESTAMP,
    ),
    make_document(14, [make_trip("Birch", late=None)], received=APRIL),
]

BOOKING_DOCS = [
    make_document(
        1,
        [
            make_booking(travel_class="VIP"),
            make_booking(travel_class="VIP"),
            make_booking("01"),
            None,
        ],
    ),
    make_document(
        2, [make_booking(price=40.0, travel_class="STANDART")], received=MARCH
    ),
    make_document(
        3,
        [
            make_booking(None),
            make_booking(None, price=-5.0),
            make_booking("", travel_class=None),
        ],
    ),
    make_document(
        4,
        [
            make_booking("2", price=price, travel_class="VIP")
            for price in (None, math.nan)
        ],
    ),
    make_document(
        5,
        [
            make_booking("3", "Birch", price=math.inf),
            make_booking("3", "Cedar", travel_class="vip"),
        ],
    ),
    make_document(
        6,
        [
            make_booking("4", "Other"),
            make_booking("4", "Elm"),
            make_booking("4", "Birch"),
        ],
        dated=None,
    ),
    make_document(
        7,
        [
            make_booking("5", "alder"),
            make_booking("5", platform=2),
            make_booking("5", platform=None),
        ],
    ),
    make_document(
        8,
        [make_booking("6", sked_dep_time="2024-01-10 02:30:00 GMT-09:30")],
        received=FEBRUARY,
    ),
    make_document(
        9,
        [
            make_booking("6", sked_dep_time="2024-01-10 12:00:00"),
            make_booking("6", "Fir"),
        ],
    ),
    make_document(
        10, [make_booking("7", departs=_MIDNIGHT)], dated=parse_time("2024-01-31")
    ),
    make_document(
        11,
        [make_booking(user, departs=_MARCH_TIMESTAMP) for user in ("1", "￮", "🚆")],
        _MARCH_TIMESTAMP,
    ),
    make_document(
        12, [make_booking(str(10 + n), "Birch", price=n * 1.5) for n in range(31)]
    ),
    make_document(13, []),
    make_document(14, None),
]

_LOG_LINES = [
    "user_id;logs;dt",
    '+1;"a;b \\"c\\"";2024-01-05T07:30:00.250+03:00',
    "",
    ';"";',
    '"2"; padded ;"2024-01-05T07:30:00Z"',
    "user_id;logs;dt",
    "3;#not a comment;2024-01-05T07:30:00.123456-00:30",
    "4;two fields",
    "4;four;fields;",
    " ",
    "9223372036854775808;too large;",
    "5.0;fraction;never",
    "6;no such day;2024-02-30T07:30:00Z",
    "6;no offset;2024-01-05T07:30:00",
    "6;too fine;2024-01-05T07:30:00.1234567Z",
]

LOG_FILES = [
    (1, "\n".join(_LOG_LINES)),
    (2, "\r\n".join(_LOG_LINES) + "\r\n"),
    (3, ""),
    (4, "user_id;logs;dt\n"),
]


def _make_feed_file(feed, *item_lists):
    return feed, json.dumps(
        [{"date": "Wed Jan 10 2024", feed: items} for items in item_lists], indent=1
    )


_FEED_BODIES = [
    _make_feed_file(
        "trips",
        [make_trip("Zürich 🚆"), None, 7, [make_trip()]],
        [],
        None,
        {"station": "Alder"},
    ),
    _make_feed_file(
        "trips",
        [make_trip(platform=value, train_no=10) for value in ("4", 4.5, 2**40, True)],
    ),
    _make_feed_file(
        "trips", [{"Station": "Alder", "crew": [{"roles": [["guard"]], "note": None}]}]
    ),
    _make_feed_file(
        "users",
        [
            make_booking(7, price=12),
            make_booking(price="12"),
            make_booking(platform=2**40),
        ],
    ),
    _make_feed_file(
        "users", [make_booking(price=1e300), make_booking(price=None, platform=4.0)]
    ),
    ("users", '[{"trips": [{"platform": "x"}]}, {}]'),
    *(
        ("trips", body)
        for body in ("[]", "", " \r\n\t", "null", "{}", "[1]", "[{}, null]")
    ),
    *(("users", body) for body in ('[{"date": "Wed', "[{}] [{}]", "[{}],1", "<html>")),
]

PASSENGERS = [
    ("1", "éMIRU vask-ORM", 30, "Cook", 1, "aab c cd"),
    ("1", "o'neil  \tvan dal", 999, "cook", 0, "$ $$ \\\\ .."),
    ("01", None, -1, "Other", -5, "🚆 aa bb"),
    ("2", "", None, "", None, ""),
    ("3", " x", 30, None, 7, "   "),
    ("3", " x", 30, None, 7, "   "),
    ("99", "y", 41, "Nurse", 2, None),
    ("98", "z", 42, "Pilot", 2, "aa \t aa"),
    (None, None, 50, "Smith", None, "solid"),
]

PASS_PERIODS = [
    (1, "1", "2024-02-27", "2024-03-01"),
    (2, None, "2024-03-11", "2024-03-09"),
    (3, "1", "2024-01-05", "2024-01-05"),
    (4, "2", "2023-02-29", "2023-03-02"),
    (5, "2", "2024-1-5", "2024-01-06"),
    (6, "2", "2024-01-05", None),
]

REGION_REVENUE = [
    (2020, 1, "north", 2**40),
    (2020, 1, "north", 2**40),
    (2020, 1, "North", 1),
    (2020, 1, "east", None),
    (2020, None, "west", -4),
    (None, 2, "h.q.", 3),
    (None, None, None, 9),
]

EDGE_CASE_ROWS = {
    "app_logs": APP_LOGS,
    "issue_patterns": ISSUE_PATTERNS,
    "log_files": LOG_FILES,
    "trip_docs": TRIP_DOCS,
    "booking_docs": BOOKING_DOCS,
    "feed_files": [(file_id, *file) for file_id, file in enumerate(_FEED_BODIES)],
    "day_keys": [
        (" dummy-Ключ ", FEBRUARY),
        (" dummy-Ключ ", FEBRUARY),
        ("", day("2024-03-10")),
    ],
    "passengers": PASSENGERS,
    "pass_periods": PASS_PERIODS,
    "region_revenue": REGION_REVENUE,
}


def write_tables(output_dir, rows_by_table):
    """Write every source table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
