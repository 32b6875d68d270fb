"""Test data builders. Naive timestamps are UTC, except in trips, which use local time (+03:00)."""

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalbox.sources.tables import SCHEMAS
from tests.comparing import to_naive_utc

ZONE = "+03:00"
START = dt.datetime(2024, 1, 10, 12)
MICROSECOND = dt.timedelta(microseconds=1)

day = dt.date.fromisoformat
parse_time = dt.datetime.fromisoformat


def time_at(seconds=0, days=0):
    """Return the timestamp at the given offset from ``START``."""
    return START + dt.timedelta(days=days, seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples. ``schema`` is a DDL string or the name of a source table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def column(spark, schema, values):
    """Build a single-column DataFrame from the given values."""
    return make_df(spark, schema, [(value,) for value in values])


def evaluate_column_function(spark, function, texts):
    """Apply a column function to strings and return results in order. Timestamps are naive UTC."""
    values = (
        column(spark, "text string", texts).select(function(F.col("text"))).toArrow()[0]
    )
    return to_naive_utc(values).to_pylist()


def make_log(user, text, event_time, received=None):
    """Build an ``app_logs`` row. ``received`` defaults to the event date."""
    return user, text, event_time, received or (event_time or START).date()


def make_trip(station="Alder", departs=START, late=0, leaves_late=0, **fields):
    """Build a trip with a scheduled ten-minute stop. Delays are in minutes, or None if unknown."""

    def format_local_time(minutes):
        return (
            f"{departs + dt.timedelta(hours=3, minutes=minutes):%a %b %d %H:%M:%S %Y}"
        )

    return {
        "station": station,
        "platform": 1,
        "train_no": "10",
        "sked_arr_time": format_local_time(-10),
        "sked_dep_time": format_local_time(0),
        "act_arr_time": None if late is None else format_local_time(late - 10),
        "act_dep_time": None if leaves_late is None else format_local_time(leaves_late),
        **fields,
    }


def make_booking(
    user="1",
    station="Alder",
    departs=START,
    price=100.0,
    travel_class="ECONOM",
    **fields,
):
    """Build a booking that matches the ``make_trip`` record with the same station and departure."""
    return {
        "user_id": user,
        "full_name": "Passenger",
        "station": station,
        "platform": 1,
        "sked_dep_time": f"{departs:%Y-%m-%d %H:%M:%S} UTC",
        "class": travel_class,
        "price": price,
        **fields,
    }


def make_document(doc_id, items, dated=START, received=None):
    """Build a trip or booking document row. ``dated`` is a datetime or the raw feed date value."""
    if isinstance(dated, dt.datetime):
        return doc_id, f"{dated:%a %b %d %Y}", items, received or dated.date()
    return doc_id, dated, items, received or START.date()


def make_feed_json(feed, documents):
    """Serialize feed document rows as multi-line JSON."""
    return json.dumps(
        [{"date": date, feed: items} for _, date, items, _ in documents], indent=2
    )


def make_log_csv(logs):
    """Serialize ``(user, text, event_time)`` tuples as CSV. The text must not require quoting."""
    lines = (
        f"{user};{text};{event_time.isoformat()}Z\n" for user, text, event_time in logs
    )
    return "user_id;logs;dt\n" + "".join(lines)
