"""Flatten the nested documents of the two feeds into typed trips and bookings.

A *trip* is one train's stop at one station. A *booking* references its trip by station, platform
and scheduled departure. An item's id combines its document id and array position, so ids are
deterministic and duplicate items remain distinct. Documents read with a pruned item schema
produce only the columns that can be derived from the available fields.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import (
    Day,
    parse_date_range,
    parse_booking_time,
    parse_feed_date,
    parse_trip_time,
    seconds_between,
)
from signalbox.sources.tables import BOOKING_FIELDS

# Sort key that orders reports of the same trip from earliest to latest.
REPORT_ORDER = ("received_on", "doc_id", "item_pos")

_TRIP_TIMES = ("sked_arr_time", "sked_dep_time", "act_arr_time", "act_dep_time")
_TRIP_COLUMNS = ("station", "platform", "train_no", *_TRIP_TIMES)
_DELAYS = {
    "arr_delay": ("sked_arr_time", "act_arr_time"),
    "dep_delay": ("sked_dep_time", "act_dep_time"),
}


def filter_by_date_range(documents: DataFrame, first: Day, last: Day) -> DataFrame:
    """Filter documents to an inclusive date range, dropping those with unparseable dates."""
    return documents.filter(
        parse_feed_date(F.col("date")).between(*parse_date_range(first, last))
    )


def flatten_trips(
    documents: DataFrame, zone: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per trip, with its arrival and departure delays in seconds.

    Feed timestamps have no time zone and are interpreted in ``zone``. ``keep`` lists the document
    columns to pass through, and may also include ``item_pos``.
    """
    items = _explode_items(documents, "trips", "trip_id", "trip_date")
    parsers = dict.fromkeys(_TRIP_TIMES, partial(parse_trip_time, zone=zone))
    typed_cols = _parse_fields(items, _TRIP_COLUMNS, parsers)
    return with_delays(items.select(*keep, "trip_id", "trip_date", *typed_cols))


def with_delays(trips: DataFrame) -> DataFrame:
    """Add ``arr_delay`` and ``dep_delay``, each only if both of its timestamp columns exist."""
    return trips.withColumns(
        {
            name: seconds_between(F.col(scheduled), F.col(actual))
            for name, (scheduled, actual) in _DELAYS.items()
            if scheduled in trips.columns and actual in trips.columns
        }
    )


def flatten_bookings(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per booking, with ``keep`` columns. Non-finite prices become null."""
    items = _explode_items(documents, "users", "booking_id", "booking_date")
    typed_cols = _parse_fields(
        items,
        BOOKING_FIELDS,
        {"sked_dep_time": parse_booking_time, "price": _finite_or_null},
    )
    return items.select(*keep, "booking_id", "booking_date", *typed_cols)


def _explode_items(
    documents: DataFrame, feed: str, id_col: str, date_col: str
) -> DataFrame:
    return (
        documents.withColumn(date_col, parse_feed_date(F.col("date")))
        .select("*", F.posexplode(feed).alias("item_pos", "item"))
        .withColumn(id_col, F.concat_ws(":", "doc_id", "item_pos"))
    )


def _parse_fields(
    items: DataFrame,
    field_names: Iterable[str],
    parsers: Mapping[str, Callable[[Column], Column]],
) -> list[Column]:
    """Return the requested fields present in the item schema, applying parsers where defined."""
    available_fields = items.schema["item"].dataType.names
    fields = {
        name: F.col(f"item.{name}") for name in field_names if name in available_fields
    }
    return [
        parsers[name](field).alias(name) if name in parsers else field
        for name, field in fields.items()
    ]


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)
