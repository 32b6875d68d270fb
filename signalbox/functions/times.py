"""Strict parsers for source dates and timestamps, and time-zone-independent calendar functions.

The column parsers return null for unexpected formats and for invalid dates or times.
"""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div
from signalbox.functions.text import null_unless_matches, matches_pattern

Day = dt.date | str

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# English weekday names used in reports.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Components of the supported date and time formats.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_WEEKDAY_MONTH_DAY_PATTERN = r"(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) \w\w\w \d\d"
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


def parse_date_arg(value: Day) -> dt.date:
    """Parse a job argument as a date. Raise ``ValueError`` unless it is a valid YYYY-MM-DD date."""
    text = str(value)
    try:
        if re.fullmatch(_ISO_DATE_PATTERN, text, re.ASCII):
            return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real day: {error}") from None
    raise ValueError(f"{text!r} is not a date written YYYY-MM-DD")


def parse_date_range(start: Day, end: Day) -> tuple[dt.date, dt.date]:
    """Parse an inclusive date range. Raise ``ValueError`` if ``start`` is after ``end``."""
    start = parse_date_arg(start)
    end = parse_date_arg(end)
    if start > end:
        raise ValueError(f"the range from {start} to {end} ends before it starts")
    return start, end


def parse_iso_date(text: Column) -> Column:
    """Parse a date formatted like ``2024-01-05``."""
    return null_unless_matches(text, _ISO_DATE_PATTERN).try_cast("date")


def parse_feed_date(text: Column) -> Column:
    """A date written like ``Mon Dec 04 2023``. The weekday word need not fit the date."""
    parsed_date = _reorder_to_iso(text, len("04")).try_cast("date")
    return F.when(
        matches_pattern(text, f"{_WEEKDAY_MONTH_DAY_PATTERN} {_YEAR_PATTERN}"),
        parsed_date,
    )


def parse_trip_time(text: Column, zone: str) -> Column:
    """The instant of a local time written like ``Mon Dec 04 07:05:00 2023``.

    ``zone`` is an offset such as ``+03:00`` or a region such as ``Europe/Helsinki``.
    """
    local_seconds = _local_epoch_seconds(_reorder_to_iso(text, len("04 07:05:00")))
    if re.fullmatch(_OFFSET_PATTERN, zone):
        offset = dt.datetime.strptime(zone, "%z").utcoffset()
        timestamp = F.timestamp_seconds(local_seconds - int(offset.total_seconds()))
    else:
        timestamp = F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone)
    return F.when(
        matches_pattern(
            text, f"{_WEEKDAY_MONTH_DAY_PATTERN} {_TIME_PATTERN} {_YEAR_PATTERN}"
        ),
        timestamp,
    )


def parse_booking_time(text: Column) -> Column:
    """An instant written like ``2023-12-04 04:05:00 UTC`` or ``2023-12-04 07:05:00 GMT+03:00``."""
    local_seconds = _local_epoch_seconds(
        F.substring(text, 1, len("2023-12-04 04:05:00"))
    )
    offset = F.when(text.endswith("UTC"), 0).otherwise(_trailing_offset_seconds(text))
    pattern = f"{_ISO_DATE_PATTERN} {_TIME_PATTERN} (?:UTC|GMT{_OFFSET_PATTERN})"
    return F.when(
        matches_pattern(text, pattern), F.timestamp_seconds(local_seconds - offset)
    )


def parse_log_time(text: Column, zone: str | None = None) -> Column:
    """An instant written like ``2024-01-05T07:30:00.250+03:00``, with an offset or ``Z``.

    With a ``zone``, also its local time written like ``2024-01-05 07:30:00.250``, or with a ``T``.
    A time that the clocks skip moves forward by the gap, and one that they repeat is the earlier.
    """
    time_pattern = rf"{_TIME_PATTERN}(?:\.\d{{1,6}})?"
    timestamp = null_unless_matches(
        text, f"{_ISO_DATE_PATTERN}T{time_pattern}(?:Z|{_OFFSET_PATTERN})"
    ).try_cast("timestamp")
    if zone is None:
        return timestamp
    local_text = F.concat(
        null_unless_matches(text, f"{_ISO_DATE_PATTERN}[T ]{time_pattern}"), F.lit("Z")
    )
    return F.coalesce(
        timestamp, F.to_utc_timestamp(local_text.try_cast("timestamp"), zone)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def day_start_epoch_seconds(day: Column) -> Column:
    """Return the start of a UTC day in epoch seconds."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def weekday_name(day: Column) -> Column:
    """Return the English weekday name of a date."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def _local_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp without a time zone into seconds since 1970-01-01 in local time.

    Casting a string that includes its zone would require a zone lookup per row, tripling the cost.
    """
    return F.unix_timestamp(text.try_cast("timestamp_ntz"))


def _trailing_offset_seconds(text: Column) -> Column:
    """Convert a trailing UTC offset such as ``+03:00`` to seconds."""
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    return F.when(F.substring(text, -6, 1) == "-", -60).otherwise(60) * (
        hours * 60 + minutes
    )


def _reorder_to_iso(text: Column, day_length: int) -> Column:
    """Rewrite ``Mon Dec <day> 2023`` as ``2023-12-<day>``; casting is faster than format parsing."""
    month = F.find_in_set(F.substring(text, 5, 3), F.lit(_MONTHS))
    return F.concat_ws(
        "-", F.substring(text, -4, 4), month, F.substring(text, 9, day_length)
    )
