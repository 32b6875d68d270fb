"""Tests that date and timestamp parsing is strict and independent of the session time zone."""

import datetime as dt
from functools import partial

import pytest

from signalbox.functions import times
from tests.building import day, evaluate_column_function, parse_time


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def assert_parsed(spark, settings, request):
    """Check that a parser converts valid inputs and nulls invalid ones, with ANSI on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def check_parser(parser, valid_cases, invalid_inputs):
        expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, "", None])}
        assert (
            dict(zip(expected, evaluate_column_function(spark, parser, expected)))
            == expected
        )

    return check_parser


def test_parse_feed_date(assert_parsed):
    assert_parsed(
        times.parse_feed_date,
        {"Mon Dec 04 2023": day("2023-12-04"), "Sun Feb 29 2024": day("2024-02-29")},
        [
            "Wed Feb 29 2023",
            "Mon DEC 04 2023",
            "mon Dec 04 2023",
            "Mon Dec 4 2023",
            "Dec 04 2023",
        ],
    )


def test_parse_iso_date(assert_parsed):
    assert_parsed(
        times.parse_iso_date,
        {"2024-01-05": day("2024-01-05")},
        [
            "2024-1-5",
            "2024-01",
            " 2024-01-05",
            "2024-01-05T00",
            "2024-04-31",
            "0000-01-01",
        ],
    )


def test_parse_trip_time(assert_parsed):
    assert_parsed(
        partial(times.parse_trip_time, zone="+03:00"),
        {
            "Mon Dec 04 07:05:00 2023": parse_time("2023-12-04 04:05"),
            "Fri Jan 01 00:00:01 2024": parse_time("2023-12-31 21:00:01"),
            "Sun Mar 10 02:30:00 2024": parse_time("2024-03-09 23:30"),
        },
        [
            "Mon Dec 04 24:00:00 2023",
            "Mon Dec 04 07:05:60 2023",
            "Mon Dec 04 07:05:00 2023 ",
        ],
    )


@pytest.mark.parametrize(
    "zone, winter, summer",
    [("Europe/Helsinki", "10:00", "09:00"), ("-00:30", "12:30", "12:30")],
)
def test_parse_trip_time_uses_given_time_zone(spark, zone, winter, summer):
    texts = ["Wed Jan 10 12:00:00 2024", "Wed Jul 10 12:00:00 2024"]
    parsed = evaluate_column_function(
        spark, partial(times.parse_trip_time, zone=zone), texts
    )
    assert parsed == [
        parse_time(f"2024-01-10 {winter}"),
        parse_time(f"2024-07-10 {summer}"),
    ]


def test_parse_booking_time(assert_parsed):
    assert_parsed(
        times.parse_booking_time,
        {
            "2023-12-04 04:05:00 UTC": parse_time("2023-12-04 04:05"),
            "2023-12-04 07:05:00 GMT+03:00": parse_time("2023-12-04 04:05"),
            "2023-12-04 23:45:00 GMT-00:30": parse_time("2023-12-05 00:15"),
            "2024-03-10 02:30:00 GMT+18:00": parse_time("2024-03-09 08:30"),
        },
        [
            "2023-12-04 04:05:00",
            "2023-12-04 04:05:00 utc",
            "2023-12-04 04:05:00 GMT",
            "2023-12-04 04:05:00 GMT+25:00",
            "2023-12-04 04:05:00 GMT+03:60",
            "2023-02-30 04:05:00 UTC",
        ],
    )


def test_parse_log_time(assert_parsed):
    assert_parsed(
        times.parse_log_time,
        {
            "2024-01-05T07:30:00.250+03:00": parse_time("2024-01-05 04:30:00.250"),
            "2024-01-05T07:30:00.000001Z": parse_time("2024-01-05 07:30:00.000001"),
        },
        ["2024-01-05T07:30:00", "2024-01-05 07:30:00Z", "2024-01-05T07:30:00.1234567Z"],
    )


def test_dates_and_weekdays_use_utc(spark):
    def get_weekday(text):
        return times.weekday_name(times.to_utc_date(times.parse_log_time(text)))

    texts = [
        "2024-01-08T00:00:00Z",
        "2024-01-08T02:59:59+03:00",
        "1969-12-31T23:59:59.5Z",
        None,
    ]
    assert evaluate_column_function(spark, get_weekday, texts) == [
        "Monday",
        "Sunday",
        "Wednesday",
        None,
    ]


def test_parse_date_range_accepts_strings_and_dates():
    assert (
        times.parse_date_range("2024-02-29", dt.date(2024, 2, 29))
        == (day("2024-02-29"),) * 2
    )


@pytest.mark.parametrize(
    "text", ["2024-2-1", "20240201", "01.02.2024", "2023-02-29", ""]
)
def test_parse_date_arg_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        times.parse_date_arg(text)


def test_parse_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before it starts"):
        times.parse_date_range("2024-01-02", "2024-01-01")
