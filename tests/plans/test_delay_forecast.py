"""Tests for the departure delay forecast."""

import random

import pytest

from signalbox.plans.delay_forecast import forecast_departures
from signalbox.plans.feeds import flatten_trips
from tests.building import ZONE, time_at, make_document, make_df, make_trip
from tests.comparing import assert_rows


def run_forecast(spark, history, arrivals):
    documents_df = make_df(
        spark, "trip_docs", [*history, make_document(99, arrivals, time_at(days=20))]
    )
    forecast_df = forecast_departures(
        flatten_trips(documents_df, ZONE), time_at(days=20).date()
    )
    return forecast_df.select("trip_id", "predicted_delay")


@pytest.mark.parametrize("per_day", [20, 300])
def test_forecast_learns_dwell_time_without_label_leakage(spark, per_day):
    delays = random.Random(7).choices(range(-5, 40), k=per_day)
    trips = [
        make_trip(late=minutes, leaves_late=max(minutes - 10, 0)) for minutes in delays
    ]
    history = [make_document(i, trips, time_at(days=i)) for i in range(5)]
    arrivals = [
        make_trip(late=4, leaves_late=500),
        make_trip(late=25, leaves_late=None),
        make_trip(late=None),
    ]
    assert_rows(
        run_forecast(spark, history, arrivals), [("99:0", 0.0), ("99:1", 900.0)], 1e-4
    )


def test_forecast_is_zero_without_training_data(spark):
    history = [make_document(1, [make_trip(late=5, leaves_late=None)])]
    arrivals = [make_trip(late=30, sked_dep_time=None)]
    assert_rows(run_forecast(spark, history, arrivals), [("99:0", 0.0)])
