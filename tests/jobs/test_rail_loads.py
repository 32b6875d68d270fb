"""Tests for incremental loads of current trips and the refund report."""

import pytest

from signalbox.jobs import rail_loads
from signalbox.plans import refunds
from signalbox.sources.loads import LoadStore
from tests.building import (
    ZONE,
    time_at,
    make_booking,
    day,
    make_document,
    make_df,
    make_trip,
)
from tests.comparing import assert_rows

TRIP_LOADS = {
    1: [
        make_document(9, [make_trip(late=5), make_trip(train_no=None)]),
        make_document(8, [make_trip("Birch")] * 11),
    ],
    2: [make_document(1, [make_trip(late=None)], received=day("2024-02-01"))],
}


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1, 2)])
def test_keeps_latest_trip_report_regardless_of_load_order(spark, open_store, order):
    for load_id in order:
        trip_docs_df = make_df(spark, "trip_docs", TRIP_LOADS[load_id])
        rail_loads.apply_trip_load(open_store(), load_id, trip_docs_df, ZONE)
    current_df = rail_loads.read_current_trips(open_store())
    assert_rows(
        current_df.selectExpr(
            "station", "trip_id", "act_arr_time IS NULL", "n_reports"
        ),
        [("Alder", "1:0", True, 2), ("Birch", "8:10", False, 11)],
    )
    assert_rows(
        rail_loads.read_quarantined_trips(open_store()).select("trip_id"), [("9:1",)]
    )


def test_refund_loads_join_late_arrivals_and_are_safe_to_retry(
    spark, open_store, stop_at
):
    def apply_load(load_id, trips, bookings):
        trip_docs_df = make_df(spark, "trip_docs", [make_document(load_id, trips)])
        booking_docs_df = make_df(
            spark, "booking_docs", [make_document(load_id, bookings)]
        )
        rail_loads.apply_refund_load(
            open_store(), load_id, trip_docs_df, booking_docs_df, ZONE
        )
        return rail_loads.read_current_refund_report(open_store())

    apply_load(
        1,
        [make_trip(late=10)],
        [make_booking(), make_booking("2"), make_booking(None, "Birch")],
    )
    second_load = (2, [make_trip("Birch", late=60)], [make_booking(price=50.0)])
    with stop_at(LoadStore, "commit"):
        apply_load(*second_load)
    assert_rows(
        rail_loads.read_current_refund_report(open_store()),
        [("1", "1:0", 100.0, 10.0, 1), ("2", "1:0", 100.0, 10.0, 1)],
    )
    apply_load(*second_load)
    assert_rows(
        apply_load(*second_load),
        [
            ("1", "1:0", 50.0, 15.0, 2),
            ("2", "1:0", 100.0, 10.0, 1),
            (None, "2:0", 100.0, 100.0, 2),
        ],
    )


@pytest.fixture
def load_refunds(spark, open_store):
    """Return a function that loads trip and booking documents and returns the refund report."""

    def apply_load(load_id, trip_docs, booking_docs):
        feeds = make_df(spark, "trip_docs", trip_docs), make_df(
            spark, "booking_docs", booking_docs
        )
        rail_loads.apply_refund_load(open_store(), load_id, *feeds, ZONE)
        return rail_loads.read_current_refund_report(open_store())

    return apply_load


def test_report_write_has_no_shuffle_or_sort_after_join(
    load_refunds, small_cluster_limits, written_plans
):
    load_refunds(
        1, [make_document(1, [make_trip()])], [make_document(1, [make_booking()])]
    )
    post_join_plan, _ = written_plans[-1].split("SortMergeJoin")
    assert "Exchange" not in post_join_plan and "Sort" not in post_join_plan


def test_late_document_joins_only_stored_rows_in_same_departure_minute(
    load_refunds, monkeypatch
):
    departure_times = [time_at(seconds=30 * i) for i in range(40)]
    trips = [make_trip(departs=time, late=10) for time in departure_times]
    load_refunds(
        1,
        [make_document(1, trips)],
        [make_document(1, [make_booking(departs=time) for time in departure_times])],
    )

    join_input_counts = []
    original_line_totals = refunds.line_totals

    def line_totals_spy(trips_df, fares_df):
        join_input_counts.append((trips_df.count(), fares_df.count()))
        return original_line_totals(trips_df, fares_df)

    monkeypatch.setattr(refunds, "line_totals", line_totals_spy)
    trips = [
        make_trip(departs=departure_times[3], late=20),
        make_trip(departs=time_at(days=365)),
    ]
    report_df = load_refunds(
        2,
        [make_document(2, trips)],
        [make_document(2, [make_booking("2", departs=departure_times[8])])],
    )
    assert_rows(
        report_df.filter("last_load = 2"),
        [("1", "2:0", 100.0, 20.0, 2), ("2", "1:8", 100.0, 10.0, 2)],
    )
    assert join_input_counts == [(4, 1), (1, 2)]


def test_refund_loads_handle_nulls_duplicate_ids_and_empty_input(load_refunds):
    pre_epoch_time = time_at(seconds=30, days=-20_000)
    null_keys = [{name: None} for name in ("station", "platform", "sked_dep_time")]
    trips = make_document(
        1,
        [make_trip(late=10), None, *(make_trip(**null_key) for null_key in null_keys)],
    )
    bookings = [
        make_booking(None),
        make_booking("", price=None),
        None,
        *(make_booking(**null_key) for null_key in null_keys),
    ]
    bookings = make_document(1, [*bookings, make_booking("2", departs=pre_epoch_time)])

    assert_rows(load_refunds(1, [], []), [])
    expected = [(None, "1:0", 100.0, 40.0, 2), ("", "1:0", None, None, 2)]
    assert_rows(load_refunds(2, [trips] * 2, [bookings] * 2), expected)
    assert_rows(
        load_refunds(3, [make_document(2, [])], [make_document(2, None)]), expected
    )
    assert_rows(
        load_refunds(
            4,
            [trips, make_document(3, [make_trip(departs=pre_epoch_time, late=None)])],
            [],
        ),
        [
            (None, "1:0", 100.0, 60.0, 4),
            ("", "1:0", None, None, 4),
            ("2", "3:0", 100.0, 200.0, 4),
        ],
    )
    assert_rows(
        load_refunds(5, [], [bookings]),
        [
            (None, "1:0", 100.0, 90.0, 5),
            ("", "1:0", None, None, 5),
            ("2", "3:0", 100.0, 300.0, 5),
        ],
    )
