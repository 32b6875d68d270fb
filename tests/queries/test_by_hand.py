"""Check the overpayment, policy, key coverage and lateness reports against hand-computed results."""

import pytest

from signalbox.queries import bookings, logs, refunds
from tests.awkward_tables import write_tables
from tests.building import (
    time_at,
    make_booking,
    day,
    make_document,
    make_log,
    make_trip,
)
from tests.comparing import assert_rows

JANUARY = day("2024-01-01")


def date_at(day_offset):
    return time_at(days=day_offset).date()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write tables with one train reported 40, then 70 minutes late, and another 5 minutes early."""
    tickets = [make_booking("ann", travel_class="VIP")] * 2 + [
        make_booking("bo", "Birch", price=200.0)
    ]
    tables = {
        "trip_docs": [
            make_document(
                1, [make_trip(late=40, leaves_late=40), make_trip("Birch", late=-5)]
            ),
            make_document(2, [make_trip(late=70, leaves_late=70)], received=date_at(1)),
        ],
        "booking_docs": [make_document(1, tickets)]
        + [
            make_document(n, [make_booking(station="Nowhere")], time_at(days=n))
            for n in (2, 3)
        ],
        # Dummy keys for testing only.
        "day_keys": [(key, date_at(n)) for key, n in zip("aabcd", (0, 0, 1, 2, 2))],
        "app_logs": [make_log(1, "a", time_at(), date_at(n)) for n in (0, 1, 2, 15)]
        + [make_log(1, "a", None)],
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


def test_overpayment(spark, folder):
    assert_rows(
        refunds.refund_overpayment(spark, folder),
        [
            ("Alder", 4, 1, 2 * (40.0 + 200), 200.0, 280.0),
            ("Birch", 1, 1, -10.0, -10.0, 0.0),
        ],
    )


def test_policy_costs(spark, folder):
    totals_by_policy = {
        "standard": 2 * (40.0 + 200) - 10,
        "no_charge_if_early": 2 * (40.0 + 200),
        "half_an_hour": 2 * (200.0 + 200) - 10,
        "flat_sum_for_all": 2 * (40.0 + 125) - 10,
    }
    expected = [
        (JANUARY, policy, 5, 600.0, total) for policy, total in totals_by_policy.items()
    ]
    assert_rows(refunds.refund_policy_costs(spark, folder), expected)


def test_key_coverage(spark, folder):
    expected = [(3, 1, "ok"), (0, 1, "unused"), (1, 2, "ambiguous"), (1, 0, "missing")]
    assert_rows(
        bookings.day_key_coverage(spark, folder),
        [(date_at(offset), *row) for offset, row in enumerate(expected)],
    )


def test_lateness_losses(spark, folder):
    rejected_by_threshold = {0: 4, 1: 3, 2: 2, 7: 2, 14: 2, 21: 1}
    expected = [
        (JANUARY, 5, threshold, count, count / 5)
        for threshold, count in rejected_by_threshold.items()
    ]
    assert_rows(logs.log_lateness_losses(spark, folder), expected)
