"""Rail job and backfill tests against hand-computed amounts. Corrupt files are synthetic."""

import json
import re

import pytest

from signalbox.jobs import refunds
from signalbox.plans.station_reports import report_cells
from signalbox.sources.tables import read_table
from tests.building import (
    ZONE,
    time_at,
    make_booking,
    make_document,
    make_feed_json,
    make_df,
    make_trip,
)
from tests.comparing import assert_rows

THURSDAY, FRIDAY, SUNDAY = (time_at(days=offset) for offset in (1, 2, 4))

TRIP_DOCS = [
    make_document(
        1,
        [make_trip("Alder", THURSDAY, 13, 8), make_trip("Birch", THURSDAY, 61, 1)],
        THURSDAY,
    ),
    make_document(
        2, [make_trip("Alder", FRIDAY), make_trip("Birch", FRIDAY, 60, 60)], FRIDAY
    ),
    make_document(3, [make_trip("Cedar", SUNDAY)], SUNDAY),
]
BOOKING_DOCS = [
    make_document(1, [make_booking("1", "Alder", THURSDAY, 123.8, "VIP")], THURSDAY),
    make_document(
        2, [make_booking("2", "Alder", THURSDAY, 76.8, "STANDART")], THURSDAY
    ),
    make_document(3, [make_booking("3", "Birch", FRIDAY, 200.5, "VIP")] * 2, FRIDAY),
    make_document(4, [make_booking("4", "Birch", FRIDAY, 100.5, "STANDART")], FRIDAY),
    make_document(5, [make_booking("5", "Cedar", SUNDAY, 200.5, "VIP")], SUNDAY),
]


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that runs the job on the feeds above, reusing one output directory."""
    (tmp_path / "trips").write_text(make_feed_json("trips", TRIP_DOCS))
    (tmp_path / "users").write_text(make_feed_json("users", BOOKING_DOCS))
    paths = [str(tmp_path / name) for name in ("trips", "users", "output")]

    def run(first=THURSDAY.date(), last=SUNDAY.date(), zone=ZONE):
        return refunds.run_rail_job(spark, *paths, first, last, zone)

    return run


def test_writes_refund_and_weekday_reports(run_job, tmp_path):
    reports = run_job()
    assert_rows(
        reports.refunds.drop("trip_id"),
        [
            ("1", 123.8, 16.094),
            ("2", 76.8, 9.984),
            ("3", 200.5, 601.0),
            ("4", 100.5, 100.5),
            ("5", 200.5, 0.0),
        ],
    )
    assert_rows(
        report_cells(reports.weekdays).filter("trips_cnt > 0"),
        [
            ("Alder", "Thursday", 2, 2, 1, 1, 0, 200.6, 174.522),
            ("Birch", "Friday", 3, 2, 1, 1, 0, 501.5, -200.0),
            ("Cedar", "Sunday", 1, 1, 1, 0, 0, 200.5, 200.5),
        ],
    )
    text = "".join(
        file.read_text() for file in tmp_path.glob("output/weekday_report/*.json")
    )
    records = {
        record.pop("station"): record for record in map(json.loads, text.splitlines())
    }
    assert list(records["Alder"]) == ["Thursday", "Friday", "Sunday"]
    assert list(records["Alder"]["Friday"].values()) == [0] * 5


def test_rerun_overwrites_both_reports(run_job):
    run_job()
    reports = run_job(first=SUNDAY.date())
    assert_rows(reports.refunds.select("user_id"), [("5",)])
    assert_rows(
        report_cells(reports.weekdays).select("station", "weekday"),
        [("Cedar", "Sunday")],
    )


def test_wrong_time_zone_leaves_all_bookings_unmatched(run_job):
    assert [report.count() for report in run_job(zone="UTC")] == [0, 0]


def test_rejects_malformed_date_before_writing_output(run_job, tmp_path):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        run_job(first="11.01.2024")
    assert not (tmp_path / "output").exists()


def test_malformed_element_does_not_drop_valid_bookings(run_job, tmp_path):
    bookings = [
        make_booking("1", "Cedar", SUNDAY),
        5,
        make_booking("2", "Cedar", SUNDAY),
    ]
    (tmp_path / "users").write_text(
        make_feed_json("users", [make_document(1, bookings, SUNDAY)])
    )
    assert_rows(run_job().refunds.select("user_id"), [("1",), ("2",)])


def test_truncated_file_fails_job_and_preserves_existing_reports(run_job, tmp_path):
    existing_reports = run_job()
    (tmp_path / "users").write_text(make_feed_json("users", BOOKING_DOCS)[:-40])
    with pytest.raises(Exception, match="users is not a complete JSON array"):
        run_job()
    assert [report.count() for report in existing_reports] == [5, 3]


def test_backfill_scans_each_feed_once_and_prunes_partitions_by_month(
    spark, data_dir, tmp_path, settings, written_plans
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    feeds = [
        read_table(spark, data_dir, name) for name in ("trip_docs", "booking_docs")
    ]
    months = refunds.backfill_refunds(*feeds, str(tmp_path), "2024-01", "2024-02", ZONE)
    assert re.findall(r"(\w+)_docs\.parquet", "".join(written_plans)) == [
        "trip",
        "booking",
    ]
    for month, plan in zip(months, written_plans[2:], strict=True):
        assert re.findall(r"PartitionFilters: \[[^]]* = ([\d-]+)", plan) == [month] * 2


def test_backfill_skips_completed_months_and_reprocesses_incomplete_month(
    spark, tmp_path, stop_at
):
    days = [time_at(days=offset) for offset in (-10, 0, 50)]
    trip_docs = [
        make_document(n, [make_trip(departs=day, late=10)], day)
        for n, day in enumerate(days)
    ]
    booking_docs = [
        make_document(n, [make_booking(departs=day)], day) for n, day in enumerate(days)
    ]
    prior_month_booking_doc = make_document(
        3, [make_booking("2", departs=days[1])], days[0]
    )
    feeds = (
        make_df(spark, "trip_docs", trip_docs),
        make_df(spark, "booking_docs", [*booking_docs, prior_month_booking_doc]),
    )
    job_args = (*feeds, str(tmp_path), "2023-12", "2024-02", ZONE)
    expected = [("1", f"{n}:0", 100.0, 10.0, day.date()) for n, day in enumerate(days)]

    assert refunds.backfill_refunds(*job_args, months_per_run=1) == ["2023-12"]
    with stop_at(refunds, "publish_small_text"):
        refunds.backfill_refunds(*job_args)
    assert_rows(refunds.read_refund_history(spark, str(tmp_path)), expected[:1])

    assert refunds.backfill_refunds(*job_args) == ["2024-01", "2024-02"]
    assert_rows(refunds.read_refund_history(spark, str(tmp_path)), expected)
