"""Rail job: build the refund and station weekday reports from both feeds for a date range."""

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import Day, parse_date_range, parse_feed_date
from signalbox.plans.feeds import filter_by_date_range, flatten_bookings, flatten_trips
from signalbox.plans.refunds import (
    STANDARD_POLICY,
    RefundPolicy,
    passenger_trips,
    refund_report,
)
from signalbox.plans.station_reports import weekday_report
from signalbox.sources import reports
from signalbox.sources.feed_json import read_feed
from signalbox.sources.files import list_names, empty_dataframe, publish_small_text
from signalbox.sources.workspace import materialise_to_parquet

_HISTORY_SCHEMA = f"{reports.REFUND_REPORT_SCHEMA}, trip_date date"


class RailReports(NamedTuple):
    """The two reports produced by a run, read back from their output directories."""

    refunds: DataFrame
    weekdays: DataFrame


def get_journeys_in_range(
    trip_docs: DataFrame,
    booking_docs: DataFrame,
    first: Day,
    last: Day,
    zone: str,
    policy: RefundPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Filter both feeds to a date range and join them with ``passenger_trips``."""
    trips = flatten_trips(filter_by_date_range(trip_docs, first, last), zone)
    bookings = flatten_bookings(filter_by_date_range(booking_docs, first, last))
    return passenger_trips(trips, bookings, policy)


def run_rail_job(
    spark: SparkSession,
    trips_path: str,
    bookings_path: str,
    output_dir: str,
    start_date: Day,
    end_date: Day,
    zone: str,
    id_field: str | None = None,
    policy: RefundPolicy = STANDARD_POLICY,
) -> RailReports:
    """Overwrite ``refund_report`` and ``weekday_report`` under ``output_dir``.

    The date range is inclusive, and ``zone`` is the trip feed's time zone. The files are read and
    joined once, before either report is written. An unreadable file fails the run and leaves the
    existing reports intact; use ``jobs.settlement`` to quarantine such files and continue.
    """
    first, last = parse_date_range(start_date, end_date)
    trip_docs = read_feed(spark, trips_path, "trips", id_field)
    booking_docs = read_feed(spark, bookings_path, "users", id_field)
    journeys = get_journeys_in_range(trip_docs, booking_docs, first, last, zone, policy)
    return store_reports(journeys, output_dir)


def store_reports(journeys: DataFrame, output_dir: str) -> RailReports:
    """Materialise the ``passenger_trips`` rows first, then overwrite both reports from them."""
    spark = journeys.sparkSession
    journeys = materialise_to_parquet(journeys, "journeys")
    refunds_path = f"{output_dir}/refund_report"
    weekdays_path = f"{output_dir}/weekday_report"
    reports.write_report(refund_report(journeys), refunds_path)
    reports.write_report(weekday_report(journeys), weekdays_path)
    return RailReports(
        reports.read_refund_report(spark, refunds_path),
        reports.read_weekday_report(spark, weekdays_path),
    )


def backfill_refunds(
    trip_docs: DataFrame,
    booking_docs: DataFrame,
    history_dir: str,
    first_month: str,
    last_month: str,
    zone: str,
    months_per_run: int | None = None,
    policy: RefundPolicy = STANDARD_POLICY,
) -> list[str]:
    """Backfill the refund history by month (``YYYY-MM``) and return the months this run processed.

    A month's success marker is written only after its partition is complete, so a restart skips
    completed months and reprocesses an interrupted one. ``months_per_run`` limits each run, to
    spread a long backfill over several nights. A run scans each feed once for all pending months.
    """
    spark = trip_docs.sparkSession
    completed = list_completed_months(spark, history_dir)
    pending = [
        month
        for month in _iter_months(first_month, last_month)
        if month not in completed
    ]
    pending = pending[:months_per_run]
    if not pending:
        return []
    trip_docs, booking_docs = (
        _stage_by_month(docs, pending) for docs in (trip_docs, booking_docs)
    )
    for month in pending:
        trips = flatten_trips(trip_docs.filter(F.col("month") == month), zone)
        bookings = flatten_bookings(booking_docs.filter(F.col("month") == month))
        report = refund_report(
            passenger_trips(trips, bookings, policy), keep=["trip_date"]
        )
        report.write.parquet(f"{history_dir}/month={month}", mode="overwrite")
        publish_small_text(spark, f"{history_dir}/_finished/{month}.done", "")
    return pending


def list_completed_months(spark: SparkSession, history_dir: str) -> list[str]:
    """List the months in the history that have a success marker."""
    names = list_names(spark, f"{history_dir}/_finished")
    return [name.removesuffix(".done") for name in names if name.endswith(".done")]


def read_refund_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read the report rows for all completed months, including ``trip_date``."""
    paths = [
        f"{history_dir}/month={month}"
        for month in list_completed_months(spark, history_dir)
    ]
    if not paths:
        return empty_dataframe(spark, _HISTORY_SCHEMA)
    return spark.read.schema(_HISTORY_SCHEMA).parquet(*paths)


def _iter_months(first_month: str, last_month: str) -> Iterator[str]:
    month_start, last_month_start = parse_date_range(
        f"{first_month}-01", f"{last_month}-01"
    )
    while month_start <= last_month_start:
        yield f"{month_start:%Y-%m}"
        month_start = (month_start + dt.timedelta(days=31)).replace(day=1)


def _stage_by_month(docs: DataFrame, months: list[str]) -> DataFrame:
    """Stage the documents for the given months as Parquet, partitioned by ``month``."""
    with_month = docs.withColumn(
        "month", F.date_format(parse_feed_date(F.col("date")), "yyyy-MM")
    )
    return materialise_to_parquet(
        with_month.filter(F.col("month").isin(months)), "feed", folders_by="month"
    )
