"""Run the rail job on raw files, quarantine malformed ones and record every file in a ledger."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import Day, parse_date_range
from signalbox.jobs.ingest import ingest_booking_files, ingest_trip_files
from signalbox.jobs.refunds import RailReports, store_reports
from signalbox.plans.feeds import with_delays
from signalbox.plans.ledger import file_ledger
from signalbox.plans.refunds import STANDARD_POLICY, RefundPolicy, passenger_trips
from signalbox.sources.files import replace_table


class SettlementResult(NamedTuple):
    """The stored outputs of a settlement run."""

    ledger: DataFrame
    reports: RailReports
    quarantined: DataFrame


def run_settlement_job(
    trip_files: DataFrame,
    booking_files: DataFrame,
    output_dir: str,
    start_date: Day,
    end_date: Day,
    zone: str,
    policy: RefundPolicy = STANDARD_POLICY,
) -> SettlementResult:
    """Run settlement on both feeds' ``file_id, body`` rows for an inclusive date range.

    Overwrites these outputs under ``output_dir``, in order: ``trips`` and ``bookings`` (parsed
    records and unreadable files), both rail job reports, then ``ledger``. This ensures unreadable
    files are quarantined before a report that omits them is written. Each file is parsed once.
    """
    date_range = parse_date_range(start_date, end_date)
    trips, bad_trip_files = ingest_trip_files(trip_files, output_dir, zone)
    bookings, bad_booking_files = ingest_booking_files(booking_files, output_dir)
    trips = with_delays(trips).withColumn(
        "trip_id", F.concat_ws(":", "file_id", "doc_pos", "item_pos")
    )

    journeys = passenger_trips(
        trips.filter(F.col("trip_date").between(*date_range)),
        bookings.filter(F.col("booking_date").between(*date_range)),
        policy,
    )
    reports = store_reports(journeys, output_dir)

    quarantined = _union_feed_files(bad_trip_files, bad_booking_files)
    delivered = _union_feed_files(trip_files, booking_files).withColumn(
        "is_quarantined", F.lit(False)
    )
    files = delivered.union(quarantined.withColumn("is_quarantined", F.lit(True))).drop(
        "body"
    )
    ledger = file_ledger(files, trips, bookings, *date_range, policy)
    return SettlementResult(
        replace_table(ledger, f"{output_dir}/ledger"), reports, quarantined
    )


def _union_feed_files(trip_files: DataFrame, booking_files: DataFrame) -> DataFrame:
    trip_files = trip_files.select("file_id", F.lit("trips").alias("feed"), "body")
    return trip_files.union(booking_files.select("file_id", F.lit("users"), "body"))
