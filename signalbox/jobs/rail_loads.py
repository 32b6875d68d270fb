"""Incrementally update the current trips, refund report and refund line item tables.

Each load appends its own deltas, which are merged by key on read. Trips are partitioned by the
week of the scheduled departure, which is part of every key. The report is always read in full, so
its deltas are stored in load order.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import day_start_epoch_seconds
from signalbox.operators.joins import prefilter_by_keys
from signalbox.plans import refunds
from signalbox.plans.feeds import REPORT_ORDER, flatten_bookings, flatten_trips
from signalbox.plans.refunds import REFUND_TOTAL, SLOT, STANDARD_POLICY, RefundPolicy
from signalbox.sources.loads import LoadStore, WriteResult, week_partition
from signalbox.sources.reports import REFUND_REPORT_SCHEMA

TRIP_KEY = ["station", "train_no", "sked_dep_time"]

_TRIP_SCHEMA = (
    "station string, train_no string, sked_dep_time timestamp, trip_id string, trip_date date, "
    "platform bigint, sked_arr_time timestamp, act_arr_time timestamp, act_dep_time timestamp, "
    "received_on date"
)
_LINE_SCHEMA = (
    "booking_id string, trip_id string, user_id string, price double, refund double"
)
_DETAIL_COLUMNS = [
    "trip_id",
    "trip_date",
    "platform",
    "sked_arr_time",
    "act_arr_time",
    "act_dep_time",
]
_MINUTES_PER_YEAR = 365 * 24 * 60


def apply_trip_load(
    store: LoadStore, load_no: int, trip_docs: DataFrame, zone: str
) -> None:
    """Upsert a load into the current trips by ``TRIP_KEY``, unless it is already committed.

    The most recently received report replaces the entire record. Ties are broken by the highest
    document id, then the highest list position, so loads can be applied in any order.
    """
    if store.has(load_no):
        return
    trips = refunds.keyed_by_slot(flatten_trips(trip_docs, zone, keep=REPORT_ORDER))
    trips = trips.select(*TRIP_KEY, *REPORT_ORDER, *_DETAIL_COLUMNS)
    has_null_key = F.greatest(*(F.isnull(column) for column in TRIP_KEY))
    store.append("quarantined_trips", trips.filter(has_null_key))
    reports = trips.filter(~has_null_key).withColumn(
        "n_reports", F.lit(1).cast("bigint")
    )
    store.merge("current_trips", reports, _departure_week(), _get_latest_reports)
    store.commit(load_no)


def read_current_trips(store: LoadStore) -> DataFrame:
    """Return the latest report and the total report count for each ``TRIP_KEY``."""
    schema = f"{_TRIP_SCHEMA}, doc_id bigint, item_pos int, n_reports bigint"
    latest = _get_latest_reports(store.read("current_trips", schema))
    return latest.select(*TRIP_KEY, *_DETAIL_COLUMNS, "received_on", "n_reports")


def read_quarantined_trips(store: LoadStore) -> DataFrame:
    """Return the trips quarantined for having a null in a ``TRIP_KEY`` column."""
    return store.read("quarantined_trips", _TRIP_SCHEMA)


def apply_refund_load(
    store: LoadStore,
    load_no: int,
    trip_docs: DataFrame,
    booking_docs: DataFrame,
    zone: str,
    policy: RefundPolicy = STANDARD_POLICY,
) -> None:
    """Upsert newly matched line items into the report, unless the load is already committed."""
    if store.has(load_no):
        return
    trips = refunds.trip_terms(flatten_trips(trip_docs, zone), policy).select(
        *SLOT, "trip_id", *refunds.TRIP_TERMS, F.lit(load_no).alias("trip_load")
    )
    fares = refunds.sum_bookings(
        refunds.booking_terms(flatten_bookings(booking_docs), policy),
        by=["user_id"],
        also=[F.min("price").alias("price"), F.lit(load_no).alias("booking_load")],
    )
    join_inputs = (df.withColumn("week", _departure_week()) for df in (trips, fares))
    last_load = F.greatest("trip_load", "booking_load")
    new_lines = _compute_new_lines(store, *join_inputs).withColumn(
        "last_load", last_load
    )
    deltas = refunds.refund_report(new_lines, keep=["last_load", "sked_dep_time"])
    store.merge("refund_report", deltas, part=None, combine=_merge_report_rows)
    store.commit(load_no)


def read_current_refund_report(store: LoadStore) -> DataFrame:
    """Return the cumulative refund report, with the ``last_load`` that contributed to each row."""
    schema = f"{REFUND_REPORT_SCHEMA}, last_load int, sked_dep_time timestamp"
    return _merge_report_rows(store.read("refund_report", schema)).drop("sked_dep_time")


def apply_line_load(
    store: LoadStore,
    load_no: int,
    trip_docs: DataFrame,
    booking_docs: DataFrame,
    zone: str,
    join_window_days: int,
    policy: RefundPolicy = STANDARD_POLICY,
) -> None:
    """Append new line items whose trip and booking arrived at most ``join_window_days`` apart.

    Join state is partitioned by the week it was received, so a load reads only nearby partitions
    regardless of history size. An already committed ``load_no`` is skipped.
    """
    if store.has(load_no):
        return

    def to_join_state(df: DataFrame, received_alias: str, *columns: str) -> DataFrame:
        received_on = F.col("received_on")
        week = week_partition(day_start_epoch_seconds(received_on)).alias("week")
        return df.select(*SLOT, *columns, received_on.alias(received_alias), week)

    trips = refunds.trip_terms(
        flatten_trips(trip_docs, zone, keep=["received_on"]), policy
    )
    fares = refunds.booking_terms(
        flatten_bookings(booking_docs, keep=["received_on"]), policy
    )
    lines = _compute_new_lines(
        store,
        to_join_state(trips, "reported", "trip_id", *refunds.TRIP_TERMS),
        to_join_state(fares, "booked", "booking_id", "user_id", *refunds.BOOKING_TERMS),
        weeks_apart=math.ceil(join_window_days / 7),
    ).filter(F.abs(F.datediff("booked", "reported")) <= join_window_days)
    amounts = F.col("fares").alias("price"), F.col("total_refund").alias("refund")
    store.append("lines", lines.select("booking_id", "trip_id", "user_id", *amounts))
    store.commit(load_no)


def read_completed_lines(store: LoadStore) -> DataFrame:
    """Return the line items written by ``apply_line_load``."""
    return store.read("lines", _LINE_SCHEMA)


def _compute_new_lines(
    store: LoadStore, trips: DataFrame, fares: DataFrame, weeks_apart: int = 0
) -> DataFrame:
    """Compute ``line_totals`` for new bookings with all trips, and earlier bookings with new trips.

    Either side of the join may arrive first, so both are stored, partitioned by ``week``. The rows
    to match are at most ``weeks_apart`` weeks apart. Stored rows are filtered to the load's
    departures during the scan, so one late document does not cause a shuffle of its entire week.
    """

    def expand_weeks(weeks: set[int]) -> set[int]:
        return {
            week + offset
            for week in weeks
            for offset in range(-weeks_apart, weeks_apart + 1)
        }

    def filter_joinable(written: WriteResult, table: str) -> DataFrame:
        return written.rows.filter(
            F.col("week").isin(written.parts & expand_weeks(store.parts(table)))
        )

    def join_fares(trips_df: DataFrame, fares_df: DataFrame) -> DataFrame:
        return refunds.line_totals(trips_df.drop("week"), fares_df.drop("week"))

    new_trips = store.append("trips", trips, F.col("week"))
    new_fares = store.append("fares", fares, F.col("week"))
    old_trips = store.read("trips", trips.schema, expand_weeks(new_fares.parts))
    old_fares = store.read("fares", fares.schema, expand_weeks(new_trips.parts))
    late_trips = filter_joinable(new_trips, "fares")
    late_fares = filter_joinable(new_fares, "trips")
    all_trips = _prefilter_by_departure(old_trips, late_fares).union(new_trips.rows)
    candidate_fares = _prefilter_by_departure(old_fares, late_trips)
    return join_fares(all_trips, new_fares.rows).unionByName(
        join_fares(late_trips, candidate_fares)
    )


def _prefilter_by_departure(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` to rows that may share a departure minute with a row in ``other_df``.

    The minute key wraps every 365 days, which bounds the broadcast size regardless of row count.
    """
    minute = F.pmod(floor_div(F.unix_seconds("sked_dep_time"), 60), _MINUTES_PER_YEAR)
    minute_keys = other_df.select(minute.alias("minute")).distinct()
    return prefilter_by_keys(
        df.withColumn("minute", minute), minute_keys, _MINUTES_PER_YEAR
    ).drop("minute")


def _departure_week() -> Column:
    return week_partition(F.unix_seconds("sked_dep_time"))


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*REPORT_ORDER, *_DETAIL_COLUMNS)).alias("latest")
    latest_by_key = reports.groupBy(TRIP_KEY).agg(
        latest, F.sum("n_reports").alias("n_reports")
    )
    return latest_by_key.select(*TRIP_KEY, "latest.*", "n_reports")


def _merge_report_rows(report_rows: DataFrame) -> DataFrame:
    return report_rows.groupBy("user_id", "trip_id", "sked_dep_time").agg(
        F.min("price").alias("price"),
        F.sum(REFUND_TOTAL).alias(REFUND_TOTAL),
        F.max("last_load").alias("last_load"),
    )
