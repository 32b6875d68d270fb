"""Queries that apply incremental loads to a stored table in ``received_on`` order."""

import datetime as dt
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs import issue_loads, rail_loads
from signalbox.plans.feeds import filter_by_date_range
from signalbox.queries.logs import (
    DAILY_COUNTS_OF_LOGS_SQL,
    UTC_LOGS_SQL,
    read_logs_and_patterns,
)
from signalbox.queries.periods import LOAD_STARTS, REFUND_PERIOD, TRIP_ZONE
from signalbox.queries.refunds import DATED_REFUNDS_SQL, read_feed_documents
from signalbox.queries.trips import RECEIVED_TRIPS_SQL
from signalbox.sources.loads import LoadStore
from signalbox.sources.tables import read_table
from signalbox.sources.workspace import new_folder

_LOAD_NO_SQL = " + ".join(
    ["1", *(f"(received_on >= '{start}')::INT" for start in LOAD_STARTS)]
)


def issue_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the daily issue counts after each incremental load."""
    logs, patterns = read_logs_and_patterns(spark, data_dir)
    store = LoadStore(spark, new_folder(spark, "issue-counts"))
    snapshots = []
    for load_no, load_filter in _iter_load_filters(LOAD_STARTS):
        issue_loads.apply_log_load(store, load_no, logs.filter(load_filter), patterns)
        snapshots.append(
            issue_loads.read_daily_counts(store).select(
                F.lit(load_no).alias("load_no"), "*"
            )
        )
    return reduce(DataFrame.union, snapshots)


ISSUE_COUNTS_INCREMENTAL_SQL = " UNION ALL ".join(
    f"SELECT {load_no} AS load_no, * FROM ({DAILY_COUNTS_OF_LOGS_SQL})".format(
        logs=f"{UTC_LOGS_SQL} WHERE {_LOAD_NO_SQL} <= {load_no}"
    )
    for load_no in (1, 2, 3)
)


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load of trip reports and return the latest record for each trip."""
    documents = read_table(spark, data_dir, "trip_docs")
    store = LoadStore(spark, new_folder(spark, "current-trips"))
    for load_no, load_filter in _iter_load_filters(LOAD_STARTS):
        rail_loads.apply_trip_load(
            store, load_no, documents.filter(load_filter), TRIP_ZONE
        )
    return rail_loads.read_current_trips(store)


TRIP_CORRECTIONS_UPSERT_SQL = f"""
SELECT station, train_no, sked_dep_time, trip_id, trip_date, platform, sked_arr_time,
       act_arr_time, act_dep_time, received_on, count(*) OVER one_call AS n_reports
FROM ({RECEIVED_TRIPS_SQL})
WHERE station IS NOT NULL AND train_no IS NOT NULL AND sked_dep_time IS NOT NULL
WINDOW one_call AS (PARTITION BY station, train_no, sked_dep_time)
QUALIFY row_number() OVER (one_call ORDER BY received_on DESC, doc_id DESC, item_pos DESC) = 1
"""


def refund_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip and booking feeds incrementally and return the final refund report."""
    store = LoadStore(spark, new_folder(spark, "refund-loads"))
    for load_no, load_filter in _iter_load_filters(LOAD_STARTS):
        feeds = read_feed_documents(spark, data_dir, load_filter)
        trip_docs, booking_docs = (
            filter_by_date_range(documents, *REFUND_PERIOD) for documents in feeds
        )
        rail_loads.apply_refund_load(store, load_no, trip_docs, booking_docs, TRIP_ZONE)
    return rail_loads.read_current_refund_report(store)


REFUND_REPORT_INCREMENTAL_SQL = f"""
SELECT user_id, trip_id, price, reimbursement_for_delay_total, {_LOAD_NO_SQL} AS last_load
FROM ({DATED_REFUNDS_SQL})
"""


def _iter_load_filters(start_dates: Sequence[dt.date]) -> Iterator[tuple[int, Column]]:
    """Yield each load's number and row filter. The first and last date ranges are open-ended."""
    received_on = F.col("received_on")
    for load_no, (start, end) in enumerate(
        pairwise([None, *start_dates, None]), start=1
    ):
        yield load_no, (received_on >= start if start else F.lit(True)) & (
            received_on < end if end else True
        )
