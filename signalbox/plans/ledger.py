"""Reconcile every delivered file, trip and booking in a settlement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import Day, parse_date_range
from signalbox.operators.joins import skew_join
from signalbox.plans import refunds
from signalbox.plans.refunds import SLOT, STANDARD_POLICY, RefundPolicy

_ITEM_STATUSES = ("undated", "out_of_range", "unpaired", "paired")


def file_ledger(
    files: DataFrame,
    trips: DataFrame,
    bookings: DataFrame,
    first: Day,
    last: Day,
    policy: RefundPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each file's ``is_quarantined`` flag, item counts by status and total ``refund``.

    ``files`` has ``file_id, feed, is_quarantined``, and trips and bookings must have ``file_id``.
    Each side is joined to the other's per-slot aggregates, which avoids a many-to-many join. Both
    feeds' refunds add up to the same total.
    """
    date_range = parse_date_range(first, last)
    trips = refunds.trip_terms(trips, policy).withColumn(
        "in_range", F.col("trip_date").between(*date_range)
    )
    bookings = refunds.booking_terms(bookings, policy)
    bookings = bookings.withColumn(
        "in_range", F.col("booking_date").between(*date_range)
    )
    group_cols = ["file_id", "in_range"]
    trip_entries = _ledger_entries(
        refunds.sum_trips(trips, group_cols),
        refunds.sum_bookings(bookings.filter("in_range")),
        "n_trips",
    )
    booking_entries = _ledger_entries(
        refunds.sum_bookings(bookings, group_cols),
        refunds.sum_trips(trips.filter("in_range")),
        "n_bookings",
    )
    status_counts = (
        F.sum(F.when(F.col("standing") == status, F.col("n_items")).otherwise(0)).alias(
            f"n_{status}"
        )
        for status in _ITEM_STATUSES
    )
    return (
        trip_entries.withColumn("feed", F.lit("trips"))
        .union(booking_entries.withColumn("feed", F.lit("users")))
        .unionByName(files, allowMissingColumns=True)
        .groupBy("file_id", "feed")
        .agg(
            F.max("is_quarantined").alias("is_quarantined"),
            *status_counts,
            F.coalesce(F.sum("refund"), F.lit(0.0)).alias("refund"),
        )
    )


def _ledger_entries(
    feed_totals: DataFrame, other_feed_totals: DataFrame, count_col: str
) -> DataFrame:
    """Compute the status (``standing``) and ``refund`` of one feed's totals per slot and file."""
    in_range = F.col("in_range")
    status = (
        F.when(in_range.isNull(), "undated")
        .when(~in_range, "out_of_range")
        .when(F.isnull("n_lines"), "unpaired")
        .otherwise("paired")
    )
    return refunds.with_totals(
        skew_join(feed_totals, other_feed_totals, SLOT, "left")
    ).select(
        "file_id",
        status.alias("standing"),
        F.col(count_col).alias("n_items"),
        F.when(in_range, F.col("total_refund")).alias("refund"),
    )
