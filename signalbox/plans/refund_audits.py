"""Data quality audits for bookings the refund job drops and refunds based on suspect data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.operators.joins import skew_join
from signalbox.plans.refunds import (
    SLOT,
    STANDARD_POLICY,
    RefundPolicy,
    booking_terms,
    keyed_by_slot,
    line_totals,
    sum_bookings,
    sum_trips,
    trip_terms,
)

_DEPARTURE = ["sked_dep_time", "station"]

# Booking platforms are 32-bit integers, so this sentinel never matches one.
_UNKNOWN_PLATFORM = 2**32


def unmatched_bookings(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the bookings that match no trip, with a ``reason`` column.

    The reason is ``incomplete`` if any slot column is null, ``other_platform`` if a trip matches
    only on station and departure time, and ``no_departure`` otherwise.
    """
    # Fill null platforms so both joins share the same subplan and Spark computes it only once.
    slots = (
        keyed_by_slot(trips)
        .select(SLOT)
        .fillna(_UNKNOWN_PLATFORM, ["platform"])
        .distinct()
    )
    departures = slots.groupBy(_DEPARTURE).agg(F.count("*").alias("n_platforms"))
    unmatched = skew_join(keyed_by_slot(bookings), slots, SLOT, "left_anti")
    has_null_key = (
        F.isnull("sked_dep_time") | F.isnull("station") | F.isnull("platform")
    )
    return skew_join(unmatched, departures, _DEPARTURE, "left").select(
        "booking_id",
        "user_id",
        "station",
        F.col("platform").cast("int"),
        "sked_dep_time",
        "price",
        F.when(has_null_key, "incomplete")
        .when(F.col("n_platforms") > 0, "other_platform")
        .otherwise("no_departure")
        .alias("reason"),
    )


def slot_conflicts(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return slots with multiple trips and the ``extra_lines`` refunded due to join fan-out."""
    conflicts = (
        keyed_by_slot(trips)
        .groupBy(SLOT)
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("train_no").alias("n_trains"),
        )
        .filter(F.col("n_trips") > 1)
        .dropna(subset=SLOT)
    )
    booking_counts = (
        keyed_by_slot(bookings).groupBy(SLOT).agg(F.count("*").alias("n_bookings"))
    )
    return (
        conflicts.join(booking_counts, SLOT, "left")
        .fillna(0, ["n_bookings"])
        .select(
            "station", "platform", "sked_dep_time", "n_trips", "n_trains", "n_bookings"
        )
        .withColumn("extra_lines", F.col("n_bookings") * (F.col("n_trips") - 1))
    )


def audit_suspect_refunds(
    trips: DataFrame, bookings: DataFrame, policy: RefundPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the line count and refund total per station and data quality ``flag``.

    The flags are ``early_arrival``, ``unknown_arrival``, ``repeated_booking`` (the passenger has
    multiple bookings for the trip) and ``repeated_trip`` (the slot has multiple trips). A line
    counts under every flag that applies. Each flag depends on only one side of the join, so both
    sides are pre-aggregated to a few rows per slot.
    """
    delay = F.col("arr_delay")
    arr_flag = F.when(delay.isNull(), "unknown_arrival").when(
        delay < 0, "early_arrival"
    )
    trips_in_slot = F.sum("n_trips").over(Window.partitionBy(SLOT))
    flagged_trips = sum_trips(
        trip_terms(trips, policy), [arr_flag.alias("arrival")]
    ).withColumn("trip_repeat", F.when(trips_in_slot > 1, "repeated_trip"))
    is_duplicate = F.col("user_id").isNotNull() & (F.col("n_bookings") > 1)
    flagged_bookings = sum_bookings(
        sum_bookings(booking_terms(bookings, policy), ["user_id"]),
        [F.when(is_duplicate, "repeated_booking").alias("booking_repeat")],
    )
    return (
        line_totals(flagged_trips, flagged_bookings)
        .withColumn(
            "flag", F.explode(F.array("arrival", "trip_repeat", "booking_repeat"))
        )
        .filter(F.col("flag").isNotNull())
        .groupBy("station", "flag")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("total_refund").alias("total_refund"),
        )
    )
