"""Delay refund calculations.

A *slot* is the join key between bookings and trips: station, platform and scheduled departure. A
*line* is one joined booking-trip pair, and its refund has two components:

* arrival: one percent of the price per minute of delay (negative for early arrivals), or the full
  price if the delay is unknown or at least an hour;
* departure: a flat amount for entitled classes if the train left at least an hour late.

A line with a null price gets no refund. The formula is a sum of products, each of a booking term
and a trip term. Totals can therefore be computed without materialising lines: each side is
pre-aggregated and ``line_totals`` multiplies the sums, avoiding join fan-out on duplicate keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.evaluation import evaluate_once
from signalbox.operators.joins import skew_join

SLOT = ["sked_dep_time", "station", "platform"]

# Feed fields required to calculate refunds.
REFUND_FIELDS = {
    "trips": (*SLOT, "act_dep_time", "sked_arr_time", "act_arr_time"),
    "users": (*SLOT, "user_id", "class", "price"),
}

TRIP_TERMS = ["n_trips", "percent", "n_full", "flat_refund"]
BOOKING_TERMS = ["n_bookings", "fares", "n_entitled"]
LINE_TOTALS = ["n_lines", "total_price", "total_refund"]
REFUND_TOTAL = "reimbursement_for_delay_total"
REPORT_COLUMNS = ["user_id", "trip_id", "price", REFUND_TOTAL]

# Travel classes, spelled as in the booking feed.
CLASSES = ("VIP", "STANDART", "ECONOM")


@dataclass(frozen=True)
class RefundPolicy:
    """Configurable parameters of the refund formula."""

    late_minutes: float = 60
    departure_refund: int = 100
    entitled_classes: tuple[str, ...] = ("VIP",)
    charge_early_arrivals: bool = True

    def trip_terms(self) -> dict[str, Column]:
        """Return the refund terms derived from a trip's delays.

        ``percent`` is the percentage of the price refunded for a short delay, ``n_full`` is 1 for
        a full refund, and ``flat_refund`` is the departure refund for an entitled booking.
        """
        arr_mins = F.col("arr_delay") / 60
        dep_mins = F.col("dep_delay") / 60
        is_short_delay = arr_mins < self.late_minutes
        departed_late = dep_mins >= self.late_minutes
        percent = (
            arr_mins if self.charge_early_arrivals else F.greatest(arr_mins, F.lit(0.0))
        )
        return {
            "n_trips": F.lit(1),
            "percent": F.when(is_short_delay, percent).otherwise(0.0),
            "n_full": F.when(is_short_delay, 0).otherwise(1),
            "flat_refund": F.when(departed_late, self.departure_refund).otherwise(0),
        }

    def is_entitled(self) -> Column:
        """Return whether a booking's class qualifies for the flat late-departure refund."""
        return F.col("class").isin(list(self.entitled_classes))


STANDARD_POLICY = RefundPolicy()


def keyed_by_slot(df: DataFrame) -> DataFrame:
    """Normalise the slot join key of trips or bookings, as the feeds' platform types differ."""
    return df.withColumns(
        {
            "sked_dep_time": evaluate_once(F.col("sked_dep_time")),
            "platform": F.col("platform").cast("bigint"),
        }
    )


def trip_terms(trips: DataFrame, policy: RefundPolicy = STANDARD_POLICY) -> DataFrame:
    """Add the ``TRIP_TERMS`` columns used by the refund formula."""
    return keyed_by_slot(trips).withColumns(policy.trip_terms())


def booking_terms(
    bookings: DataFrame, policy: RefundPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``BOOKING_TERMS`` columns. ``n_entitled`` is 0 if the price is null."""
    is_eligible = policy.is_entitled() & F.col("price").isNotNull()
    return keyed_by_slot(bookings).withColumns(
        {
            "n_bookings": F.lit(1).cast("bigint"),
            "fares": F.col("price"),
            "n_entitled": F.when(is_eligible, 1).otherwise(0),
        }
    )


def sum_trips(trips: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Sum the ``trip_terms``, grouped by slot and the ``by`` columns."""
    return trips.groupBy(*SLOT, *by).agg(
        *(F.sum(term).alias(term) for term in TRIP_TERMS)
    )


def sum_bookings(
    bookings: DataFrame, by: Sequence[Column | str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the ``booking_terms`` per slot and ``by``, with any extra aggregates in ``also``."""
    sums = (F.sum(term).alias(term) for term in BOOKING_TERMS)
    return bookings.groupBy(*SLOT, *by).agg(*sums, *also)


def line_totals(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join row-level or aggregated terms on slot, adding ``n_lines, total_price, total_refund``.

    The amounts are null if every line aggregated into a row has a null price.
    """
    return with_totals(skew_join(bookings, trips, SLOT))


def with_totals(joined: DataFrame) -> DataFrame:
    """Add the ``LINE_TOTALS`` columns to rows that already have both trip and booking terms."""
    return joined.withColumns(
        {
            "n_lines": F.col("n_bookings") * F.col("n_trips"),
            "total_price": F.col("fares") * F.col("n_trips"),
            "total_refund": F.col("n_entitled") * F.col("flat_refund")
            + _arrival_refund(),
        }
    )


def refund_lines(
    trips: DataFrame, bookings: DataFrame, policy: RefundPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per booking-trip pair, with delays in minutes and both refund components."""
    lines = skew_join(booking_terms(bookings, policy), trip_terms(trips, policy), SLOT)
    return lines.select(
        "booking_id",
        "trip_id",
        "trip_date",
        "station",
        "user_id",
        "class",
        "price",
        (F.col("arr_delay") / 60).alias("delta_arr_min"),
        (F.col("dep_delay") / 60).alias("delta_dep_min"),
        F.when(policy.is_entitled(), F.col("flat_refund"))
        .otherwise(0)
        .alias("dep_refund"),
        _arrival_refund().alias("arr_refund"),
    ).withColumn("refund", F.col("dep_refund") + F.col("arr_refund"))


def passenger_trips(
    trips: DataFrame, bookings: DataFrame, policy: RefundPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per ``user_id`` and trip, the input to both reports of the rail job.

    Each row has the trip's date and station, the ``LINE_TOTALS``, the minimum ``price`` paid, and
    a flag for each of the ``CLASSES`` indicating a booking in it. Null user ids form one group.
    """
    class_flags = (F.max(F.col("class") == name).alias(name) for name in CLASSES)
    booking_totals = sum_bookings(
        booking_terms(bookings, policy),
        ["user_id"],
        [F.min("price").alias("price"), *class_flags],
    )
    return line_totals(trip_terms(trips, policy), booking_totals).select(
        "user_id", "trip_id", "trip_date", "station", "price", *LINE_TOTALS, *CLASSES
    )


def refund_report(journeys: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the report from ``passenger_trips``, with one price but the refunds of all lines."""
    return journeys.withColumnRenamed("total_refund", REFUND_TOTAL).select(
        *REPORT_COLUMNS, *keep
    )


def report_changes(
    trips: DataFrame,
    bookings: DataFrame,
    was_known: Column,
    policy: RefundPolicy = STANDARD_POLICY,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the report rows that were ``added`` or ``changed``, with old and new amounts.

    The old report covers the trips and bookings that satisfy ``was_known``. Old and new totals
    are aggregated in the same pass, so the feeds are read and joined only once.
    """

    def differs(old_column: str, new_column: str) -> Column:
        over_tolerance = F.abs(F.col(old_column) - F.col(new_column)) > tolerance
        return F.coalesce(
            over_tolerance, F.col(old_column).isNull() != F.col(new_column).isNull()
        )

    old_sums = (
        F.sum(F.when(was_known, F.col(term))).alias(term) for term in BOOKING_TERMS
    )
    old = F.struct(
        *old_sums, F.min(F.when(was_known, F.col("price"))).alias("price")
    ).alias("old")
    booking_totals = sum_bookings(
        booking_terms(bookings, policy),
        ["user_id"],
        [F.min("price").alias("new_price"), old],
    )
    totals = line_totals(trip_terms(trips, policy), booking_totals).withColumnRenamed(
        "total_refund", "new_total"
    )
    totals = with_totals(
        totals.withColumns({term: F.col("old")[term] for term in BOOKING_TERMS})
    )
    existed = F.coalesce(was_known & F.isnotnull("n_lines"), F.lit(False))
    is_changed = differs("old_price", "new_price") | differs("old_total", "new_total")
    kind = F.when(~existed, "added").when(is_changed, "changed").alias("change_kind")
    return (
        totals.withColumn("old_price", F.when(existed, F.col("old.price")))
        .withColumn("old_total", F.when(existed, F.col("total_refund")))
        .select(
            "user_id",
            "trip_id",
            kind,
            "old_price",
            "new_price",
            "old_total",
            "new_total",
        )
        .filter(F.col("change_kind").isNotNull())
    )


def _arrival_refund() -> Column:
    fares = F.col("fares")
    return fares / 100 * F.col("percent") + fares * F.col("n_full")
