"""What-if analysis of refund costs under alternative rules. Each scenario scans both feeds once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.operators.joins import skew_join
from signalbox.plans.feeds import REPORT_ORDER
from signalbox.plans.refunds import (
    BOOKING_TERMS,
    LINE_TOTALS,
    SLOT,
    STANDARD_POLICY,
    TRIP_TERMS,
    RefundPolicy,
    booking_terms,
    keyed_by_slot,
    sum_bookings,
    trip_terms,
    with_totals,
)


def policy_costs(
    trips: DataFrame, bookings: DataFrame, policies: Mapping[str, RefundPolicy]
) -> DataFrame:
    """Compute the ``LINE_TOTALS`` per trip ``month`` and named ``policy``.

    Bookings are pre-aggregated by slot and by each class entitled under any policy. The policies
    are applied after the join, so adding more does not increase the shuffle size.
    """
    entitled_classes = {
        name for policy in policies.values() for name in policy.entitled_classes
    }
    union_policy = RefundPolicy(entitled_classes=tuple(sorted(entitled_classes)))
    entitled_class = F.when(union_policy.is_entitled(), F.col("class")).alias("class")
    booking_totals = sum_bookings(
        booking_terms(bookings, union_policy), [entitled_class]
    )

    def build_terms(name: str, policy: RefundPolicy) -> Column:
        return F.struct(
            F.lit(name).alias("policy"),
            F.when(policy.is_entitled(), F.col("n_entitled"))
            .otherwise(0)
            .alias("n_entitled"),
            *(value.alias(term) for term, value in policy.trip_terms().items()),
        )

    scenarios = skew_join(booking_totals, keyed_by_slot(trips), SLOT).select(
        F.trunc("trip_date", "month").alias("month"),
        "n_bookings",
        "fares",
        F.inline(F.array(*(build_terms(*entry) for entry in policies.items()))),
    )
    sums = (F.sum(name).alias(name) for name in LINE_TOTALS)
    return with_totals(scenarios).groupBy("month", "policy").agg(*sums)


def overpayment(
    trips: DataFrame, bookings: DataFrame, policy: RefundPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compare each station's refunds ``paid`` with the amount ``due`` after deduplication.

    After deduplication, each ticket is refunded once, using the latest trip report for its slot.
    Bookings with the same passenger, slot, class and price count as one ticket; bookings with a
    null ``user_id`` are never deduplicated. ``trips`` must include the ``REPORT_ORDER`` columns.
    """

    def sum_weighted(columns: list[str], weight: Column) -> Column:
        return F.struct(*(F.sum(F.col(name) * weight).alias(name) for name in columns))

    booking_count = F.col("count")
    ticket_count = F.when(F.isnull("user_id"), booking_count).otherwise(1)
    booking_totals = (
        booking_terms(bookings, policy)
        .groupBy(*SLOT, "user_id", "class", *BOOKING_TERMS)
        .count()
        .groupBy(SLOT)
        .agg(
            sum_weighted(BOOKING_TERMS, booking_count).alias("bookings"),
            sum_weighted(BOOKING_TERMS, ticket_count).alias("tickets"),
        )
    )
    latest_report = F.max(F.struct(*REPORT_ORDER, *TRIP_TERMS))
    trip_totals = (
        trip_terms(trips, policy)
        .groupBy(SLOT)
        .agg(
            sum_weighted(TRIP_TERMS, F.lit(1)).alias("reports"),
            latest_report.alias("latest"),
        )
    )

    def build_terms(is_paid: bool, booking_struct: str, trip_struct: str) -> Column:
        return F.struct(
            F.lit(is_paid).alias("is_paid"),
            *(F.col(booking_struct)[name].alias(name) for name in BOOKING_TERMS),
            *(F.col(trip_struct)[name].alias(name) for name in TRIP_TERMS),
        )

    def sum_measure(is_paid: bool, measure: str) -> Column:
        return F.sum(F.when(F.col("is_paid") == is_paid, F.col(measure)))

    cases = F.array(
        build_terms(True, "bookings", "reports"),
        build_terms(False, "tickets", "latest"),
    )
    return (
        with_totals(
            booking_totals.join(trip_totals, SLOT).select("station", F.inline(cases))
        )
        .groupBy("station")
        .agg(
            sum_measure(True, "n_lines").alias("n_lines"),
            sum_measure(False, "n_lines").alias("n_tickets"),
            sum_measure(True, "total_refund").alias("paid"),
            sum_measure(False, "total_refund").alias("due"),
        )
        .withColumn("overpaid", F.col("paid") - F.col("due"))
    )
