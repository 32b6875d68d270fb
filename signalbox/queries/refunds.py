"""Queries that join bookings to trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs.refunds import (
    backfill_refunds,
    get_journeys_in_range,
    read_refund_history,
)
from signalbox.plans import (
    passengers,
    refund_audits,
    refund_scenarios,
    refunds,
    station_reports,
)
from signalbox.plans.feeds import (
    REPORT_ORDER,
    filter_by_date_range,
    flatten_bookings,
    flatten_trips,
)
from signalbox.queries.bookings import (
    BOOKING_ROWS_SQL,
    RECEIVED_BOOKINGS_SQL,
    read_bookings,
)
from signalbox.queries.periods import CUTOFF, REFUND_PERIOD, TRIP_ZONE
from signalbox.queries.trips import (
    RECEIVED_TRIPS_SQL,
    TRIP_ROWS_SQL,
    read_trips,
    trip_rows,
)
from signalbox.sources.tables import read_documents, read_table
from signalbox.sources.workspace import new_folder

BACKFILL_MONTHS = ("2023-12", "2024-03")

POLICIES = {
    "standard": refunds.STANDARD_POLICY,
    "no_charge_if_early": refunds.RefundPolicy(charge_early_arrivals=False),
    "half_an_hour": refunds.RefundPolicy(late_minutes=30),
    "flat_sum_for_all": refunds.RefundPolicy(
        departure_refund=25, entitled_classes=refunds.CLASSES
    ),
}


def read_feed_documents(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> list[DataFrame]:
    """Read the trip and booking document fields needed for refunds, with an optional row filter."""
    feeds = [
        read_documents(spark, data_dir, *feed_spec)
        for feed_spec in refunds.REFUND_FIELDS.items()
    ]
    return feeds if where is None else [documents.filter(where) for documents in feeds]


def read_period_journeys(
    spark: SparkSession, data_dir: str, period: tuple[str, str] = REFUND_PERIOD
) -> DataFrame:
    """Return one row per passenger and trip in the given period."""
    return get_journeys_in_range(
        *read_feed_documents(spark, data_dir), *period, TRIP_ZONE
    )


def refund_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bookings to all matching trips and compute arrival and departure delays and refunds."""
    return refunds.refund_lines(*read_trips_and_bookings(spark, data_dir))


RECEIVED_LINES_SQL = f"""
SELECT booking_id, trip_id, trip_date, station, user_id, class, price,
       arr_delay / 60 AS delta_arr_min, dep_delay / 60 AS delta_dep_min,
       if(class = 'VIP' AND delta_dep_min >= 60, 100, 0) AS dep_refund,
       if(delta_arr_min < 60, price / 100 * delta_arr_min, price) AS arr_refund,
       dep_refund + arr_refund AS refund,
       booking_date, greatest(b.received_on, t.received_on) AS received_on
FROM ({RECEIVED_BOOKINGS_SQL}) b JOIN ({RECEIVED_TRIPS_SQL}) t
USING (sked_dep_time, station, platform)
"""

REFUND_LINES_SQL = (
    f"SELECT * EXCLUDE (booking_date, received_on) FROM ({RECEIVED_LINES_SQL})"
)

_PERIOD_LINES_SQL = f"""
FROM ({RECEIVED_LINES_SQL})
WHERE trip_date BETWEEN '{REFUND_PERIOD[0]}' AND '{REFUND_PERIOD[1]}'
  AND booking_date BETWEEN '{REFUND_PERIOD[0]}' AND '{REFUND_PERIOD[1]}'
"""


def delay_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refund report with the price and total refund per passenger and trip."""
    return refunds.refund_report(read_period_journeys(spark, data_dir))


_REPORT_COLUMNS_SQL = "user_id, trip_id, min(price) AS price, sum(refund) AS reimbursement_for_delay_total"

DELAY_REFUNDS_SQL = (
    f"SELECT {_REPORT_COLUMNS_SQL} FROM ({_PERIOD_LINES_SQL}) GROUP BY ALL"
)

DATED_REFUNDS_SQL = f"""
SELECT {_REPORT_COLUMNS_SQL}, trip_date, max(received_on) AS received_on
FROM ({_PERIOD_LINES_SQL}) GROUP BY ALL
"""


def station_weekday_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refund lines, passengers by class, revenue and income per station and weekday."""
    report = station_reports.weekday_report(read_period_journeys(spark, data_dir))
    return station_reports.report_cells(report)


PASSENGER_COUNTS_SQL = """
count(trip_id) AS trips_cnt, count(DISTINCT user_id) AS user_cnt,
count(DISTINCT user_id) FILTER (class = 'VIP') AS vip_cnt,
count(DISTINCT user_id) FILTER (class = 'STANDART') AS standart_cnt,
count(DISTINCT user_id) FILTER (class = 'ECONOM') AS econom_cnt
"""

STATION_WEEKDAY_CELLS_SQL = f"""
WITH l AS (SELECT *, dayname(trip_date) AS weekday FROM ({_PERIOD_LINES_SQL})),
cells AS (
    SELECT station, unnest((SELECT list(DISTINCT weekday) FROM l)) AS weekday
    FROM (SELECT DISTINCT station FROM l)
)
SELECT station, weekday, {PASSENGER_COUNTS_SQL},
       sum(price) AS total_price, sum(price) - sum(refund) AS total_income
FROM cells LEFT JOIN l USING (station, weekday) GROUP BY ALL
"""


def station_weekday_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct passenger counts per station, weekday and class."""
    return station_reports.approximate_weekday_passengers(
        *read_trips_and_bookings(spark, data_dir)
    )


def refund_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows added or changed by documents received on or after the cutoff."""
    trip_docs, booking_docs = (
        filter_by_date_range(documents, *REFUND_PERIOD)
        for documents in read_feed_documents(spark, data_dir)
    )
    return refunds.report_changes(
        flatten_trips(trip_docs, TRIP_ZONE, keep=["received_on"]),
        flatten_bookings(booking_docs, keep=["received_on"]),
        was_known=F.col("received_on") < CUTOFF,
    )


REFUND_REPORT_CHANGES_SQL = f"""
SELECT user_id, trip_id, if(bool_or(is_old), 'changed', 'added') AS change_kind,
       min(price) FILTER (is_old) AS old_price, min(price) AS new_price,
       sum(refund) FILTER (is_old) AS old_total, sum(refund) AS new_total
FROM (SELECT *, received_on < '{CUTOFF}' AS is_old FROM ({_PERIOD_LINES_SQL}))
GROUP BY user_id, trip_id
HAVING NOT bool_or(is_old) OR (old_price IS NULL) <> (new_price IS NULL)
    OR abs(old_price - new_price) > 1e-6 OR abs(old_total - new_total) > 1e-6
"""


def refund_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the refund history, two months per run, and return it once complete."""
    history_dir = new_folder(spark, "refund-history")
    backfill_args = (
        *read_feed_documents(spark, data_dir),
        history_dir,
        *BACKFILL_MONTHS,
        TRIP_ZONE,
    )
    while backfill_refunds(*backfill_args, months_per_run=2):
        pass
    return read_refund_history(spark, history_dir)


REFUND_MONTHLY_BACKFILL_SQL = f"""
SELECT {_REPORT_COLUMNS_SQL}, trip_date FROM ({RECEIVED_LINES_SQL})
WHERE date_trunc('month', booking_date) = date_trunc('month', trip_date)
  AND strftime(trip_date, '%Y-%m') BETWEEN '{BACKFILL_MONTHS[0]}' AND '{BACKFILL_MONTHS[1]}'
GROUP BY ALL
"""


def trip_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger counts, revenue, refunds and income per trip, including unbooked trips."""
    _, booking_docs = read_feed_documents(spark, data_dir)
    return station_reports.trip_income(
        trip_rows(spark, data_dir), flatten_bookings(booking_docs)
    )


TRIP_INCOME_SQL = f"""
SELECT trip_id, t.trip_date, t.station, train_no, count(booking_id) AS n_bookings,
       count(DISTINCT user_id) AS n_passengers, sum(price) AS total_price,
       sum(refund) AS total_refund, sum(price) - sum(refund) AS total_income
FROM ({TRIP_ROWS_SQL}) t LEFT JOIN ({REFUND_LINES_SQL}) USING (trip_id) GROUP BY ALL
"""


def top_station_class_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly income per class for the five busiest stations, with the rest as "Other"."""
    return station_reports.class_income_by_quarter(
        *read_trips_and_bookings(spark, data_dir)
    )


TOP_STATION_CLASS_INCOME_SQL = f"""
WITH l AS ({REFUND_LINES_SQL}),
busiest AS (SELECT station FROM l GROUP BY station ORDER BY count(*) DESC, station LIMIT 5)
SELECT coalesce(busiest.station, 'Other') AS station_group,
       year(trip_date)::INT AS year, quarter(trip_date)::INT AS quarter, count(*) AS n_lines,
       sum(price - refund) FILTER (class = 'VIP') AS vip,
       sum(price - refund) FILTER (class = 'STANDART') AS standart,
       sum(price - refund) FILTER (class = 'ECONOM') AS econom,
       sum(price - refund) FILTER (class IS NULL OR class NOT IN ('VIP', 'STANDART', 'ECONOM'))
           AS other_class
FROM l LEFT JOIN busiest ON busiest.station = l.station GROUP BY ALL
"""


def unmatched_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that match no trip, with the reason for each."""
    bookings = read_bookings(spark, data_dir, [*refunds.SLOT, "user_id", "price"])
    return refund_audits.unmatched_bookings(
        read_trips(spark, data_dir, refunds.SLOT), bookings
    )


UNMATCHED_BOOKINGS_SQL = f"""
WITH t AS ({TRIP_ROWS_SQL})
SELECT booking_id, user_id, station, platform, sked_dep_time, price,
       CASE WHEN sked_dep_time IS NULL OR station IS NULL OR platform IS NULL THEN 'incomplete'
            WHEN EXISTS (FROM t WHERE t.station = b.station AND t.sked_dep_time = b.sked_dep_time)
                THEN 'other_platform'
            ELSE 'no_departure' END AS reason
FROM ({BOOKING_ROWS_SQL}) b ANTI JOIN t USING (sked_dep_time, station, platform)
"""


def trip_slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys (station, platform, scheduled departure) in the trip feed."""
    trips = read_trips(spark, data_dir, [*refunds.SLOT, "train_no"])
    return refund_audits.slot_conflicts(
        trips, read_bookings(spark, data_dir, refunds.SLOT)
    )


TRIP_SLOT_CONFLICTS_SQL = f"""
SELECT t.station, t.platform, t.sked_dep_time, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT train_no) AS n_trains, count(DISTINCT booking_id) AS n_bookings,
       count(booking_id) - count(DISTINCT booking_id) AS extra_lines
FROM ({TRIP_ROWS_SQL}) t LEFT JOIN ({BOOKING_ROWS_SQL}) USING (sked_dep_time, station, platform)
WHERE t.station IS NOT NULL AND t.platform IS NOT NULL AND t.sked_dep_time IS NOT NULL
GROUP BY ALL HAVING n_trips > 1
"""


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate suspect refunds by station and data quality flag."""
    return refund_audits.audit_suspect_refunds(
        *read_trips_and_bookings(spark, data_dir)
    )


REFUND_AUDIT_SQL = f"""
WITH flagged AS (
    SELECT station, refund, delta_arr_min < 0 AS early_arrival,
           delta_arr_min IS NULL AS unknown_arrival,
           count(user_id) OVER (PARTITION BY user_id, trip_id) > 1 AS repeated_booking,
           count(*) OVER (PARTITION BY booking_id) > 1 AS repeated_trip
    FROM ({REFUND_LINES_SQL})
)
SELECT station, flag, count(*) AS n_lines, sum(refund) AS total_refund
FROM flagged
UNPIVOT (applies FOR flag IN (early_arrival, unknown_arrival, repeated_booking, repeated_trip))
WHERE applies GROUP BY ALL
"""


def refund_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overpaid refunds per station.

    The amount due is one refund per ticket, based on the latest trip report.
    """
    trip_docs, booking_docs = read_feed_documents(spark, data_dir)
    trips = flatten_trips(trip_docs, TRIP_ZONE, keep=REPORT_ORDER)
    return refund_scenarios.overpayment(trips, flatten_bookings(booking_docs))


REFUND_OVERPAYMENT_SQL = f"""
SELECT station, count(*) AS n_lines, count(*) FILTER (place = 1) AS n_tickets,
       sum(refund) AS paid, sum(refund) FILTER (place = 1) AS due, paid - due AS overpaid
FROM (
    SELECT station, refund, row_number() OVER (
               PARTITION BY station, platform, sked_dep_time, user_id, class, price,
                            if(user_id IS NULL, booking_id, NULL)
               ORDER BY received_on DESC, doc_id DESC, item_pos DESC) AS place
    FROM ({REFUND_LINES_SQL}) JOIN ({RECEIVED_TRIPS_SQL}) USING (trip_id, station)
) GROUP BY station
"""


def refund_policy_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly refund cost under each policy in ``POLICIES``."""
    return refund_scenarios.policy_costs(
        *read_trips_and_bookings(spark, data_dir), POLICIES
    )


REFUND_POLICY_COSTS_SQL = f"""
SELECT month, policy, count(*) AS n_lines, sum(price) AS total_price, sum(amount) AS total_refund
FROM (
    SELECT date_trunc('month', trip_date)::DATE AS month, price, refund AS standard,
           dep_refund + if(delta_arr_min < 0, 0 * price, arr_refund) AS no_charge_if_early,
           if(class = 'VIP' AND delta_dep_min >= 30, 100, 0)
               + if(delta_arr_min < 30, arr_refund, price) AS half_an_hour,
           if(class IN {refunds.CLASSES} AND delta_dep_min >= 60, 25, 0) + arr_refund
               AS flat_sum_for_all
    FROM ({REFUND_LINES_SQL})
) UNPIVOT INCLUDE NULLS (amount FOR policy IN ({", ".join(POLICIES)}))
GROUP BY ALL
"""


def passenger_refund_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's monthly trip count, fares, refunds and registration status."""
    report = refunds.refund_report(
        read_period_journeys(spark, data_dir), keep=["trip_date"]
    )
    return passengers.refund_statements(
        report, read_table(spark, data_dir, "passengers")
    )


PASSENGER_REFUND_STATEMENT_SQL = f"""
SELECT user_id, date_trunc('month', trip_date)::DATE AS month, count(*) AS n_trips,
       sum(price) AS paid, sum(reimbursement_for_delay_total) AS refunded,
       EXISTS (FROM passengers WHERE id = user_id) AS is_registered
FROM ({DATED_REFUNDS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id, month
"""


def refund_by_age_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares and refunds by exact age quartile of the registered passengers."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return passengers.refunds_by_age_quartile(
        delay_refunds(spark, data_dir), passengers_df
    )


REFUND_BY_AGE_QUARTILE_SQL = f"""
WITH ages AS (
    SELECT id, max(age) AS age FROM passengers WHERE id IS NOT NULL AND age IS NOT NULL GROUP BY id
), bands AS (
    SELECT id, (age >= quantile_disc(age, 0.25) OVER ())::INT
             + (age >= quantile_disc(age, 0.50) OVER ())::INT
             + (age >= quantile_disc(age, 0.75) OVER ())::INT AS band
    FROM ages
)
SELECT coalesce(band, -1) AS age_band, count(*) AS n_rows, count(DISTINCT user_id) AS n_passengers,
       sum(price) AS paid, sum(reimbursement_for_delay_total) AS refunded
FROM ({DELAY_REFUNDS_SQL}) LEFT JOIN bands ON id = user_id GROUP BY ALL
"""


def read_trips_and_bookings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trip_docs, booking_docs = read_feed_documents(spark, data_dir)
    return flatten_trips(trip_docs, TRIP_ZONE), flatten_bookings(booking_docs)
