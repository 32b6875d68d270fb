"""Passenger counts, revenue and income after refunds, per station and per trip."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from signalbox.functions.times import WEEKDAYS, weekday_name
from signalbox.operators.joins import skew_join
from signalbox.operators.ranking import keep_top_values
from signalbox.plans.refunds import (
    CLASSES,
    LINE_TOTALS,
    SLOT,
    STANDARD_POLICY,
    RefundPolicy,
    booking_terms,
    line_totals,
    sum_bookings,
    sum_trips,
    trip_terms,
    with_totals,
)
from signalbox.sources.reports import WEEKDAY_CELL_TYPE
from signalbox.sources.workspace import checkpoint_rows

# 2^13 HyperLogLog registers give a standard error of 1.2% in at most 8 KB.
PASSENGER_SKETCH_PRECISION = 13

_CLASS_COUNTS = {name: f"{name.lower()}_cnt" for name in CLASSES}
_CELL_COUNTS = ("trips_cnt", "user_cnt", *_CLASS_COUNTS.values())
_CELL_AMOUNTS = ("total_price", "total_income")


def weekday_report(journeys: DataFrame, all_weekdays: bool = False) -> DataFrame:
    """Pivot ``passenger_trips`` to one row per station, with seven metrics for each weekday.

    ``trips_cnt`` counts refund lines; the other counts are distinct passengers. Empty cells have
    zero counts and null amounts. Weekdays with no data at any station are omitted unless
    ``all_weekdays`` is set, which also skips the checkpoint needed to detect them.
    """
    cells = _weekday_cells(journeys)
    weekdays = list(WEEKDAYS)
    if not all_weekdays:
        obs = Observation()
        cells = checkpoint_rows(
            cells.observe(obs, F.collect_set("weekday").alias("weekdays"))
        )
        observed_weekdays = obs.get["weekdays"]
        weekdays = [weekday for weekday in WEEKDAYS if weekday in observed_weekdays]
    defaults = [0] * len(_CELL_COUNTS) + [None] * len(_CELL_AMOUNTS)
    empty_cell = F.struct(*map(F.lit, defaults)).cast(WEEKDAY_CELL_TYPE)
    entry = F.struct("weekday", F.struct(*_CELL_COUNTS, *_CELL_AMOUNTS))
    weeks = cells.groupBy("station").agg(
        F.map_from_entries(F.collect_list(entry)).alias("week")
    )
    day_columns = (
        F.coalesce(F.col("week")[day], empty_cell).alias(day) for day in weekdays
    )
    return weeks.select("station", *day_columns)


def report_cells(report: DataFrame) -> DataFrame:
    """Unpivot a weekday report to one row per station and weekday present in it."""
    null_cell = F.lit(None).cast(WEEKDAY_CELL_TYPE)
    padded = report.withColumns(
        {day: null_cell for day in WEEKDAYS if day not in report.columns}
    )
    cells = padded.unpivot("station", list(WEEKDAYS), "weekday", "cell")
    return cells.filter(F.col("cell").isNotNull()).select(
        "station", "weekday", "cell.*"
    )


def approximate_weekday_passengers(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Estimate the weekday report's counts with HyperLogLog to avoid a shuffle by passenger."""

    def hll_count(condition: Column) -> Column:
        # Hash the ids because the sketch ignores empty strings.
        user_hash = F.when(
            condition & F.col("user_id").isNotNull(), F.xxhash64("user_id")
        )
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(user_hash, PASSENGER_SKETCH_PRECISION)
        )

    dated_trips = trip_terms(trips.filter(F.col("trip_date").isNotNull()))
    weekday = weekday_name(F.col("trip_date")).alias("weekday")
    return (
        line_totals(sum_trips(dated_trips, [weekday]), booking_terms(bookings))
        .groupBy("station", "weekday")
        .agg(
            F.sum("n_lines").alias("trips_cnt"),
            hll_count(F.lit(True)).alias("user_cnt"),
            *(
                hll_count(F.col("class") == name).alias(_CLASS_COUNTS[name])
                for name in CLASSES
            ),
        )
    )


def trip_income(
    trips: DataFrame, bookings: DataFrame, policy: RefundPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return ridership, revenue, refunds and income per trip, including trips with no bookings."""
    per_passenger = sum_bookings(booking_terms(bookings, policy), ["user_id"])
    per_slot = sum_bookings(
        per_passenger, also=[F.count("user_id").alias("n_passengers")]
    )
    joined = skew_join(trip_terms(trips, policy), per_slot, SLOT, "left")
    return with_totals(joined.fillna(0, ["n_bookings", "n_passengers"])).select(
        "trip_id",
        "trip_date",
        "station",
        "train_no",
        "n_bookings",
        "n_passengers",
        "total_price",
        "total_refund",
        _income().alias("total_income"),
    )


def class_income_by_quarter(
    trips: DataFrame,
    bookings: DataFrame,
    n_stations: int = 5,
    policy: RefundPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return quarterly income per class for the top stations by line count, grouping the rest."""
    columns = [*(name.lower() for name in CLASSES), "other_class"]
    pivot_key = F.when(F.col("class").isin(*CLASSES), F.lower("class")).otherwise(
        "other_class"
    )
    period = [
        F.year("trip_date").alias("year"),
        F.quarter("trip_date").alias("quarter"),
    ]
    per_station = checkpoint_rows(
        line_totals(
            sum_trips(trip_terms(trips, policy), period),
            sum_bookings(booking_terms(bookings, policy), [pivot_key.alias("column")]),
        )
        .groupBy(F.col("station").alias("station_group"), "year", "quarter")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                F.sum(F.when(F.col("column") == name, _income())).alias(name)
                for name in columns
            ),
        )
    )
    return (
        keep_top_values(per_station, "station_group", n_stations, weight="n_lines")
        .groupBy("station_group", "year", "quarter")
        .agg(*(F.sum(name).alias(name) for name in ("n_lines", *columns)))
    )


def _weekday_cells(journeys: DataFrame) -> DataFrame:
    """Aggregate metrics per station and weekday.

    Grouping by passenger first lets the four distinct counts share one evenly distributed shuffle.
    """
    sums = [F.sum(name).alias(name) for name in LINE_TOTALS]
    has_user_id = F.col("user_id").isNotNull()
    return (
        journeys.filter(F.col("trip_date").isNotNull())
        .groupBy(
            "station", weekday_name(F.col("trip_date")).alias("weekday"), "user_id"
        )
        .agg(*sums, *(F.max(name).alias(name) for name in CLASSES))
        .groupBy("station", "weekday")
        .agg(
            *sums,
            F.count("user_id").alias("user_cnt"),
            *(
                F.count_if(has_user_id & F.col(name)).alias(_CLASS_COUNTS[name])
                for name in CLASSES
            ),
        )
        .withColumns({"trips_cnt": F.col("n_lines"), "total_income": _income()})
        .select("station", "weekday", *_CELL_COUNTS, *_CELL_AMOUNTS)
    )


def _income() -> Column:
    return F.col("total_price") - F.col("total_refund")
