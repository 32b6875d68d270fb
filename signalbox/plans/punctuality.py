"""Arrival delay metrics per station and day, and grouping of related delays into incidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import Day
from signalbox.operators.calendar import fill_days
from signalbox.operators.graphs import connected_components
from signalbox.operators.joins import skew_join
from signalbox.operators.quantiles import approximate_quantiles
from signalbox.operators.sessions import with_session
from signalbox.operators.streaks import top_ranked_per_day, day_streaks
from signalbox.sources.workspace import checkpoint_rows

HOUR = 3_600

_DELAY_SHARES = {"min_delay": 0, "p50": 0.5, "p90": 0.9, "p95": 0.95, "max_delay": 1}
_TRAIN_RUN = ["train_no", "trip_date"]


def is_hour_late() -> Column:
    """Return whether a trip arrived at least an hour late, or null if its delay is unknown."""
    return F.col("arr_delay") >= HOUR


def daily_punctuality(trips: DataFrame, first: Day, last: Day) -> DataFrame:
    """Return gap-filled daily trip counts and arrival delays for every station in ``trips``."""
    daily = checkpoint_rows(
        trips.filter(F.col("station").isNotNull())
        .groupBy("station", F.col("trip_date").alias("day"))
        .agg(
            F.count("*").alias("n_trips"),
            F.count("arr_delay").alias("n_known"),
            F.count_if(is_hour_late()).alias("n_hour_late"),
            (F.avg("arr_delay") / 60).alias("mean_delay_min"),
        )
    )
    series = fill_days(daily, daily.select("station").distinct(), first, last)
    return series.fillna(0, ["n_trips", "n_known", "n_hour_late"])


def delay_quantiles(trips: DataFrame) -> DataFrame:
    """Return each station's exact min and max and approximate p50, p90 and p95 arrival delay."""
    quantiles = approximate_quantiles("arr_delay", list(_DELAY_SHARES.values()))
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_DELAY_SHARES)
    )
    return (
        trips.filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count("arr_delay").alias("n_trips"), quantiles.alias("quantiles"))
        .filter(F.col("n_trips") > 0)
        .select("station", "n_trips", *quantile_cols)
    )


def station_streaks(
    trips: DataFrame, places: int = 3, critical_days: int = 5
) -> DataFrame:
    """Return each station's streaks of days in the top ``places`` ranks by total arrival delay."""
    positive_delay = F.when(F.col("arr_delay") > 0, F.col("arr_delay"))
    daily = (
        trips.filter(F.col("station").isNotNull())
        .groupBy("station", "trip_date")
        .agg(F.sum(positive_delay).alias("delay"))
        .filter(F.col("delay").isNotNull())
    )
    top_ranked = top_ranked_per_day(daily, "trip_date", "delay", places)
    return (
        day_streaks(top_ranked, "station", "trip_date", "delay")
        .withColumnRenamed("total", "delay_seconds")
        .withColumn("is_critical", F.col("n_days") >= critical_days)
    )


def delay_incidents(trips: DataFrame, max_gap_seconds: int = 4 * HOUR) -> DataFrame:
    """Group trips at least an hour late into incidents, each identified by its smallest trip id.

    Trips are linked if they share a train and date, or arrive at the same station at most
    ``max_gap_seconds`` apart. An incident is a connected component of this graph. To avoid pairwise
    edges, each station's arrivals are collapsed into sessions, and every session on a train's run
    is linked to a single hub session of that run.
    """
    late_trips = checkpoint_rows(
        trips.select("trip_id", "station", "act_arr_time", *_TRAIN_RUN).filter(
            is_hour_late()
        )
    )
    session_start = F.unix_micros("session_start").cast("string")
    node_id = F.coalesce(
        F.concat(F.lit("@"), session_start, F.lit(" "), "station"), "trip_id"
    )
    late_trips = checkpoint_rows(
        with_session(late_trips, ["station"], "act_arr_time", max_gap_seconds).select(
            "trip_id", node_id.alias("node"), *_TRAIN_RUN
        )
    )
    hubs = late_trips.groupBy(_TRAIN_RUN).agg(F.min("node").alias("b"))
    edges = skew_join(late_trips, hubs, _TRAIN_RUN).select(
        F.col("node").alias("a"), "b"
    )
    incident_trips = checkpoint_rows(
        skew_join(late_trips, connected_components(edges), ["node"], "left").select(
            "trip_id", F.coalesce("component", "node").alias("incident")
        )
    )
    incidents = incident_trips.groupBy("incident").agg(
        F.min("trip_id").alias("incident_id"), F.count("*").alias("incident_size")
    )
    return skew_join(incident_trips, incidents, ["incident"]).drop("incident")
