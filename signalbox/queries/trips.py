"""Queries that read only the ``trip_docs`` table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from signalbox.plans import delay_forecast, feeds, punctuality
from signalbox.queries.periods import CUTOFF, SEASON, TRIP_ZONE
from signalbox.sources.tables import read_documents

_ARRIVAL = ("sked_arr_time", "act_arr_time")
_STATION_ARRIVAL = ("station", *_ARRIVAL)


def read_trips(
    spark: SparkSession, data_dir: str, fields: Collection[str] | None = None
) -> DataFrame:
    """Read the trip feed as typed rows, optionally loading only the given ``fields``."""
    return feeds.flatten_trips(
        read_documents(spark, data_dir, "trips", fields), TRIP_ZONE
    )


def trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested trip documents into typed rows with stable IDs and delays."""
    return read_trips(spark, data_dir)


FEED_DATE_SQL = r"""
try_strptime(regexp_extract(date,
    '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z][a-z] \d\d \d{4})$', 1), '%b %d %Y')::DATE
"""

TRIP_TIMES_SQL = r"""
try_strptime(regexp_extract(COLUMNS('_time$'),
    '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z][a-z] \d\d \d\d:\d\d:\d\d \d{4})$', 1),
    '%b %d %H:%M:%S %Y') - INTERVAL 3 HOUR
"""

RECEIVED_TRIPS_SQL = f"""
SELECT *, date_diff('second', sked_arr_time, act_arr_time) AS arr_delay,
       date_diff('second', sked_dep_time, act_dep_time) AS dep_delay
FROM (
    SELECT doc_id || ':' || item_pos AS trip_id, {FEED_DATE_SQL} AS trip_date,
           station, platform, train_no, {TRIP_TIMES_SQL}, doc_id, item_pos, received_on
    FROM (
        SELECT doc_id, date, received_on, generate_subscripts(trips, 1) - 1 AS item_pos,
               unnest(trips, recursive := true)
        FROM trip_docs
    )
)
"""

TRIP_ROWS_SQL = f"""
SELECT trip_id, trip_date, station, platform, train_no, sked_arr_time, sked_dep_time,
       act_arr_time, act_dep_time, arr_delay, dep_delay
FROM ({RECEIVED_TRIPS_SQL})
"""


def station_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily punctuality series for each station."""
    return punctuality.daily_punctuality(
        read_trips(spark, data_dir, _STATION_ARRIVAL), *SEASON
    )


STATION_DAILY_PUNCTUALITY_SQL = f"""
WITH t AS ({TRIP_ROWS_SQL})
SELECT s.station, day, count(trip_id) AS n_trips, count(arr_delay) AS n_known,
       count(*) FILTER (arr_delay >= 3600) AS n_hour_late, avg(arr_delay / 60) AS mean_delay_min
FROM (
    SELECT station,
           unnest(generate_series(DATE '{SEASON[0]}', DATE '{SEASON[1]}', INTERVAL 1 DAY))::DATE
               AS day
    FROM (SELECT DISTINCT station FROM t WHERE station IS NOT NULL)
) s LEFT JOIN t ON t.station = s.station AND trip_date = day GROUP BY ALL
"""


def critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a station ranks in the top three by delay."""
    return punctuality.station_streaks(read_trips(spark, data_dir, _STATION_ARRIVAL))


CRITICAL_STATIONS_SQL = f"""
WITH leaders AS (
    SELECT station, trip_date, sum(arr_delay) AS delay FROM ({TRIP_ROWS_SQL})
    WHERE station IS NOT NULL AND trip_date IS NOT NULL AND arr_delay > 0
    GROUP BY station, trip_date
    QUALIFY dense_rank() OVER (PARTITION BY trip_date ORDER BY delay DESC) <= 3
)
SELECT station, min(trip_date) AS first_day, max(trip_date) AS last_day, count(*) AS n_days,
       sum(delay)::BIGINT AS delay_seconds, count(*) >= 5 AS is_critical
FROM (
    SELECT *, trip_date - row_number() OVER (PARTITION BY station ORDER BY trip_date)::INT AS run
    FROM leaders
) GROUP BY station, run
"""


def station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of arrival delay per station."""
    return punctuality.delay_quantiles(read_trips(spark, data_dir, _STATION_ARRIVAL))


def delay_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips that are late enough for a full refund into incidents."""
    return punctuality.delay_incidents(
        read_trips(spark, data_dir, [*_STATION_ARRIVAL, "train_no"])
    )


DELAY_INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE late AS MATERIALIZED (FROM ({TRIP_ROWS_SQL}) WHERE arr_delay >= 3600),
links AS MATERIALIZED (
    SELECT a.trip_id AS one, b.trip_id AS other FROM late a JOIN late b USING (train_no, trip_date)
    UNION
    SELECT a.trip_id, b.trip_id FROM late a JOIN late b USING (station)
    WHERE abs(date_diff('second', a.act_arr_time, b.act_arr_time)) <= 4 * 3600
), reach AS (
    SELECT trip_id, trip_id AS reached FROM late
    UNION
    SELECT trip_id, other FROM reach JOIN links ON one = reached
)
SELECT trip_id, min(reached) AS incident_id, count(*) AS incident_size FROM reach GROUP BY ALL
"""


def departure_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict departure delays for recent arrivals with a model trained on earlier trips."""
    trips = read_trips(spark, data_dir, [*_ARRIVAL, "sked_dep_time", "act_dep_time"])
    return delay_forecast.forecast_departures(trips, CUTOFF)
