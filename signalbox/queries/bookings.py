"""Queries over ``booking_docs``, alone or joined with the passenger table or the daily keys."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs.booking_archive import archive_bookings
from signalbox.operators import bags, quantiles, ranking
from signalbox.plans import day_keys, feeds, passengers
from signalbox.queries.trips import FEED_DATE_SQL
from signalbox.sources.tables import read_documents, read_table
from signalbox.sources.workspace import new_folder


def read_bookings(
    spark: SparkSession, data_dir: str, fields: Collection[str] | None = None
) -> DataFrame:
    """Read the booking feed as typed rows, optionally loading only the given ``fields``."""
    return feeds.flatten_bookings(read_documents(spark, data_dir, "users", fields))


def booking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the booking documents into typed rows, parsing departure times as timestamps."""
    return read_bookings(spark, data_dir)


BOOKING_TIME_SQL = r"""
if(regexp_full_match(sked_dep_time,
                     '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d (UTC|GMT[+-]\d\d:\d\d)'),
   timezone('UTC', try_cast(replace(replace(sked_dep_time, ' UTC', 'Z'), ' GMT', '')
                            AS TIMESTAMPTZ)), NULL)
"""

RECEIVED_BOOKINGS_SQL = f"""
SELECT doc_id || ':' || item_pos AS booking_id, {FEED_DATE_SQL} AS booking_date,
       user_id, full_name, station, platform, {BOOKING_TIME_SQL} AS sked_dep_time, class,
       if(isfinite(price), price, NULL) AS price, received_on
FROM (
    SELECT doc_id, date, received_on, generate_subscripts(users, 1) - 1 AS item_pos,
           unnest(users, recursive := true)
    FROM booking_docs
)
"""

BOOKING_ROWS_SQL = f"SELECT * EXCLUDE (received_on) FROM ({RECEIVED_BOOKINGS_SQL})"


def passenger_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that indexes passenger ids by descending booking count."""
    id_lookup = ranking.frequency_index(
        read_bookings(spark, data_dir, ["user_id"]), ["user_id"]
    )
    return id_lookup.drop("column").toDF("user_id", "n_bookings", "user_id_index")


PASSENGER_FREQUENCY_INDEX_SQL = f"""
SELECT user_id, count(*) AS n_bookings,
       row_number() OVER (ORDER BY n_bookings DESC, user_id) - 1 AS user_id_index
FROM ({BOOKING_ROWS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""


def unregistered_booking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger id of every booking with no match in the passenger table."""
    return bags.bag_difference(*_read_booked_and_registered_ids(spark, data_dir))


UNREGISTERED_BOOKING_IDS_SQL = f"""
SELECT user_id FROM ({BOOKING_ROWS_SQL}) ANTI JOIN passengers ON id IS NOT DISTINCT FROM user_id
"""


def passenger_id_symmetric_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids found only in the bookings or only in the passenger table, keeping duplicates."""
    booked, registered = _read_booked_and_registered_ids(spark, data_dir)
    return bags.symmetric_bag_difference(
        booked, registered, labels=("bookings", "register")
    )


PASSENGER_ID_SYMMETRIC_DIFFERENCE_SQL = f"""
SELECT user_id, 'bookings' AS only_in FROM ({UNREGISTERED_BOOKING_IDS_SQL})
UNION ALL
SELECT id, 'register'
FROM passengers ANTI JOIN ({BOOKING_ROWS_SQL}) ON id IS NOT DISTINCT FROM user_id
"""


def price_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each booking to one of ten price buckets of roughly equal size."""
    prices = read_bookings(spark, data_dir, ["price"]).select("booking_id", "price")
    return quantiles.with_quantile_bucket(prices, "price", 10)


def monthly_passenger_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, newly active and churned passengers month over month."""
    return passengers.monthly_churn(read_bookings(spark, data_dir, ["user_id"]))


MONTHLY_PASSENGER_TURNOVER_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', booking_date)::DATE AS month
    FROM ({BOOKING_ROWS_SQL}) WHERE user_id IS NOT NULL AND booking_date IS NOT NULL
), earlier AS (SELECT user_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM active)
SELECT month, count(a.user_id) AS n_active, count(a.user_id || e.user_id) AS n_stayed,
       count(*) FILTER (e.user_id IS NULL) AS n_came, count(*) FILTER (a.user_id IS NULL) AS n_left
FROM active a FULL JOIN earlier e USING (user_id, month) GROUP BY month HAVING n_active > 0
"""


def day_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day with bookings has exactly one encryption key."""
    # Bookings are only counted, so read just the smallest field.
    bookings = read_bookings(spark, data_dir, ["platform"])
    return day_keys.key_coverage(bookings, read_table(spark, data_dir, "day_keys"))


DAY_KEY_COVERAGE_SQL = f"""
SELECT coalesce(booking_date, ecription_date) AS day, count(DISTINCT booking_id) AS n_bookings,
       count(DISTINCT encription_key) AS n_keys,
       CASE WHEN n_keys = 0 THEN 'missing' WHEN n_keys > 1 THEN 'ambiguous'
            WHEN n_bookings = 0 THEN 'unused' ELSE 'ok' END AS status
FROM ({BOOKING_ROWS_SQL}) FULL JOIN day_keys ON booking_date = ecription_date
WHERE day IS NOT NULL GROUP BY day
"""


def booking_name_encryption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return the bookings, with passenger names encrypted using the daily key."""
    tables = (
        read_table(spark, data_dir, name) for name in ("booking_docs", "day_keys")
    )
    archive = archive_bookings(*tables, new_folder(spark, "booking-archive"))
    cipher_bytes = (F.length("name_cipher") / 2).cast("bigint").alias("cipher_bytes")
    return archive.bookings.select(
        "booking_id", "booking_date", "status", "name_cipher", cipher_bytes
    )


# Reference query for the job above. It omits the ciphertext, which is non-deterministic.
ENCRYPTION_STATUSES_SQL = f"""
SELECT booking_id, booking_date,
       CASE WHEN full_name IS NULL THEN 'no_name' WHEN ecription_date IS NULL THEN 'no_key'
            ELSE 'encrypted' END AS status,
       if(status = 'encrypted', strlen(full_name) + 28, NULL) AS cipher_bytes
FROM ({BOOKING_ROWS_SQL})
LEFT JOIN (SELECT DISTINCT ecription_date FROM day_keys) ON booking_date = ecription_date
"""


def _read_booked_and_registered_ids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    registered = read_table(spark, data_dir, "passengers")
    return read_bookings(spark, data_dir, ["user_id"]).select(
        "user_id"
    ), registered.select("id")
