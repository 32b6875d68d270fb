"""Queries over the raw text files in ``log_files`` and ``feed_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs import ingest
from signalbox.jobs.settlement import run_settlement_job
from signalbox.plans.feed_quality import discover_schema
from signalbox.queries.bookings import BOOKING_TIME_SQL
from signalbox.queries.periods import REFUND_PERIOD, TRIP_ZONE
from signalbox.queries.trips import FEED_DATE_SQL, TRIP_TIMES_SQL
from signalbox.sources.feed_json import parse_feed_files
from signalbox.sources.tables import read_repartitioned_table
from signalbox.sources.workspace import new_folder


def log_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV log files into a typed table and return the valid rows."""
    return _ingest_logs(spark, data_dir).accepted


def log_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV log files and return quarantined lines with their location and reason."""
    return _ingest_logs(spark, data_dir).quarantined


CHECKED_LOG_LINES_SQL = r"""
WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::BIGINT AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS parts FROM log_files)
), fields AS (
    SELECT *, [nullif(if(raw LIKE '"%"', replace(raw[2:-2], '\"', '"'), raw), '')
               FOR raw IN regexp_extract_all(line || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)] AS f
    FROM lines WHERE line NOT IN ('', 'user_id;logs;dt')
)
SELECT file_id, line_no, line, f[2] AS logs,
       try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS user_id,
       timezone('UTC', try_cast(regexp_extract(f[3],
           '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$')
           AS TIMESTAMPTZ)) AS dt,
       CASE WHEN len(f) <> 3 THEN 'field_count'
            WHEN f[1] IS NOT NULL AND user_id IS NULL THEN 'user_id'
            WHEN f[3] IS NOT NULL AND dt IS NULL THEN 'dt' END AS reason
FROM fields
"""

LOG_CSV_INGEST_SQL = f"""
SELECT file_id, user_id, logs, dt FROM ({CHECKED_LOG_LINES_SQL}) WHERE reason IS NULL
"""

LOG_CSV_QUARANTINE_SQL = f"""
SELECT file_id, line_no, line, reason FROM ({CHECKED_LOG_LINES_SQL}) WHERE reason IS NOT NULL
"""


def trip_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON trip files into a typed table and return the accepted trips."""
    files = _read_feed_files(spark, data_dir, "trips")
    return ingest.ingest_trip_files(
        files, new_folder(spark, "trip-ingest"), TRIP_ZONE
    ).accepted


_PARSED_FILES_SQL = """
SELECT file_id, feed, body,
       if(json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]')),
          json_extract(parsed, '$[*]'), NULL) AS docs
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS parsed FROM feed_files)
"""

_FEED_ITEMS_SQL = f"""
SELECT file_id, feed, doc_pos, doc->>'date' AS date,
       (generate_subscripts(doc->feed->'$[*]', 1) - 1)::INT AS item_pos,
       unnest(doc->feed->'$[*]') AS item
FROM (
    SELECT file_id, feed, (generate_subscripts(docs, 1) - 1)::INT AS doc_pos, unnest(docs) AS doc
    FROM ({_PARSED_FILES_SQL})
)
"""

_INTEGER_PLATFORM_SQL = "json_type(item->'platform') IN ('BIGINT', 'UBIGINT')"
_NUMERIC_PRICE_SQL = "json_type(item->'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

TRIP_JSON_INGEST_SQL = f"""
SELECT file_id, doc_pos, item_pos, {FEED_DATE_SQL} AS trip_date, item->>'station' AS station,
       if({_INTEGER_PLATFORM_SQL}, try_cast(item->>'platform' AS BIGINT), NULL) AS platform,
       item->>'train_no' AS train_no, {TRIP_TIMES_SQL}
FROM (
    SELECT *, item->>'sked_arr_time' AS sked_arr_time, item->>'sked_dep_time' AS sked_dep_time,
           item->>'act_arr_time' AS act_arr_time, item->>'act_dep_time' AS act_dep_time
    FROM ({_FEED_ITEMS_SQL}) WHERE feed = 'trips'
)
"""


def booking_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON booking files into a typed table and return the accepted bookings."""
    files = _read_feed_files(spark, data_dir, "users")
    return ingest.ingest_booking_files(
        files, new_folder(spark, "booking-ingest")
    ).accepted


BOOKING_JSON_INGEST_SQL = f"""
SELECT file_id, doc_pos, item_pos, {FEED_DATE_SQL} AS booking_date, item->>'user_id' AS user_id,
       item->>'full_name' AS full_name, item->>'station' AS station,
       if({_INTEGER_PLATFORM_SQL}, try_cast(item->>'platform' AS INT), NULL) AS platform,
       {BOOKING_TIME_SQL} AS sked_dep_time, item->>'class' AS class,
       if({_NUMERIC_PRICE_SQL}, try_cast(item->>'price' AS DOUBLE), NULL) AS price
FROM (
    SELECT *, item->>'sked_dep_time' AS sked_dep_time FROM ({_FEED_ITEMS_SQL}) WHERE feed = 'users'
)
"""


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON file's validation status, quarantining files that are not ``ok``."""
    files = read_repartitioned_table(spark, data_dir, "feed_files")
    accepted, quarantined = ingest.check_feed_files(
        files, new_folder(spark, "feed-check")
    )
    return accepted.union(quarantined).drop("body")


FEED_FILE_VALIDATION_SQL = f"""
WITH counts AS (
    SELECT file_id, count(*) AS items, count(*) FILTER (
               (item->>'platform') IS NOT NULL AND NOT {_INTEGER_PLATFORM_SQL}
               OR (item->>'price') IS NOT NULL AND NOT {_NUMERIC_PRICE_SQL}) AS mistyped
    FROM ({_FEED_ITEMS_SQL}) GROUP BY file_id
)
SELECT file_id, feed,
       CASE WHEN regexp_full_match(body, '[ \\t\\r\\n]*') THEN 'empty'
            WHEN docs IS NULL THEN 'malformed' WHEN mistyped > 0 THEN 'mistyped'
            ELSE 'ok' END AS status,
       len(docs) AS n_docs, if(docs IS NULL, NULL, coalesce(items, 0)) AS n_items,
       if(docs IS NULL, NULL, coalesce(mistyped, 0)) AS n_mistyped
FROM ({_PARSED_FILES_SQL}) LEFT JOIN counts USING (file_id)
"""


def feed_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and type observed in the JSON feeds."""
    return discover_schema(
        parse_feed_files(read_repartitioned_table(spark, data_dir, "feed_files"))
    )


FEED_SCHEMA_DISCOVERY_SQL = rf"""
SELECT feed, regexp_replace(t.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
       CASE WHEN t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN t.type = 'VARCHAR' THEN 'string' ELSE lower(t.type) END AS json_type,
       count(*) AS n_values, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, feed, unnest(docs) AS doc FROM ({_PARSED_FILES_SQL})), json_tree(doc) t
WHERE t.fullkey <> '$' GROUP BY ALL
"""


def feed_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the settlement job and return its per-file reconciliation of trips and bookings."""
    feeds = (_read_feed_files(spark, data_dir, feed) for feed in ("trips", "users"))
    output_dir = new_folder(spark, "settlement")
    return run_settlement_job(*feeds, output_dir, *REFUND_PERIOD, TRIP_ZONE).ledger


_IN_PERIOD_SQL = f"BETWEEN '{REFUND_PERIOD[0]}' AND '{REFUND_PERIOD[1]}'"

FEED_SETTLEMENT_JOB_SQL = f"""
WITH t AS (
    SELECT *, [file_id, doc_pos, item_pos] AS item, trip_date {_IN_PERIOD_SQL} AS in_range,
           epoch(act_arr_time - sked_arr_time) / 60 AS arr,
           epoch(act_dep_time - sked_dep_time) / 60 AS dep
    FROM ({TRIP_JSON_INGEST_SQL})
), b AS (
    SELECT * REPLACE (if(isfinite(price), price, NULL) AS price),
           [file_id, doc_pos, item_pos] AS item, booking_date {_IN_PERIOD_SQL} AS in_range
    FROM ({BOOKING_JSON_INGEST_SQL})
), pairs AS (
    SELECT unnest([t.item, b.item]) AS item,
           if(class = 'VIP' AND dep >= 60, 100, 0)
               + if(arr < 60, price / 100 * arr, price) AS refund
    FROM t JOIN b USING (sked_dep_time, station, platform) WHERE t.in_range AND b.in_range
), items AS (
    FROM (SELECT file_id, item, in_range FROM t UNION ALL SELECT file_id, item, in_range FROM b)
    LEFT JOIN (SELECT item, true AS paired, sum(refund) AS refund FROM pairs GROUP BY ALL)
    USING (item)
)
SELECT file_id, feed, docs IS NULL AS is_quarantined,
       count(item) FILTER (in_range IS NULL) AS n_undated,
       count(item) FILTER (NOT in_range) AS n_out_of_range,
       count(item) FILTER (in_range AND paired IS NULL) AS n_unpaired,
       count(paired) AS n_paired, coalesce(sum(refund), 0) AS refund
FROM ({_PARSED_FILES_SQL}) LEFT JOIN items USING (file_id)
WHERE feed IN ('trips', 'users') GROUP BY ALL
"""


def _ingest_logs(spark: SparkSession, data_dir: str) -> ingest.IngestResult:
    files = read_repartitioned_table(spark, data_dir, "log_files")
    return ingest.ingest_log_files(files, new_folder(spark, "log-ingest"))


def _read_feed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "feed_files").filter(
        F.col("feed") == feed
    )
