"""Queries over ``app_logs`` and ``issue_patterns``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import WEEKDAYS
from signalbox.jobs.issues import store_daily_counts
from signalbox.plans import issue_reports, issue_sketches, issues, pattern_discovery
from signalbox.queries.periods import CUTOFF, SEASON
from signalbox.sources.tables import read_table
from signalbox.sources.workspace import new_folder, materialise_to_parquet

RELOAD_FROM = dt.datetime(2024, 2, 20, tzinfo=dt.timezone.utc)
SUMMARY_DAYS = ("2024-02-01", "2024-02-29")
LATENESS_LIMITS = [0, 1, 2, 7, 14, 21]


def read_logs_and_patterns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``app_logs`` and ``issue_patterns`` tables used by most log queries."""
    return read_table(spark, data_dir, "app_logs"), read_table(
        spark, data_dir, "issue_patterns"
    )


def log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log records, adding each record's delivery count and first received date."""
    return issues.deduplicate_with_delivery_stats(
        read_table(spark, data_dir, "app_logs")
    )


UTC_LOGS_SQL = (
    "SELECT user_id, logs, timezone('UTC', dt) AS dt, received_on FROM app_logs"
)

LOG_DEDUP_SQL = f"""
SELECT user_id, logs, dt, count(*) AS n_copies, min(received_on) AS first_received
FROM ({UTC_LOGS_SQL}) GROUP BY ALL
"""


def log_lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each lateness threshold would exclude, to help tune the streaming jobs."""
    return issue_reports.count_late_rows(
        read_table(spark, data_dir, "app_logs"), LATENESS_LIMITS
    )


LOG_LATENESS_LOSSES_SQL = f"""
SELECT date_trunc('month', received_on)::DATE AS month, count(*) AS n_rows, max_days_late,
       count(*) FILTER (dt IS NULL OR received_on - dt::DATE > max_days_late) AS n_set_aside,
       n_set_aside / n_rows AS share
FROM (SELECT *, unnest({LATENESS_LIMITS}) AS max_days_late FROM ({UTC_LOGS_SQL}))
GROUP BY month, max_days_late
"""


def issue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match distinct logs to known issues by name and count occurrences of the full phrase."""
    return issues.issue_matches(*read_logs_and_patterns(spark, data_dir))


MATCHES_OF_LOGS_SQL = """
SELECT user_id, logs, dt, issue_name,
       if(issue_affiliate = '', 0, len(string_split(logs, issue_affiliate)) - 1)::INT
           AS num_occurrence
FROM (SELECT DISTINCT user_id, logs, dt FROM ({logs}))
JOIN issue_patterns ON contains(logs, issue_name)
"""

ISSUE_MATCHES_SQL = MATCHES_OF_LOGS_SQL.format(logs=UTC_LOGS_SQL)

_ATTRIBUTABLE_SQL = (
    f"FROM ({ISSUE_MATCHES_SQL}) WHERE user_id IS NOT NULL AND dt IS NOT NULL"
)


def issue_first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first match per user, issue and five-minute bin.

    Bins are aligned to the user's earliest match for that issue.
    """
    return issues.first_hits(issue_matches(spark, data_dir), counted=True)


_HITS_OF_LOGS_SQL = f"""
SELECT user_id, issue_name, group_no, dt, num_occurrence, count(*) OVER bin AS n_matches
FROM (
    SELECT *, floor(epoch(dt))::BIGINT AS s,
           (s - min(s) OVER (PARTITION BY user_id, issue_name)) // 300 AS group_no
    FROM ({MATCHES_OF_LOGS_SQL}) WHERE user_id IS NOT NULL
)
WINDOW bin AS (PARTITION BY user_id, issue_name, group_no)
QUALIFY row_number() OVER (bin ORDER BY dt, num_occurrence DESC) = 1
"""

ISSUE_FIRST_HITS_SQL = _HITS_OF_LOGS_SQL.format(
    logs=f"{UTC_LOGS_SQL} WHERE dt IS NOT NULL"
)


def issue_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily occurrences of each known issue, using one hit per user and five-minute bin."""
    return issues.daily_counts(*read_logs_and_patterns(spark, data_dir))


DAILY_COUNTS_OF_LOGS_SQL = f"""
SELECT issue_name, dt::DATE AS dt_trunc, sum(num_occurrence)::BIGINT AS sum
FROM ({_HITS_OF_LOGS_SQL}) GROUP BY ALL
"""

ISSUE_DAILY_COUNTS_SQL = DAILY_COUNTS_OF_LOGS_SQL.format(logs=UTC_LOGS_SQL)


def issue_daily_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily counts, overwrite recent days from a fresh export and return the table."""
    logs, patterns = read_logs_and_patterns(spark, data_dir)
    output_dir = new_folder(spark, "daily-reload")
    store_daily_counts(logs.filter(F.col("received_on") < CUTOFF), patterns, output_dir)
    recent_logs = logs.filter(F.col("dt") >= RELOAD_FROM)
    return store_daily_counts(recent_logs, patterns, output_dir).read(spark)


ISSUE_DAILY_RELOAD_JOB_SQL = f"""
WITH first_run AS (
    {DAILY_COUNTS_OF_LOGS_SQL.format(logs=f"{UTC_LOGS_SQL} WHERE received_on < '{CUTOFF}'")}
), second_run AS (
    {DAILY_COUNTS_OF_LOGS_SQL.format(logs=f"{UTC_LOGS_SQL} WHERE dt >= '{RELOAD_FROM}'")}
)
FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING (dt_trunc)
"""


def issue_counts_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's total and peak for one month, reading only that month's partitions."""
    table = store_daily_counts(
        *read_logs_and_patterns(spark, data_dir), new_folder(spark, "daily")
    )
    return issue_reports.period_summary(table.read_range(spark, *SUMMARY_DAYS))


ISSUE_COUNTS_RANGE_READ_SQL = f"""
SELECT issue_name, count(*) AS n_days, sum(sum)::BIGINT AS total, max(sum) AS peak_sum,
       first(dt_trunc ORDER BY sum DESC, dt_trunc) AS peak_day
FROM ({ISSUE_DAILY_COUNTS_SQL})
WHERE dt_trunc BETWEEN '{SUMMARY_DAYS[0]}' AND '{SUMMARY_DAYS[1]}' GROUP BY ALL
"""


def daily_top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues with the three highest counts per day, including ties."""
    return issues.top_issues(issue_daily_counts(spark, data_dir))


DAILY_TOP_ISSUES_SQL = f"""
SELECT dt_trunc, issue_name, sum,
       dense_rank() OVER (PARTITION BY dt_trunc ORDER BY sum DESC)::INT AS day_rank
FROM ({ISSUE_DAILY_COUNTS_SQL}) WHERE dt_trunc IS NOT NULL QUALIFY day_rank <= 3
"""


def issue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which an issue ranked in the top three."""
    return issues.issue_streaks(issue_daily_counts(spark, data_dir))


ISSUE_STREAKS_SQL = f"""
SELECT issue_name, min(dt_trunc) AS first_day, max(dt_trunc) AS last_day, count(*) AS n_days,
       sum(sum)::BIGINT AS total, count(*) >= 5 AS is_critical
FROM (
    SELECT *, dt_trunc - row_number() OVER (PARTITION BY issue_name ORDER BY dt_trunc)::INT AS run
    FROM ({DAILY_TOP_ISSUES_SQL})
) GROUP BY issue_name, run
"""


def issue_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled daily series per issue with daily change and a rolling 7-day total."""
    logs, patterns = read_logs_and_patterns(spark, data_dir)
    return issue_reports.calendar_trend(
        issues.daily_counts(logs, patterns), patterns, *SEASON
    )


ISSUE_CALENDAR_TREND_SQL = f"""
SELECT p.issue_name, day,
       coalesce(sum(sum) FILTER (dt_trunc = day), 0)::BIGINT AS daily_sum,
       daily_sum - coalesce(sum(sum) FILTER (dt_trunc = day - 1), 0)::BIGINT AS day_change,
       coalesce(sum(sum), 0)::BIGINT AS sum_7d
FROM (
    SELECT issue_name,
           unnest(generate_series(DATE '{SEASON[0]}', DATE '{SEASON[1]}', INTERVAL 1 DAY))::DATE
               AS day
    FROM issue_patterns
) p
LEFT JOIN ({ISSUE_DAILY_COUNTS_SQL}) c
    ON c.issue_name = p.issue_name AND dt_trunc BETWEEN day - 6 AND day
GROUP BY p.issue_name, day
"""


def issue_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct affected users per issue and day of the week."""
    return issue_reports.users_by_weekday(
        issues.tag_issues(*read_logs_and_patterns(spark, data_dir))
    )


_WEEKDAY_USERS_SQL = ", ".join(
    f"count(DISTINCT user_id) FILTER (dayname(dt) = '{day}') AS {day.lower()}"
    for day in WEEKDAYS
)

ISSUE_WEEKDAY_REPORT_SQL = f"""
SELECT issue_name, {_WEEKDAY_USERS_SQL}, count(DISTINCT user_id) AS all_days
FROM ({_ATTRIBUTABLE_SQL}) GROUP BY ALL
"""


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pattern coverage: unused patterns, name-only matches and matches without a user."""
    logs, patterns = read_logs_and_patterns(spark, data_dir)
    return issue_reports.pattern_coverage(
        issues.issue_matches(logs, patterns), patterns
    )


PATTERN_COVERAGE_SQL = f"""
SELECT issue_name, count(logs) AS n_logs, count(logs) FILTER (num_occurrence = 0) AS n_name_only,
       count(logs) FILTER (user_id IS NULL) AS n_no_user, count(DISTINCT user_id) AS n_users,
       coalesce(sum(num_occurrence), 0)::BIGINT AS occurrences,
       min(dt) AS first_seen, max(dt) AS last_seen
FROM issue_patterns LEFT JOIN ({ISSUE_MATCHES_SQL}) USING (issue_name) GROUP BY ALL
"""


def issue_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of issues that co-occur in a log record, with their Jaccard similarity."""
    return issue_reports.cooccurrence(*read_logs_and_patterns(spark, data_dir))


ISSUE_COOCCURRENCE_SQL = f"""
WITH m AS (SELECT *, count(*) OVER (PARTITION BY issue_name) AS n FROM ({ISSUE_MATCHES_SQL}))
SELECT a.issue_name AS issue_a, b.issue_name AS issue_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS overlap
FROM m a JOIN m b
    ON a.logs = b.logs AND a.user_id IS NOT DISTINCT FROM b.user_id
   AND a.dt IS NOT DISTINCT FROM b.dt AND a.issue_name < b.issue_name
GROUP BY a.issue_name, b.issue_name, a.n, b.n
"""


def top_unmatched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent message templates among logs that match no pattern."""
    return issue_reports.top_unmatched_shapes(*read_logs_and_patterns(spark, data_dir))


TOP_UNMATCHED_MESSAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY n_logs DESC, shape)::INT AS place, *
FROM (
    SELECT regexp_replace(logs, '[0-9]+', '#', 'g') AS shape, count(*) AS n_logs,
           count(DISTINCT user_id) AS n_users
    FROM ({LOG_DEDUP_SQL}) ANTI JOIN issue_patterns ON contains(logs, issue_name)
    WHERE logs IS NOT NULL GROUP BY ALL
) QUALIFY place <= 500
"""


def issue_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched logs and propose a pattern for each cluster that reports an error."""
    return pattern_discovery.cluster_unmatched_logs(
        *read_logs_and_patterns(spark, data_dir)
    )


def issue_top_users_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's top five users by hit count, grouping the rest as "Other"."""
    matches = issues.tag_issues(*read_logs_and_patterns(spark, data_dir))
    return issue_reports.top_users_per_issue(issues.first_hits(matches))


ISSUE_TOP_USERS_OTHER_SQL = f"""
SELECT issue_name, if(place <= 5, user_id::VARCHAR, 'Other') AS user_label, count(*) AS n_users,
       sum(hits)::BIGINT AS n_hits, sum(weight)::BIGINT AS occurrences,
       sum(hits) / any_value(all_hits) AS hit_share
FROM (
    SELECT issue_name, user_id, count(*) AS hits, sum(num_occurrence) AS weight,
           row_number() OVER (PARTITION BY issue_name ORDER BY hits DESC, user_id) AS place,
           sum(hits) OVER (PARTITION BY issue_name) AS all_hits
    FROM ({ISSUE_FIRST_HITS_SQL}) GROUP BY issue_name, user_id
) GROUP BY ALL
"""


def issue_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise matches per user and issue with a five-minute inactivity gap."""
    return issues.sessionise_matches(issue_matches(spark, data_dir))


ISSUE_GAP_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY user_id, issue_name ORDER BY dt) AS gap
    FROM ({_ATTRIBUTABLE_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND)
                  OVER (PARTITION BY user_id, issue_name ORDER BY dt) AS session_no
    FROM gaps
)
SELECT user_id, issue_name, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_matches,
       sum(num_occurrence)::BIGINT AS occurrences
FROM numbered GROUP BY user_id, issue_name, session_no
"""


def issue_rolling_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress repeats per user and issue for five minutes after each emitted match."""
    return issues.suppress_repeated_matches(issue_matches(spark, data_dir))


ISSUE_ROLLING_SUPPRESSION_SQL = f"""
WITH RECURSIVE m AS MATERIALIZED ({_ATTRIBUTABLE_SQL}),
reports AS (
    SELECT user_id, issue_name, min(dt) AS dt FROM m GROUP BY ALL
    UNION ALL
    SELECT user_id, issue_name, min(m.dt) FROM reports r JOIN m USING (user_id, issue_name)
    WHERE m.dt >= r.dt + INTERVAL 300 SECOND GROUP BY ALL
)
SELECT user_id, issue_name, r.dt, max(num_occurrence) FILTER (m.dt = r.dt) AS num_occurrence,
       count(*) AS n_matches
FROM reports r JOIN m USING (user_id, issue_name)
WHERE m.dt >= r.dt AND m.dt < r.dt + INTERVAL 300 SECOND GROUP BY user_id, issue_name, r.dt
"""


def issue_weekly_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per issue and trailing week from materialised daily sketches."""
    sketches = issue_sketches.daily_user_sketches(issue_matches(spark, data_dir))
    return issue_sketches.weekly_reach(
        materialise_to_parquet(sketches, "user-sketches")
    )


def frequent_user_issues_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter (user, issue) pairs with approximate counts."""
    return issue_sketches.heavy_hitter_pairs(issue_matches(spark, data_dir))
