"""Compute daily issue counts and detect critical issues from raw logs.

A *log* is a distinct ``(user_id, logs, dt)``. It has a *match* for each pattern whose
``issue_name`` it contains, weighted by the number of occurrences of the pattern's full phrase,
``issue_affiliate``. A user's first match of an issue in each five-minute bin is a *hit*, and hits
are summed per day. An issue in the top daily ranks for five consecutive days is *critical*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.text import count_occurrences
from signalbox.functions.times import to_utc_date
from signalbox.operators.bins import first_per_anchored_bin
from signalbox.operators.matching import pattern_matches, with_contained_patterns
from signalbox.operators.sessions import sessionise
from signalbox.operators.streaks import top_ranked_per_day, day_streaks
from signalbox.operators.suppression import suppress_repeats

LOG_KEY = ["user_id", "logs", "dt"]
USER_ISSUE = ["user_id", "issue_name"]

BURST_SECONDS = 300
TOP_RANKS = 3
CRITICAL_DAYS = 5


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate logs on ``LOG_KEY``, treating nulls as equal."""
    return logs.select(LOG_KEY).distinct()


def deduplicate_with_delivery_stats(logs: DataFrame) -> DataFrame:
    """Deduplicate logs, adding each log's delivery count and first received date."""
    return logs.groupBy(LOG_KEY).agg(
        F.count("*").alias("n_copies"), F.min("received_on").alias("first_received")
    )


def is_timely(arrival_day: Column, max_days_late: int) -> Column:
    """Return whether a log arrived at most ``max_days_late`` days after its UTC event date.

    Logs with a null timestamp are never timely.
    """
    return F.coalesce(
        F.datediff(arrival_day, to_utc_date(F.col("dt"))) <= max_days_late, F.lit(False)
    )


def with_known_issues(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add ``found``: the array of patterns that each row matches, or null if its text is null."""
    return with_contained_patterns(logs, "logs", patterns, "issue_name")


def tag_issues(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per input row and matched issue, adding ``issue_name, num_occurrence``."""
    matches = pattern_matches(logs, "logs", patterns, "issue_name")
    return matches.select(*logs.columns, "issue_name", _occurrences())


def tag_all_logs(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Tag logs like ``tag_issues``, but keep unmatched rows with null issue columns."""
    tagged = with_known_issues(logs, patterns).select(
        *logs.columns, F.inline_outer("found")
    )
    return tagged.select(*logs.columns, "issue_name", _occurrences())


def issue_matches(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per distinct log and matched issue."""
    return tag_issues(deduplicate_logs(logs), patterns)


def filter_attributable(matches: DataFrame) -> DataFrame:
    """Keep matches with a non-null user and timestamp."""
    return matches.filter(F.col("user_id").isNotNull() & F.col("dt").isNotNull())


def first_hits(
    matches: DataFrame, bin_seconds: int = BURST_SECONDS, counted: bool = False
) -> DataFrame:
    """Return the first match per user, issue and bin, anchoring bins at the pair's earliest match.

    ``counted`` adds the bin's ``n_matches``. Without it, duplicate matches have no effect.
    """
    hits = first_per_anchored_bin(
        filter_attributable(matches),
        USER_ISSUE,
        "dt",
        "num_occurrence",
        bin_seconds,
        counted,
    )
    return hits.withColumnsRenamed({"bin_no": "group_no", "n_events": "n_matches"})


def sessionise_matches(
    matches: DataFrame, gap_seconds: int = BURST_SECONDS
) -> DataFrame:
    """Group matches per user and issue into sessions that end after an inactivity gap."""
    sums = {"occurrences": F.col("num_occurrence")}
    sessions = sessionise(
        filter_attributable(matches), USER_ISSUE, "dt", gap_seconds, sums
    )
    return sessions.withColumnsRenamed(
        {"session_start": "first_dt", "session_end": "last_dt", "n_events": "n_matches"}
    )


def suppress_repeated_matches(
    matches: DataFrame, cooldown_seconds: int = BURST_SECONDS
) -> DataFrame:
    """Suppress repeats per user and issue for a cooldown period after each emitted match."""
    emitted = suppress_repeats(
        filter_attributable(matches),
        USER_ISSUE,
        "dt",
        "num_occurrence",
        cooldown_seconds,
    )
    return emitted.withColumnRenamed("n_events", "n_matches")


def daily_counts(
    logs: DataFrame, patterns: DataFrame, bin_seconds: int = BURST_SECONDS
) -> DataFrame:
    """Sum hit weights per issue and UTC day, returning ``issue_name, dt_trunc, sum``.

    Logs with a null user are dropped, and those with a null timestamp are grouped under a null day.
    Duplicate logs fall into the same bin, so no deduplication is needed and text is never shuffled.
    """
    return daily_counts_from_matches(
        tag_issues(logs.select(LOG_KEY), patterns), bin_seconds
    )


def daily_counts_from_matches(
    matches: DataFrame, bin_seconds: int = BURST_SECONDS
) -> DataFrame:
    """Compute ``daily_counts`` from the output of ``tag_issues``."""
    user_matches = matches.filter(F.col("user_id").isNotNull())
    return (
        first_per_anchored_bin(
            user_matches, USER_ISSUE, "dt", "num_occurrence", bin_seconds
        )
        .groupBy("issue_name", to_utc_date(F.col("dt")).alias("dt_trunc"))
        .agg(F.sum("num_occurrence").alias("sum"))
    )


def top_issues(daily: DataFrame, places: int = TOP_RANKS) -> DataFrame:
    """Return the issues in each day's top ``places`` ranks by count, including ties."""
    top_ranked = top_ranked_per_day(daily, "dt_trunc", "sum", places)
    return top_ranked.select("dt_trunc", "issue_name", "sum", "day_rank")


def issue_streaks(
    daily: DataFrame, places: int = TOP_RANKS, critical_days: int = CRITICAL_DAYS
) -> DataFrame:
    """Return each issue's streaks of consecutive days in the top ranks, flagging critical ones."""
    streaks = day_streaks(top_issues(daily, places), "issue_name", "dt_trunc", "sum")
    return streaks.withColumn("is_critical", F.col("n_days") >= critical_days)


def alerts(
    daily: DataFrame, places: int = TOP_RANKS, critical_days: int = CRITICAL_DAYS
) -> DataFrame:
    """Return one row per critical streak, with the ``alert_day`` on which it became critical."""
    alert_day = F.date_add("first_day", critical_days - 1).alias("alert_day")
    critical_streaks = issue_streaks(daily, places, critical_days).filter("is_critical")
    return critical_streaks.select("issue_name", "first_day", alert_day, "last_day")


def with_critical_days(daily: DataFrame) -> DataFrame:
    """Add ``is_critical``: whether a row's day falls within one of its issue's critical streaks."""
    days = F.explode(F.sequence("first_day", "last_day")).alias("dt_trunc")
    critical_flags = alerts(daily).select(
        "issue_name", days, F.lit(True).alias("is_critical")
    )
    return daily.join(critical_flags, ["issue_name", "dt_trunc"], "left").fillna(False)


def _occurrences() -> Column:
    return count_occurrences(F.col("logs"), F.col("issue_affiliate")).alias(
        "num_occurrence"
    )
