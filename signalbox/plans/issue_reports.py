"""Reports on issues, pattern coverage and log delivery.

Distinct users are counted with a two-stage aggregation, first per user and then across users, so
that skewed accounts are reduced map-side before the shuffle.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.text import digit_shape
from signalbox.functions.times import WEEKDAYS, Day, parse_date_range, to_utc_date
from signalbox.operators.calendar import fill_days
from signalbox.operators.ranking import OTHER
from signalbox.plans.issues import (
    USER_ISSUE,
    filter_attributable,
    deduplicate_logs,
    is_timely,
    with_known_issues,
)
from signalbox.sources.workspace import checkpoint_rows


def period_summary(daily: DataFrame) -> DataFrame:
    """Return each issue's day count, total and peak. Tied peaks resolve to the earliest day."""
    peak = F.min(F.struct(-F.col("sum"), "dt_trunc"))
    return daily.groupBy("issue_name").agg(
        F.count("*").alias("n_days"),
        F.sum("sum").alias("total"),
        F.max("sum").alias("peak_sum"),
        peak["dt_trunc"].alias("peak_day"),
    )


def calendar_trend(
    daily: DataFrame, patterns: DataFrame, first: Day, last: Day
) -> DataFrame:
    """Return a gap-filled series per known issue, with daily change and a rolling seven-day sum.

    Both metrics look back to the days just before the requested range.
    """
    first, last = parse_date_range(first, last)
    series = fill_days(
        daily.withColumnRenamed("dt_trunc", "day"),
        patterns.select("issue_name"),
        first - dt.timedelta(days=6),
        last,
    ).select("issue_name", "day", F.coalesce("sum", F.lit(0)).alias("daily_sum"))
    issue_window = Window.partitionBy("issue_name").orderBy("day")
    return series.select(
        "*",
        (F.col("daily_sum") - F.lag("daily_sum").over(issue_window)).alias(
            "day_change"
        ),
        F.sum("daily_sum").over(issue_window.rowsBetween(-6, 0)).alias("sum_7d"),
    ).filter(F.col("day") >= first)


def users_by_weekday(matches: DataFrame) -> DataFrame:
    """Count each issue's distinct users per UTC weekday and overall. Duplicates have no effect."""
    weekday = F.weekday(to_utc_date(F.col("dt")))
    day_names = [name.lower() for name in WEEKDAYS]
    return (
        filter_attributable(matches)
        .groupBy(USER_ISSUE)
        .agg(
            *(
                F.max(weekday == index).alias(name)
                for index, name in enumerate(day_names)
            )
        )
        .groupBy("issue_name")
        .agg(
            *(F.count_if(name).alias(name) for name in day_names),
            F.count("*").alias("all_days")
        )
    )


def pattern_coverage(matches: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count matches, and those missing the phrase or a user, for every pattern, even if unused."""
    per_user = matches.groupBy(USER_ISSUE).agg(
        F.count("*").alias("n_logs"),
        F.count_if(F.col("num_occurrence") == 0).alias("n_name_only"),
        F.sum("num_occurrence").alias("occurrences"),
        F.min("dt").alias("first_seen"),
        F.max("dt").alias("last_seen"),
    )
    per_issue = per_user.groupBy("issue_name").agg(
        F.sum("n_logs").alias("n_logs"),
        F.sum("n_name_only").alias("n_name_only"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("n_logs"))).alias("n_no_user"),
        F.count("user_id").alias("n_users"),
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return patterns.select("issue_name").join(per_issue, "issue_name", "left").fillna(0)


def cooccurrence(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return pairs of issues that co-occur in a log, with their Jaccard similarity as ``overlap``.

    Logs are pre-aggregated by issue combination, so pairs are generated once per combination rather
    than per log. Self-pairs provide each issue's total log count.
    """
    combinations = (
        with_known_issues(deduplicate_logs(logs), patterns)
        .groupBy(F.sort_array("found.issue_name").alias("issues"))
        .count()
    )
    a = F.col("issue_a")
    b = F.col("issue_b")
    n_both = F.col("n_both")
    issue_total = F.max(F.when(a == b, n_both))
    # With a plain explode, the optimiser infers a non-empty filter that repeats the text search.
    return (
        combinations.withColumn("issue_a", F.explode_outer("issues"))
        .withColumn("issue_b", F.explode(F.filter("issues", lambda issue: issue >= a)))
        .groupBy(a, b)
        .agg(F.sum("count").alias("n_both"))
        .withColumn("n_a", issue_total.over(Window.partitionBy(a)))
        .withColumn("n_b", issue_total.over(Window.partitionBy(b)))
        .filter(a < b)
        .withColumn("overlap", n_both / (F.col("n_a") + F.col("n_b") - n_both))
    )


def top_unmatched_shapes(
    logs: DataFrame, patterns: DataFrame, n: int = 500
) -> DataFrame:
    """Return the ``n`` most frequent messages that match no pattern, with digits masked."""
    return (
        deduplicate_logs(with_known_issues(logs, patterns).filter(F.size("found") == 0))
        .groupBy(digit_shape(F.col("logs")).alias("shape"), "user_id")
        .count()
        .groupBy("shape")
        .agg(F.sum("count").alias("n_logs"), F.count("user_id").alias("n_users"))
        .orderBy(F.desc("n_logs"), "shape")
        .limit(n)
        .select(
            F.row_number()
            .over(Window.orderBy(F.desc("n_logs"), "shape"))
            .alias("place"),
            "*",
        )
    )


def top_users_per_issue(hits: DataFrame, n: int = 5) -> DataFrame:
    """Return each issue's top ``n`` users by hit count, plus one row for all other users.

    That row is the issue total minus the top users, so only top-N candidates need to be ranked.
    """
    measures = ["n_users", "n_hits", "occurrences"]
    per_user = checkpoint_rows(
        hits.groupBy(USER_ISSUE).agg(
            F.count("*").alias("n_hits"), F.sum("num_occurrence").alias("occurrences")
        )
    ).withColumn("n_users", F.lit(1).cast("bigint"))
    rank_window = Window.partitionBy("issue_name").orderBy(F.desc("n_hits"), "user_id")
    top_users = per_user.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )
    other_label = F.lit(OTHER).alias("user_label")
    return (
        per_user.select("issue_name", other_label, *measures)
        .union(
            top_users.select(
                "issue_name", other_label, *(-F.col(name) for name in measures)
            )
        )
        .union(
            top_users.select("issue_name", F.col("user_id").cast("string"), *measures)
        )
        .groupBy("issue_name", "user_label")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter(F.col("n_users") > 0)
        .withColumn(
            "hit_share",
            F.col("n_hits") / F.sum("n_hits").over(Window.partitionBy("issue_name")),
        )
    )


def count_late_rows(logs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the rows a stream would reject, per month received and lateness threshold in days."""

    def count_rejected(max_days_late: int) -> Column:
        n_rejected = F.count_if(~is_timely(F.col("received_on"), max_days_late))
        return F.struct(
            F.lit(max_days_late).alias("max_days_late"), n_rejected.alias("n_set_aside")
        )

    return (
        logs.groupBy(F.trunc("received_on", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(count_rejected, thresholds)).alias("losses"),
        )
        .select("month", "n_rows", F.inline("losses"))
        .withColumn("share", F.col("n_set_aside") / F.col("n_rows"))
    )
