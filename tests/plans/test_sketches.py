"""Tests for sketch error bounds, using inputs too large for the sketches to be exact."""

import pytest
from pyspark.sql import functions as F

from signalbox.functions.times import SECONDS_PER_DAY
from signalbox.plans import issue_sketches
from tests.comparing import rows


def test_weekly_reach_counts_distinct_users_over_rolling_seven_days(spark):
    days = [0, 1, 6, 7, 20]
    users_by_day = {day: range(5_000 * day, 5_000 * day + 30_000) for day in days}
    matches_df = (
        spark.range(30_000)
        .withColumn("day", F.explode(F.lit(days)))
        .select(
            (F.col("id") + 5_000 * F.col("day")).alias("user_id"),
            F.lit("Jam").alias("issue_name"),
            F.timestamp_seconds(F.col("day") * SECONDS_PER_DAY).alias("dt"),
        )
    )
    reach_df = issue_sketches.weekly_reach(
        issue_sketches.daily_user_sketches(matches_df)
    )
    actual = rows(
        reach_df.select(F.unix_date("day"), "n_logs", "users_day", "users_7d")
    )
    assert sorted(row[0] for row in actual) == days
    for day, n_logs, users_day, users_7d in actual:
        weekly_users = set().union(
            *(users_by_day.get(day - lag, ()) for lag in range(7))
        )
        assert n_logs == 30_000
        assert (users_day, users_7d) == pytest.approx(
            (30_000, len(weekly_users)), rel=0.03
        )


def test_detects_heavy_hitters_among_many_rare_pairs(spark):
    n_rows = 300_000
    exact_counts = {-1: 100_000, -2: 601, -3: 299}
    permuted_id = F.col("id") * 7 % n_rows
    user_id_expr = (
        F.when(permuted_id < 100_000, -1)
        .when(permuted_id < 100_601, -2)
        .when(permuted_id < 100_900, -3)
    )
    matches_df = spark.range(0, n_rows, 1, 5).select(
        user_id_expr.otherwise(permuted_id).alias("user_id"),
        F.lit("Jam: tray").alias("issue_name"),
    )
    actual = rows(issue_sketches.heavy_hitter_pairs(matches_df))
    assert [(user_id, issue, total) for user_id, issue, _, total in actual] == [
        (-1, "Jam: tray", n_rows),
        (-2, "Jam: tray", n_rows),
    ]
    assert all(
        abs(estimate - exact_counts[user_id]) <= n_rows / 1_000
        for user_id, _, estimate, _ in actual
    )
