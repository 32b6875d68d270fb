"""Tests for daily issue counts and critical issue alerts against hand-computed results."""

from itertools import product

from signalbox.plans import issues
from signalbox.sources.patterns import STANDARD_PATTERNS, standard_patterns
from tests.building import time_at, day, make_log, make_df, parse_time
from tests.comparing import assert_rows

DATABASE = "Database connection failure"
ACCESS = "Unauthorized access"


def test_daily_counts_deduplicate_logs_and_bursts_and_match_multiple_issues(spark):
    multi_issue_message = STANDARD_PATTERNS[DATABASE] + STANDARD_PATTERNS[ACCESS]
    logs = [
        make_log(1, STANDARD_PATTERNS[DATABASE], parse_time("2023-07-15 00:00")),
        *[make_log(2, "Ticket sold", parse_time("2023-07-15 01:00"))] * 3,
        *[make_log(3, STANDARD_PATTERNS[ACCESS], parse_time("2023-07-15 02:00"))] * 2,
        make_log(10, multi_issue_message, parse_time("2024-07-15 01:00")),
        make_log(10, multi_issue_message, parse_time("2024-07-15 01:03")),
    ]
    daily_df = issues.daily_counts(
        make_df(spark, "app_logs", logs), standard_patterns(spark)
    )
    assert (
        daily_df.schema.simpleString()
        == "struct<issue_name:string,dt_trunc:date,sum:bigint>"
    )
    dates = day("2023-07-15"), day("2024-07-15")
    assert_rows(
        daily_df, [(issue, date, 1) for issue in (DATABASE, ACCESS) for date in dates]
    )


def test_bin_size_is_configurable(spark):
    logs = [
        make_log(1, STANDARD_PATTERNS[ACCESS], time_at(60 * minute))
        for minute in range(11)
    ]
    input_dfs = make_df(spark, "app_logs", logs), standard_patterns(spark)
    assert_rows(
        issues.daily_counts(*input_dfs, bin_seconds=600),
        [(ACCESS, time_at().date(), 2)],
    )


def test_alert_rank_and_day_thresholds_are_configurable(spark):
    dates = [time_at(days=offset).date() for offset in range(3)]
    counts = [
        (name, date, total)
        for name, total in [("first", 9), ("second", 5)]
        for date in dates
    ]
    daily_df = make_df(spark, "issue_name string, dt_trunc date, sum bigint", counts)
    assert_rows(issues.alerts(daily_df, places=1, critical_days=2), [("first", *dates)])


def test_multi_week_counts_alert_only_on_persistent_issues(spark):
    # Look up each issue by the first word of its name.
    issue_by_keyword = {name.split()[0]: name for name in STANDARD_PATTERNS}
    keywords_by_date = {
        "2024-07-10": "Database Memory",
        "2024-07-11": "Unauthorized Data",
        "2024-07-12": "Service Dependency Server",
        "2024-07-13": "Performance Disk",
        "2024-07-14": "Network Database Unauthorized",
        "2024-07-15": "Server Memory",
        "2024-07-16": "Service Data Network",
        "2024-07-17": "Disk Performance Dependency",
        "2024-07-18": "Unauthorized Server Memory",
        **{
            f"2025-07-{day_of_month}": "Disk Performance Dependency"
            for day_of_month in range(17, 23)
        },
    }

    def build_message(keywords):
        return " ".join(
            STANDARD_PATTERNS[issue_by_keyword[keyword]] for keyword in keywords.split()
        )

    logs = [
        make_log(1, build_message(keywords), parse_time(f"{date} 09:00"))
        for date, keywords in keywords_by_date.items()
    ] * 2
    logs.append(make_log(2, build_message("Database"), parse_time("2024-07-10 09:00")))
    for user_id, minute in product((1, 2), (34, 35, 38, 42)):
        logs.append(
            make_log(
                user_id,
                build_message("Network Network Server"),
                parse_time(f"2024-07-09 11:{minute}"),
            )
        )
    expected_counts = {
        (keyword, date): 1
        for date, keywords in keywords_by_date.items()
        for keyword in keywords.split()
    }
    expected_counts |= {
        ("Network", "2024-07-09"): 8,
        ("Server", "2024-07-09"): 4,
        ("Database", "2024-07-10"): 2,
    }

    daily_df = issues.daily_counts(
        make_df(spark, "app_logs", logs), standard_patterns(spark)
    )
    assert len(expected_counts) == 43
    assert_rows(
        daily_df,
        [
            (issue_by_keyword[keyword], day(date), total)
            for (keyword, date), total in expected_counts.items()
        ],
    )
    expected_alerts = [
        (issue_by_keyword[keyword],)
        for keyword in ("Disk", "Performance", "Dependency")
    ]
    assert_rows(issues.alerts(daily_df).select("issue_name"), expected_alerts)
    assert issues.with_critical_days(daily_df).filter("is_critical").count() == 3 * 6
