"""Tests for clustering unmatched logs and proposing issue patterns."""

from pyspark.sql import functions as F

from signalbox.plans.pattern_discovery import cluster_unmatched_logs
from signalbox.queries.logs import read_logs_and_patterns
from tests.building import time_at, make_log, make_df
from tests.comparing import assert_rows, rows


def test_classifies_clusters_as_fault_variant_or_routine(spark):
    templates = [
        "Printer jam at roller 2. Call the depot. ref={n}",
        "PRINTER JAM at roller 2",
        "Door sensor stuck in coach {n}. Call the depot.",
        "Door sensor stuck in coach {n} ref={n}",
        "Payment failed",
        *["Ticket {n} sold ref={n}"] * 6,
    ]
    logs = [
        make_log(n, template.format(n=n), time_at(i))
        for i, template in enumerate(templates)
        for n in range(20)
    ]
    patterns_df = make_df(
        spark, "issue_patterns", [("Printer jam", "Printer jam at roller 2")]
    )
    clusters_df = cluster_unmatched_logs(
        make_df(spark, "app_logs", logs * 2), patterns_df
    )
    assert_rows(
        clusters_df.select("family", "kind", "n_logs", "issue_name"),
        [
            ("PRINTER JAM", "variant", 20, "PRINTER JAM"),
            ("Door sensor stuck in coach #", "fault", 40, "Door sensor stuck in coach"),
            ("Payment failed", "fault", 20, "Payment failed"),
            ("Ticket # sold", "routine", 120, None),
        ],
    )


def test_rediscovers_held_out_patterns(spark, data_dir):
    logs_df, patterns_df = read_logs_and_patterns(spark, data_dir)
    messages = [message for (message,) in rows(logs_df.select("logs").dropna())]
    frequent_issues = [
        name
        for name, _ in rows(patterns_df)
        if sum(name in message for message in messages) >= 50
    ]
    held_out_issues = frequent_issues[::4]

    clusters_df = cluster_unmatched_logs(
        logs_df, patterns_df.filter(~F.col("issue_name").isin(held_out_issues))
    )
    proposed_issues = [
        name for (name,) in rows(clusters_df.select("issue_name").dropna())
    ]
    issue_names = [*proposed_issues, *set(frequent_issues).difference(held_out_issues)]
    for issue in held_out_issues:
        match_flags = [
            any(name in message for name in issue_names)
            for message in messages
            if issue in message
        ]
        assert sum(match_flags) >= 0.8 * len(match_flags), issue
