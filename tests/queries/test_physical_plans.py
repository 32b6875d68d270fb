"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from signalbox.queries import bookings, logs, refunds, table_work, trips
from tests.comparing import get_final_plan

SLOW_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition"


def scanned_tables(plan):
    return sorted(re.findall(r"FileScan parquet .*?/(\w+)\.parquet\]", plan))


@pytest.fixture
def plan_of(spark, data_dir, settings, small_cluster_limits):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda query: get_final_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query, tables",
    [
        (logs.issue_streaks, ["app_logs"]),
        (logs.issue_first_hits, ["app_logs"]),
        (logs.issue_gap_sessions, ["app_logs"]),
        (logs.issue_cooccurrence, ["app_logs"]),
        (trips.critical_stations, ["trip_docs"]),
        (refunds.delay_refunds, ["booking_docs", "trip_docs"]),
        (refunds.refund_report_changes, ["booking_docs", "trip_docs"]),
        (refunds.refund_audit, ["booking_docs", "trip_docs"]),
        (refunds.refund_overpayment, ["booking_docs", "trip_docs"]),
        (refunds.refund_policy_costs, ["booking_docs", "trip_docs"]),
        (refunds.trip_income, ["booking_docs", "trip_docs"]),
        (refunds.unmatched_bookings, ["booking_docs", "trip_docs"]),
        (bookings.monthly_passenger_turnover, ["booking_docs"]),
        (bookings.passenger_id_symmetric_difference, ["booking_docs", "passengers"]),
        (table_work.fill_spaces_rarest_char, ["passengers"]),
    ],
)
def test_plan_scans_tables_once_and_avoids_slow_operators(plan_of, query, tables):
    plan = plan_of(query)
    assert scanned_tables(plan) == tables
    assert not re.findall(SLOW_OPERATORS, plan)


@pytest.mark.parametrize(
    "query", [trips.trip_rows, bookings.booking_rows, table_work.pass_calendar]
)
def test_flattening_does_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_daily_counts_do_not_shuffle_log_text(plan_of):
    plan = plan_of(logs.issue_daily_counts)
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert not re.findall(r"(?:Exchange|Aggregate).*\blogs#", plan)


@pytest.mark.parametrize(
    "query",
    [logs.issue_daily_counts, logs.issue_cooccurrence, logs.top_unmatched_messages],
)
def test_plan_has_no_duplicate_pattern_predicates(plan_of, query):
    plan_without_scans = re.sub("FileScan.*", "", plan_of(query))
    searched_patterns = re.findall(r"Contains\(logs#\d+, (.*?)\)\)", plan_without_scans)
    assert len(searched_patterns) == len(set(searched_patterns))


def test_refunds_prune_unused_fields_and_parse_timestamps_once(plan_of):
    plan = plan_of(refunds.refund_lines)
    assert "full_name" not in plan and "train_no" not in plan
    assert plan.count("as timestamp_ntz") <= 6
