"""Tests for the log and log file streaming jobs. The malformed lines are synthetic."""

import pytest

from signalbox.jobs.issue_loads import read_current_alerts, read_daily_counts
from signalbox.sources.loads import LoadStore
from signalbox.streaming import log_files, logs
from tests.building import time_at, make_log, make_log_csv, make_df, parse_time
from tests.comparing import assert_rows


@pytest.fixture
def patterns(spark):
    return make_df(spark, "issue_patterns", [("Jam", "Jam!")])


def date_at(day_offset):
    return time_at(days=day_offset).date()


def test_dedup_emits_each_on_time_log_once(spark, run, deliver):
    start_of_day = parse_time("2024-01-10 00:00")
    on_time_records = [
        (1, "a", time_at()),
        (None, None, time_at()),
        (1, "", time_at()),
        (2, "b", parse_time("2199-01-01")),
    ]
    too_late_log = make_log(1, "a", time_at(), date_at(8))
    null_timestamp_log = make_log(1, "a", None, date_at(8))
    for batch in (
        [make_log(3, "c", parse_time("1970-01-01"))],
        [make_log(*record, date_at(0)) for record in on_time_records * 2],
        [make_log(*record, date_at(7)) for record in on_time_records],
        [make_log(4, "d", time_at(days=7))],
        [make_log(5, "e", start_of_day, date_at(7)), too_late_log, null_timestamp_log],
    ):
        logs.start_log_dedup(deliver("app_logs", batch), run).awaitTermination()

    other_records = [
        (3, "c", parse_time("1970-01-01")),
        (4, "d", time_at(days=7)),
        (5, "e", start_of_day),
    ]
    assert_rows(
        logs.read_deduplicated_logs(spark, run), [*on_time_records, *other_records]
    )
    assert_rows(logs.read_rejected_logs(spark, run), [too_late_log, null_timestamp_log])


def test_dedup_state_is_evicted_after_allowed_lateness(spark, run, deliver):
    for day_offset in (0, 20, 21):
        stream_df = deliver("app_logs", [make_log(1, "a", time_at(days=day_offset))])
        logs.start_log_dedup(stream_df, run).awaitTermination()
    state_df = spark.read.format("statestore").load(f"{run.root}/checkpoint")
    assert_rows(state_df.select("key.dt"), [(time_at(days=20),), (time_at(days=21),)])


def test_duplicates_are_partially_aggregated_before_shuffle(spark, run, deliver):
    query = logs.start_log_dedup(
        deliver("app_logs", [make_log(1, "a", time_at())] * 5_000), run
    )
    query.awaitTermination()
    _, pre_shuffle_plan = query._jsq.explainInternal(False).split(
        "Exchange hashpartitioning"
    )
    assert "partial_min" in pre_shuffle_plan
    assert_rows(logs.read_deduplicated_logs(spark, run), [(1, "a", time_at())])


def test_window_counts_recover_from_failures_before_and_after_commit(
    spark, run, deliver, patterns, stop_at
):
    def run_window_counts(rows):
        logs.start_window_counts(
            deliver("app_logs", rows), patterns, run
        ).awaitTermination()
        return logs.read_window_counts(spark, run)

    initial_logs = [
        make_log(1, "Jam! Jam!", time_at(0)),
        make_log(None, "Jam", time_at(299.5)),
        make_log(1, "Fine", time_at(1)),
    ]
    with stop_at(LoadStore, "commit", afterwards=True):
        run_window_counts(initial_logs)
    assert_rows(logs.read_window_counts(spark, run), [("Jam", time_at(0), 2, 1, 2)])
    run_window_counts([])

    too_late_log = make_log(3, "Jam!", time_at(0), date_at(3))
    late_logs = [
        make_log(user_id, "Jam!", time_at(seconds), date_at(2))
        for user_id, seconds in [(1, 5), (2, 5), (1, 300)]
    ]
    with stop_at(LoadStore, "commit"):
        run_window_counts([*initial_logs, *late_logs, too_late_log])
    assert_rows(
        run_window_counts([]),
        [("Jam", time_at(0), 4, 2, 4), ("Jam", time_at(300), 1, 1, 1)],
    )
    assert_rows(logs.read_uncounted_logs(spark, run), [too_late_log])


@pytest.mark.parametrize(
    "further",
    [[(f"code {n};", "code") for n in range(1_025)], [("code 7;", "x" * 5_000)]],
)
def test_window_counts_support_large_pattern_tables(spark, run, deliver, further):
    patterns_df = make_df(spark, "issue_patterns", [("Jam", "Jam!"), *further])
    rows = [make_log(1, "Jam! Jam! code 7;", time_at(0))] * 2 + [
        make_log(2, "Jam", time_at(9)),
        make_log(3, "Fine", time_at(9)),
    ]
    logs.start_window_counts(
        deliver("app_logs", rows), patterns_df, run
    ).awaitTermination()
    phrase_count = int(len(further) > 1)
    expected = [
        ("Jam", time_at(0), 2, 2, 2),
        ("code 7;", time_at(0), 1, 1, phrase_count),
    ]
    assert_rows(logs.read_window_counts(spark, run), expected)


def test_late_log_merges_streaks_and_triggers_alert(spark, run, deliver, patterns):
    def run_daily_counts(day_offsets):
        stream_df = deliver(
            "app_logs",
            [
                make_log(1, "Jam!", time_at(days=offset), date_at(90))
                for offset in day_offsets
            ],
        )
        logs.start_daily_counts(
            stream_df, patterns, run, with_alerts=True
        ).awaitTermination()
        return run.store(spark)

    assert_rows(read_current_alerts(run_daily_counts([0, 1, 3, 4, 5])), [])
    store = run_daily_counts([2, 3])
    assert_rows(
        read_daily_counts(store), [("Jam", date_at(offset), 1) for offset in range(6)]
    )
    assert_rows(
        read_current_alerts(store), [("Jam", date_at(0), date_at(4), date_at(5))]
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, run, deliver, patterns):
    for seconds in (400, 200, 0):
        stream_df = deliver(
            "app_logs", [make_log(1, "Jam!", time_at(seconds))], files_per_batch=1
        )
    logs.start_daily_counts(stream_df, patterns, run).awaitTermination()
    assert run.store(spark).has(2)
    assert_rows(read_daily_counts(run.store(spark)), [("Jam", date_at(0), 2)])


def test_files_are_ingested_exactly_once_and_recorded_in_ledger(
    spark, run, deliver, stop_at
):
    def ingest(files):
        log_files.start_log_file_ingest(
            deliver("log_files", files), run
        ).awaitTermination()

    body = (
        make_log_csv([(1, "a\uffffb", time_at(5)), (2, "b", time_at(9))])
        + "x;c;2024-01-01T00:00:00Z"
    )
    with stop_at(LoadStore, "commit", afterwards=True):
        ingest([(1, body), (2, "")])
    ingest([(3, body)])

    assert_rows(
        log_files.read_file_ledger(spark, run),
        [
            (1, 2, 1, time_at(5), time_at(9)),
            (2, 0, 0, None, None),
            (3, 2, 1, time_at(5), time_at(9)),
        ],
    )
    assert log_files.read_ingested_logs(spark, run).count() == 4
    quarantined_df = log_files.read_quarantined_lines(spark, run).drop("line")
    assert_rows(quarantined_df, [(1, 4, "user_id"), (3, 4, "user_id")])


def test_starting_stream_preserves_session_config(spark, run, deliver):
    original_conf = spark.conf.getAll
    logs.start_log_dedup(deliver("app_logs", []), run).awaitTermination()
    assert spark.conf.getAll == original_conf
    assert_rows(logs.read_deduplicated_logs(spark, run), [])
