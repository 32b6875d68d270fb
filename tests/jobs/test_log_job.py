"""End-to-end tests for the log job, from CSV to both outputs. The malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from signalbox.jobs import issues
from signalbox.sources.patterns import STANDARD_PATTERNS, standard_patterns
from tests.building import time_at, make_log_csv
from tests.comparing import assert_rows

TIMEOUT = "Server timeout"
BREACH = "Unauthorized access"


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that runs the job on CSV text, reusing the same output directory."""

    def run(csv_text, **options):
        (tmp_path / "logs.csv").write_text(csv_text)
        paths = str(tmp_path / "logs.csv"), str(tmp_path / "output")
        return issues.run_log_job(
            paths[0], standard_patterns(spark), paths[1], **options
        )

    return run


def make_timeout_log_csv(day_offsets):
    return make_log_csv(
        (1, STANDARD_PATTERNS[TIMEOUT], time_at(days=offset)) for offset in day_offsets
    )


def test_deduplicates_hits_per_user_and_five_minute_window(spark, run_job, tmp_path):
    message = f"{STANDARD_PATTERNS[TIMEOUT] * 2}. {STANDARD_PATTERNS[BREACH]}"
    burst_logs = [(1, message, time_at(60 * minute)) for minute in (4, 5, 8, 12)]
    other_logs = [
        (2, message, time_at(0)),
        (2, message, time_at(0)),
        (3, "Fine", time_at(0)),
        (4, BREACH, time_at(days=1)),
    ]
    run_job(make_log_csv([*burst_logs, *other_logs]))

    first_day = time_at().date()
    second_day = time_at(days=1).date()
    assert_rows(
        issues.get_daily_counts_table(str(tmp_path / "output")).read(spark),
        [(TIMEOUT, first_day, 6), (BREACH, first_day, 3), (BREACH, second_day, 0)],
    )


def test_writes_one_uncompressed_file_per_day_without_success_markers(
    run_job, tmp_path
):
    run_job(make_timeout_log_csv(range(3)))
    files = sorted(tmp_path.glob("output/daily_issues/*/*.parquet"))
    assert [file.parent.name for file in files] == [
        f"dt_trunc=2024-01-{n}" for n in (10, 11, 12)
    ]
    assert (
        pq.read_metadata(files[0]).row_group(0).column(0).compression == "UNCOMPRESSED"
    )
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_streaks_include_days_from_previous_runs(run_job):
    assert_rows(run_job(make_timeout_log_csv(range(4))), [])
    assert_rows(run_job(make_timeout_log_csv([4, *range(6, 16)])), [(TIMEOUT,)] * 2)


def test_rerun_after_failure_between_writes_is_idempotent(
    spark, run_job, tmp_path, stop_at
):
    with stop_at(issues, "store_critical_issues"):
        run_job(make_timeout_log_csv(range(5)))
    assert_rows(run_job(make_timeout_log_csv(range(5))), [(TIMEOUT,)])
    assert_rows(
        issues.get_daily_counts_table(str(tmp_path / "output")).read(spark),
        [(TIMEOUT, time_at(days=offset).date(), 1) for offset in range(5)],
    )


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(
    spark, run_job, tmp_path
):
    unclosed_quote = '1;"cut off;2024-01-10T12:00:00Z'
    invalid_timestamp = f"1;{TIMEOUT};at noon"
    assert_rows(
        run_job(
            f"{unclosed_quote}\n{make_timeout_log_csv(range(5))}{invalid_timestamp}\n"
        ),
        [(TIMEOUT,)],
    )
    rejects = issues.rejected_logs(spark, str(tmp_path / "output"))
    assert_rows(
        rejects.selectExpr("endswith(file_id, 'logs.csv')", "line", "reason"),
        [(True, unclosed_quote, "field_count"), (True, invalid_timestamp, "dt")],
    )


@pytest.mark.parametrize("last_line", ["", '2;"quoted";2024-01-10T12:00:00Z\n'])
def test_unclosed_quote_in_multi_line_mode_fails_and_preserves_existing_partitions(
    spark, run_job, tmp_path, last_line
):
    run_job(
        make_timeout_log_csv([0]) + make_timeout_log_csv([0]).replace("\n1;", "\n2;")
    )
    with pytest.raises(Exception, match="logs.csv"):
        run_job(
            f'{make_timeout_log_csv([0])}1;"cut off;\n{make_timeout_log_csv([1])}{last_line}',
            multi_line=True,
        )
    assert_rows(
        issues.get_daily_counts_table(str(tmp_path / "output")).read(spark),
        [(TIMEOUT, time_at().date(), 2)],
    )


def test_timestamps_without_offset_are_counted_by_utc_date(spark, run_job, tmp_path):
    run_job(
        f"1;{STANDARD_PATTERNS[TIMEOUT]};2024-01-09 22:00:00\n", zone="America/New_York"
    )
    assert_rows(
        issues.get_daily_counts_table(str(tmp_path / "output")).read(spark),
        [(TIMEOUT, time_at().date(), 1)],
    )
