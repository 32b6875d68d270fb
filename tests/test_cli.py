"""End-to-end CLI tests from input files to stored output. The key and malformed file are synthetic."""

import shlex
import shutil

import pytest

from signalbox.cli import main
from signalbox.sources.patterns import STANDARD_PATTERNS
from tests.awkward_tables import write_tables
from tests.building import (
    time_at,
    make_booking,
    make_document,
    make_feed_json,
    make_log,
    make_log_csv,
    make_df,
    make_trip,
)

TRIP_DOCS = [make_document(1, [make_trip(late=25)])]
BOOKING_DOCS = [make_document(1, [make_booking("ann", price=50.0)])]
LOGS = [
    (1, STANDARD_PATTERNS["Server timeout"], time_at(days=day_offset))
    for day_offset in range(5)
]
FEED_ARGS = "--trips {0}/trips.json --bookings {0}/users.json --zone +03:00"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces ``{0}`` with the input directory and returns stdout."""
    (tmp_path / "trips.json").write_text(make_feed_json("trips", TRIP_DOCS))
    (tmp_path / "users.json").write_text(make_feed_json("users", BOOKING_DOCS))
    (tmp_path / "logs.csv").write_text(make_log_csv(LOGS))
    (tmp_path / "broken.txt").write_text("not a delivery")
    tables = {
        "app_logs": [make_log(*record) for record in LOGS],
        "log_files": [(77, make_log_csv(LOGS))],
        "trip_docs": TRIP_DOCS,
        "booking_docs": BOOKING_DOCS,
    }
    write_tables(tmp_path, tables)
    for table_name in tables:
        (tmp_path / table_name).mkdir()
        shutil.copy(tmp_path / f"{table_name}.parquet", tmp_path / table_name)

    def run_command(command):
        main(shlex.split(command.format(tmp_path)))
        return capsys.readouterr().out

    return run_command


def test_report_train_and_score_end_to_end(run):
    assert "12.5" in run(f"rail 2024-01-10 2024-01-10 {FEED_ARGS} --output {{0}}/out")
    assert "12.5" in run("train --report {0}/out/refund_report --output {0}/out")
    assert "12.5" in run(
        "score --report {0}/out/refund_report --model {0}/out/model --output {0}"
    )


@pytest.mark.parametrize(
    "line, shown",
    [
        (f"backfill 2024-01 2024-01 {FEED_ARGS}", "12.5"),
        (f"settle 2024-01-10 2024-01-10 {FEED_ARGS}", "12.5"),
        ("archive --tables {0}", "no_key"),
        ("logs --logs {0}/logs.csv --multi-line", "Server timeout"),
        ("logs --logs {0}/broken.txt --local-zone UTC", "Unreadable records: 1"),
        ("ingest-logs --files {0}/broken.txt", "field_count"),
        ("ingest-trips --files {0}/broken.txt --zone UTC", "not a delivery"),
        ("ingest-bookings --files {0}/broken.txt", "not a delivery"),
        ("check-feed users --files {0}/broken.txt", "malformed"),
        ("load-logs 1 --tables {0}", "Server timeout"),
        ("load-trips 1 --tables {0} --zone +03:00", "Alder"),
        ("load-refunds 1 --tables {0} --zone +03:00", "12.5"),
        ("stream-dedup --inbox {0}", "Server timeout"),
        ("stream-windows --inbox {0}", "Server timeout"),
        ("stream-alerts --inbox {0}", "Server timeout"),
        ("stream-files --inbox {0}", "77"),
        ("stream-refunds --inbox {0} --zone +03:00", "12.5"),
        ("stream-board --inbox {0} --zone +03:00", "Alder"),
    ],
)
def test_command_writes_and_prints_result(run, tmp_path, line, shown):
    assert shown in run(line + " --output {0}/out")
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_named_query_saves_result_as_parquet(spark, run, tmp_path):
    assert "ann" in run("query booking_rows --tables {0} --save-to {0}/saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 1


def test_rejects_invalid_date_format(run, capsys):
    with pytest.raises(SystemExit):
        run(f"rail 2024-1-10 2024-01-10 {FEED_ARGS} --output {{0}}/out")
    assert "YYYY-MM-DD" in capsys.readouterr().err
