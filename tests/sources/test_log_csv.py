"""Tests for reading and writing logs as CSV. The malformed lines are synthetic."""

import random

import pytest

from signalbox.sources.log_csv import (
    HEADER,
    parse_log_files,
    read_log_csv,
    write_log_csv,
)
from tests.building import time_at, make_df, parse_time
from tests.comparing import assert_rows

COLUMNS = ["user_id", "logs", "dt", "reason"]


def test_csv_round_trip_preserves_logs(spark, tmp_path):
    rng = random.Random(4)
    messages = [
        "".join(rng.choices('a ;"\\\r\n\t#\0é🚆', k=rng.randint(0, 6)))
        for _ in range(3_000)
    ]
    messages += ["x\n" * 40_000, HEADER]
    logs = [(i * 2**40, message, time_at(i / 64)) for i, message in enumerate(messages)]
    logs += [(None, None, None), (-1, "", None), (None, None, parse_time("0001-01-01"))]
    path = str(tmp_path / "csv")
    write_log_csv(
        make_df(spark, "user_id bigint, logs string, dt timestamp", logs), path
    )
    parsed_df = read_log_csv(spark, path, multi_line=True)
    assert_rows(parsed_df.select(COLUMNS), [(*log, None) for log in logs])


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_malformed_records_get_rejection_reason_without_affecting_others(
    spark, tmp_path, multi_line, ending
):
    lines = [
        HEADER,
        "x;a;",
        "2;b;soon",
        "",
        HEADER,
        "3;c",
        '4;"d;e";2024-01-10T13:00:00+01:00',
    ]
    (tmp_path / "logs.csv").write_bytes(ending.join([*lines, '"";f;""', ""]).encode())
    assert_rows(
        read_log_csv(spark, str(tmp_path), multi_line).select(COLUMNS),
        [
            (None, "a", None, "user_id"),
            (2, "b", None, "dt"),
            (3, "c", None, "field_count"),
            (4, "d;e", time_at(), None),
            (None, "f", None, None),
        ],
    )


def test_headerless_file_keeps_first_record(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("1;first;\n")
    assert_rows(
        read_log_csv(spark, str(tmp_path)).select(COLUMNS), [(1, "first", None, None)]
    )


def test_unclosed_quote_does_not_affect_other_lines(spark):
    files_df = make_df(spark, "log_files", [(7, f'{HEADER}\n1;"open;\n\n2;fine;\n')])
    parsed_df = parse_log_files(files_df).select("line_no", "user_id", "reason")
    assert_rows(parsed_df, [(2, None, "field_count"), (4, 2, None)])


def test_special_characters_do_not_affect_other_lines(spark, tmp_path):
    bodies = ['1;a\uffffb;\n2;"c;\uffff\\"\0";', "3;plain;"]
    expected = [
        (1, "a\uffffb", None, None),
        (2, 'c;\uffff"\0', None, None),
        (3, "plain", None, None),
    ]
    files_df = make_df(spark, "log_files", enumerate(bodies)).coalesce(1)
    assert_rows(parse_log_files(files_df).select(COLUMNS), expected)
    for file_id, body in enumerate(bodies):
        (tmp_path / f"{file_id}.csv").write_text(body, encoding="utf-8")
    for multi_line in (False, True):
        assert_rows(
            read_log_csv(spark, str(tmp_path), multi_line).select(COLUMNS), expected
        )


def test_timestamps_without_offset_require_time_zone(spark, tmp_path):
    expected_utc_by_input = {
        "2024-01-05 07:30:00.250": "2024-01-05 12:30:00.250",
        "2024-03-10T02:30:00": "2024-03-10 07:30",
        "2023-11-05 01:30:00": "2023-11-05 05:30",
        "2024-01-05T07:30:00+03:00": "2024-01-05 04:30",
        "2024-02-30 07:30:00": None,
        "2024-01-05 07:30:00Z": None,
    }
    (tmp_path / "logs.csv").write_text(
        "".join(f"1;{text};{text}\n" for text in expected_utc_by_input)
    )
    parsed_df = read_log_csv(spark, str(tmp_path), zone="America/New_York")
    expected = [
        (text, utc and parse_time(utc), None if utc else "dt")
        for text, utc in expected_utc_by_input.items()
    ]
    assert_rows(parsed_df.select("logs", "dt", "reason"), expected)
    assert read_log_csv(spark, str(tmp_path)).filter("reason IS NULL").count() == 1
