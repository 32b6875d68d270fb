"""Tests for the date-partitioned DayTable."""

import pytest

from signalbox.sources.day_table import DayTable
from tests.building import day, make_df
from tests.comparing import assert_rows

SCHEMA = "name string, day date, n bigint"
FIRST, SECOND, THIRD = map(day, ["2024-01-31", "2024-02-01", "2024-02-02"])
ROWS = [("a", FIRST, 1), ("a", SECOND, 2), ("b", SECOND, 3), ("a", None, 4)]


@pytest.fixture
def stored(spark, tmp_path):
    table = DayTable(str(tmp_path), SCHEMA, "day")
    table.replace_days(make_df(spark, SCHEMA, ROWS))
    return table


def test_replace_days_overwrites_only_partitions_in_input(spark, stored, tmp_path):
    original_files = set((tmp_path / f"day={FIRST}").iterdir())
    stored.replace_days(make_df(spark, SCHEMA, [("a", SECOND, 5), ("a", THIRD, 6)]))
    assert_rows(
        stored.read(spark), [ROWS[0], ROWS[3], ("a", SECOND, 5), ("a", THIRD, 6)]
    )
    assert set((tmp_path / f"day={FIRST}").iterdir()) == original_files


def test_replace_days_with_empty_input_is_noop(spark, stored):
    stored.replace_days(make_df(spark, SCHEMA, []))
    assert_rows(stored.read(spark), ROWS)


def test_read_range_prunes_partitions(spark, stored):
    range_df = stored.read_range(spark, SECOND, THIRD)
    assert_rows(range_df, ROWS[1:3])
    assert [path.split("/")[-2] for path in range_df.inputFiles()] == [f"day={SECOND}"]


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert_rows(DayTable(str(tmp_path / "new"), SCHEMA, "day").read(spark), [])
