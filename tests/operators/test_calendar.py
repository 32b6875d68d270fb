"""Date ranges and gap filling for daily time series."""

from pyspark.sql import functions as F

from signalbox.operators.calendar import explode_date_range, fill_days
from tests.building import column, day, make_df
from tests.comparing import assert_rows


def test_date_range_includes_both_endpoints_in_either_order(spark):
    first, last = day("2000-01-01"), day("2000-03-04")
    ranges = [(1, first, last), (2, last, first), (3, first, first), (4, first, None)]
    days = make_df(spark, "id int, a date, b date", ranges).select(
        "id", explode_date_range(F.col("a"), F.col("b"))
    )
    assert_rows(
        days.groupBy("id").agg(F.count_distinct("day"), F.min("day"), F.max("day")),
        [(1, 64, first, last), (2, 64, first, last), (3, 1, first, first)],
    )


def test_fills_gaps_across_dst_transition(spark):
    day_before = day("2024-03-09")
    dst_start = day("2024-03-10")
    daily = [("a", dst_start, 5), ("a", day("2024-03-11"), 6)]
    daily = make_df(spark, "key string, day date, n int", daily)
    assert_rows(
        fill_days(daily, column(spark, "key string", "ab"), day_before, dst_start),
        [
            ("a", day_before, None),
            ("a", dst_start, 5),
            ("b", day_before, None),
            ("b", dst_start, None),
        ],
    )
