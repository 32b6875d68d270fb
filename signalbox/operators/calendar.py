"""Daily time series helpers for expanding date ranges and filling in missing dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import Day, parse_date_range


def explode_date_range(start: Column, end: Column) -> Column:
    """Explode an inclusive date range into one ``day`` per date.

    The bounds may be in either order. No rows are produced if either is null.
    """
    return F.explode(F.sequence(start, end)).alias("day")


def fill_days(
    daily_df: DataFrame, keys_df: DataFrame, start: Day, end: Day
) -> DataFrame:
    """Left join ``daily_df`` onto a date spine with one row per ``keys_df`` row and ``day``.

    Missing days get null values. ``daily_df`` must contain ``day`` and the columns of ``keys_df``,
    and be unique on that combination.
    """
    start, end = parse_date_range(start, end)
    date_spine = keys_df.select("*", explode_date_range(F.lit(start), F.lit(end)))
    return date_spine.join(daily_df, [*keys_df.columns, "day"], "left")
