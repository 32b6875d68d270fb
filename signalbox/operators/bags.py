"""DataFrame difference operators that preserve duplicates.

A row that appears even once on the other side is removed entirely; all other rows keep their
duplicates. ``subtract`` would deduplicate them and ``exceptAll`` would cancel them one for one.
Comparisons are null-safe. Rows are counted before the shuffle and expanded afterwards, so even a
heavily skewed value is shuffled only once per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of copies that a single row is exploded into.
REPEATS_PER_ROW = 10_000


def bag_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` that are not in ``right``. Columns are matched by position."""
    counts = _count_by_side(left, right).filter(F.col("_in_right") == 0)
    return _repeat_by_count(counts).select(*left.columns)


def symmetric_bag_difference(
    left: DataFrame, right: DataFrame, labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the rows that occur on only one side, with that side's label in ``only_in``."""
    counts = _count_by_side(left, right).filter(F.least("_in_left", "_in_right") == 0)
    side_label = F.when(F.col("_in_right") == 0, labels[0]).otherwise(labels[1])
    return _repeat_by_count(counts).select(*left.columns, side_label.alias("only_in"))


def _count_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    is_left = F.col("_is_left")
    return (
        left.withColumn("_is_left", F.lit(True))
        .union(right.withColumn("_is_left", F.lit(False)))
        .groupBy(*left.columns)
        .agg(
            F.count_if(is_left).alias("_in_left"),
            F.count_if(~is_left).alias("_in_right"),
        )
    )


def _repeat_by_count(counts: DataFrame) -> DataFrame:
    """Repeat each row by its count. Large counts are first chunked and spread across tasks."""
    total_count = F.col("_in_left") + F.col("_in_right")
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size = F.least(total_count - F.col("_offset"), F.lit(REPEATS_PER_ROW)).cast(
        "int"
    )
    return (
        counts.withColumn(
            "_offset",
            F.explode(F.sequence(F.lit(0), total_count - 1, F.lit(REPEATS_PER_ROW))),
        )
        .repartition(n_partitions, *counts.columns, "_offset")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
    )
