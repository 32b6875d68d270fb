"""Bag differences that preserve duplicates."""

from pyspark.sql import functions as F

from signalbox.operators.bags import (
    REPEATS_PER_ROW,
    bag_difference,
    symmetric_bag_difference,
)
from tests.building import column, make_df
from tests.comparing import assert_rows, rows


def test_removes_all_matching_rows_and_preserves_unmatched_duplicates(spark):
    left = column(spark, "a int", [1, 1, 2, 2, 2, None, None])
    assert_rows(
        bag_difference(left, column(spark, "b int", [2, 9])), [(1,), (None,)] * 2
    )
    assert_rows(bag_difference(left, column(spark, "b int", [None, 1])), [(2,)] * 3)


def test_symmetric_difference_labels_source_side(spark):
    left = column(spark, "n int", range(1, 6))
    right = column(spark, "n int", [4, 5, 6, 7, 8, 8])
    assert_rows(
        symmetric_bag_difference(left, right, labels=("A", "B")),
        [(1, "A"), (2, "A"), (3, "A"), (6, "B"), (7, "B"), (8, "B"), (8, "B")],
    )


def test_compares_all_columns(spark):
    left = make_df(spark, "a int, b string", [(1, "x"), (1, None), (1, "X")])
    assert_rows(bag_difference(left, left.filter("b IS DISTINCT FROM 'X'")), [(1, "X")])


def test_hot_key_duplicates_are_preserved_and_spread_across_partitions(spark):
    n = 20 * REPEATS_PER_ROW + 1
    result = bag_difference(
        spark.range(n).select(F.lit(7).alias("n")), column(spark, "n int", [1])
    )
    partition_sizes = [
        size for _, size in rows(result.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n
    assert max(partition_sizes) < n / 3
