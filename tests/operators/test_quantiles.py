"""Quantiles and buckets."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from signalbox.operators import quantiles
from tests.building import column
from tests.comparing import assert_rows, rows


def test_approximate_quartiles(spark):
    ages = column(spark, "age bigint", [10, 20, 30, 40, 50, 15, 28, 54, 41, 86, None])
    quartiles = quantiles.approximate_quantiles("age", [0, 0.25, 0.5, 0.75, 1])
    assert ages.agg(quartiles).first()[0] == [10, 20, 30, 50, 86]


def test_exact_quantiles_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = sorted([*random.Random(1).choices(range(-500, 500), k=700), *[7] * 300])
    result = quantiles.exact_quantiles(
        column(spark, "v int", [None, *values]), "v", [0.07, 0.5, 1]
    )
    assert result == [values[69], values[499], values[-1]]


def test_exact_quantiles_are_empty_for_all_null_column(spark):
    assert quantiles.exact_quantiles(column(spark, "v int", [None]), "v", [0.5]) == []


def test_bucket_sizes_are_approximately_equal(spark):
    squares = spark.range(20_000).select((F.col("id") ** 2).alias("v"))
    bucketed = rows(quantiles.with_quantile_bucket(squares, "v", 10))
    bucket_sizes = Counter(bucket for _, bucket, _, _ in bucketed)
    assert sorted(bucket_sizes) == list(range(10))
    assert all(abs(size - 2_000) <= 50 for size in bucket_sizes.values())
    assert all(
        low <= v < high or (v, bucket) == (high, 9) for v, bucket, low, high in bucketed
    )


def test_merges_duplicate_bucket_boundaries(spark):
    values = column(spark, "v double", [-1.0, *[5.0] * 98, 9.0])
    assert_rows(
        quantiles.with_quantile_bucket(values, "v", 10).distinct(),
        [(-1.0, 0, -1.0, 5.0), (5.0, 1, 5.0, 9.0), (9.0, 1, 5.0, 9.0)],
    )


def test_single_value_forms_one_bucket_and_null_and_nan_are_not_bucketed(spark):
    values = column(spark, "v double", [5.0, None, math.nan])
    assert_rows(
        quantiles.with_quantile_bucket(values, "v", 10),
        [(5.0, 0, 5.0, 5.0), (None, None, None, None), (math.nan, None, None, None)],
    )
    assert_rows(
        quantiles.with_quantile_bucket(values.filter("v IS NULL"), "v", 10),
        [(None,) * 4],
    )
