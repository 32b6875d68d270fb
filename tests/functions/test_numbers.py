"""Tests for exact floor division and random numbers that are deterministic across retries."""

import numpy as np
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div, seeded_uniform
from tests.building import column
from tests.comparing import assert_rows, rows


def test_floor_div_rounds_down_and_is_exact_beyond_double_precision(spark):
    values = [-301, -300, -1, 0, 299, 300, 2**62 + 1]
    result = column(spark, "n bigint", values).withColumn(
        "bin", floor_div(F.col("n"), 300)
    )
    assert_rows(result, [(n, n // 300) for n in values])


def test_seeded_uniform_depends_only_on_seed_and_row_key(spark):
    def generate_rows(seed, n_partitions):
        return rows(
            spark.range(0, 500, 1, n_partitions).select(
                "id", seeded_uniform(seed, "id")
            )
        )

    assert generate_rows(42, 1) == generate_rows(42, 7) != generate_rows(43, 1)


def test_seeded_uniform_is_uniformly_distributed(spark):
    values = np.sort(spark.range(20_000).select(seeded_uniform(42, "id")).toArrow()[0])
    assert 0 <= values[0] and values[-1] < 1
    assert np.abs(values - np.linspace(0, 1, len(values))).max() < 0.015
