"""Skew joins and prefiltering by join key."""

import pytest
from pyspark.sql import functions as F

from signalbox.operators.joins import MAX_BROADCAST_KEYS, prefilter_by_keys, skew_join
from tests.building import make_df
from tests.comparing import assert_rows, get_final_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = make_df(
        spark, "a int, b string, x int", [(1, "p", 1), (1, "p", 2), (1, None, 3)]
    )
    right = make_df(
        spark, "a int, b string, y int", [(1, "p", 4), (1, "p", 5), (1, None, 6)]
    )
    assert_rows(
        skew_join(left, right, ["a", "b"], how), left.join(right, ["a", "b"], how)
    )


def test_splits_hot_key_when_one_side_is_aggregated_by_join_key(
    spark, small_cluster_limits
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    events = spark.range(60_000).select(key, F.sha1(F.col("id").cast("string")))
    key_counts = events.groupBy("key").count()
    assert "skew=true" not in get_final_plan(events.join(key_counts, "key"))
    assert "skew=true" in get_final_plan(skew_join(events, key_counts, ["key"]))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(make_df(spark, "k int", []), make_df(spark, "k bigint", []), ["k"])


def test_skips_prefilter_when_keys_exceed_broadcast_limit(spark):
    df, keys = spark.range(100), spark.range(3)
    assert prefilter_by_keys(df, keys, n_keys=3).count() == 3
    assert prefilter_by_keys(df, keys, n_keys=MAX_BROADCAST_KEYS + 1) is df
