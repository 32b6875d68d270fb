"""Approximate issue reports from mergeable sketches whose size is independent of log volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import to_utc_date
from signalbox.plans.issues import filter_attributable

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
REACH_PRECISION = 14

# Number of intermediate groups that frequent-item sketches are merged into before the final merge.
_MERGE_GROUPS = 64


def daily_user_sketches(matches: DataFrame) -> DataFrame:
    """Return the exact ``n_logs`` and a HyperLogLog sketch of ``users`` per issue and UTC day."""
    return (
        filter_attributable(matches)
        .groupBy("issue_name", to_utc_date(F.col("dt")).alias("day"))
        .agg(
            F.count("*").alias("n_logs"),
            F.hll_sketch_agg("user_id", REACH_PRECISION).alias("users"),
        )
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users for each daily sketch."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("users_day", F.hll_sketch_estimate("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("issue_name", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("n_logs"))).alias("n_logs"),
            F.max(F.when(is_current_day, F.col("users_day"))).alias("users_day"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_7d"),
        )
        .filter(F.col("n_logs").isNotNull())
    )


def heavy_hitter_pairs(matches: DataFrame, share: float = 0.002) -> DataFrame:
    """Return the (user, issue) pairs that exceed ``share`` of all matches with a non-null user.

    There are no false negatives, no pair below half the threshold is reported, and the error in
    ``n_estimate`` is under a quarter of the threshold. A sketch tracking k items has an error bound
    of 3.5 / k of the total.
    """
    max_tracked = F.lit(math.ceil(4 * 3.5 / share))
    pair_key = F.concat_ws(":", "user_id", "issue_name")

    def merge_sketches(sketches: DataFrame, n_groups: int) -> DataFrame:
        return sketches.groupBy((F.col("group") % n_groups).alias("group")).agg(
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("n_total").alias("n_total"),
        )

    partition_sketches = (
        matches.filter(F.col("user_id").isNotNull())
        .groupBy(F.spark_partition_id().alias("group"))
        .agg(
            F.call_function("approx_top_k_accumulate", pair_key, max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n_total"),
        )
    )
    frequent_items = F.call_function("approx_top_k_estimate", "sketch", max_tracked)
    key_parts = F.split("item", ":", 2)
    return (
        merge_sketches(merge_sketches(partition_sketches, _MERGE_GROUPS), 1)
        .select(F.inline(frequent_items), "n_total")
        .filter(F.col("count") >= 0.75 * share * F.col("n_total"))
        .select(
            key_parts[0].cast("bigint").alias("user_id"),
            key_parts[1].alias("issue_name"),
            F.col("count").alias("n_estimate"),
            "n_total",
        )
    )
