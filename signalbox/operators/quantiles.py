"""Discrete (non-interpolated) quantiles and approximate equal-frequency bucketing."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.constants import constant
from signalbox.operators.ranking import range_partition_and_sort

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.001


def approximate_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float = RANK_ERROR
) -> Column:
    """Aggregate to an array of quantiles using a mergeable sketch. Quantiles 0 and 1 are exact."""
    approx = F.percentile_approx(
        column, list(map(float, probabilities)), math.ceil(1 / rank_error)
    )
    extremes = {0: F.min(column), 1: F.max(column)}
    return F.array(*(extremes.get(p, approx[i]) for i, p in enumerate(probabilities)))


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> list:
    """Return the value at rank ``ceil(p * n)`` for each probability ``p``, ignoring nulls.

    The result is empty if the column has no non-null values.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .count()
    )
    sorted_counts = range_partition_and_sort(counts, "value")
    sizes = dict(sorted_counts.groupBy("range_no").sum("count").collect())
    if not sizes:
        return []
    *offsets, total = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes) + 1)), initial=0
    )
    ranks = [math.ceil(Fraction(str(p)) * total) for p in probabilities]
    local_count = F.sum("count").over(Window.partitionBy("range_no").orderBy("place"))
    cumulative_count = (
        constant(offsets, "array<bigint>")[F.col("range_no")] + local_count
    )
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= rank, F.col("value"))) for rank in ranks
    ]
    return list(
        sorted_counts.withColumn("reached", cumulative_count)
        .agg(*quantile_exprs)
        .first()
    )


def with_quantile_bucket(
    df: DataFrame, column: str, n_buckets: int, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Add a zero-based ``bucket``, ``lower_cut`` and ``upper_cut``, all null for null or NaN input.

    Lower bounds are inclusive, and only the last bucket includes its upper bound. Duplicate splits
    are merged, so a value spanning several buckets yields fewer buckets, whereas ``Bucketizer``
    would fail.
    """
    value = F.nanvl(F.col(column).cast("double"), F.lit(None))
    probabilities = [k / n_buckets for k in range(n_buckets + 1)]
    quantiles = approximate_quantiles("value", probabilities, rank_error)
    splits = sorted(
        set(df.select(value.alias("value")).agg(quantiles).first()[0]) - {None}
    )
    lower_bounds = splits[:-1] or splits
    upper_bounds = splits[1:] or splits
    bucket = F.when(value.isNull(), F.lit(None).cast("int"))
    for bucket_id, lower_bound in reversed(list(enumerate(lower_bounds))):
        bucket = bucket.when(value >= lower_bound, bucket_id)
    return df.withColumn("bucket", bucket).withColumns(
        {
            "lower_cut": F.get(constant(lower_bounds, "array<double>"), "bucket"),
            "upper_cut": F.get(constant(upper_bounds, "array<double>"), "bucket"),
        }
    )
