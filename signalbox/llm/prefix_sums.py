"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    Rows in a group are ordered by ``block``, then by ``order_cols``. One window runs within each
    block and another over the block totals, so no task processes an entire group. ``group_cols``
    and ``block`` must not be null; wrap nullable columns in a struct.
    """
    keyed = df.withColumns({"_value": value.cast("long"), "_block": block})
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    offsets = (
        keyed.groupBy(*group_cols, "_block")
        .agg(F.sum("_value").alias("_value"))
        .select(
            *group_cols, "_block", _exclusive_running_sum(group_window).alias("_offset")
        )
    )
    return (
        keyed.withColumn("_inside", _exclusive_running_sum(block_window))
        .join(offsets, [*group_cols, "_block"])
        .select(*df.columns, (F.col("_offset") + F.col("_inside")).alias("before"))
    )


def block_bits(n_rows: int) -> int:
    """Return log2 of a block size close to ``sqrt(n_rows)``, which balances the two windows."""
    return max(1, (n_rows.bit_length() + 1) // 2)


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return F.sum("_value").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_value")
