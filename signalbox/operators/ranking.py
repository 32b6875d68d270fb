"""Frequency ranking: top-N values with the rest grouped as "Other", and dense frequency indexes."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.constants import constant
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import checkpoint_rows

OTHER = "Other"

# Maximum number of values to broadcast per column.
MAX_BROADCAST_VALUES = 10_000

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_PLACE_MASK = (1 << 33) - 1


def keep_top_values(
    df: DataFrame, column: str, n: int, weight: str | None = None, other: str = OTHER
) -> DataFrame:
    """Replace nulls and all but the ``n`` most frequent values of a string column with ``other``.

    Ties are broken by ascending value. If ``weight`` is given, frequency is the sum of that column.
    """
    top_values = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(weight or F.lit(1)).alias("_frequency"))
        .orderBy(F.desc("_frequency"), column)
        .limit(n)
    )
    if n <= MAX_BROADCAST_VALUES:
        top_values = F.broadcast(top_values)
    label = F.when(F.col("_frequency").isNotNull(), F.col(column)).otherwise(other)
    labelled = skew_join(df, top_values, [column], "left").withColumn(column, label)
    return labelled.select(*df.columns)


def range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``range_no`` and row offset ``place``.

    Combined with the partition sizes, these give global row numbers without moving all rows to one
    task. The result is checkpointed because range boundaries are sampled and must stay fixed.
    """
    return checkpoint_rows(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("range_no", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND(_PLACE_MASK))
    )


def frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of non-null string values: ``column, value, frequency, index``.

    Each column's values are indexed from 0 by descending frequency, then ascending value. This
    matches ``StringIndexer``, but the lookup table stays distributed and can be of any size.
    """
    counts = (
        df.unpivot([], list(columns), "column", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count("*").alias("frequency"))
    )
    sorted_df = range_partition_and_sort(counts, "column", F.desc("frequency"), "value")
    stats = (
        sorted_df.groupBy("range_no", "column")
        .agg(F.min("place"), F.count("*"))
        .collect()
    )
    n_partitions = 1 + max((row.range_no for row in stats), default=0)
    offsets = {column: [0] * n_partitions for column in columns}
    next_index = Counter()
    for partition_id, column, first_position, size in sorted(stats):
        offsets[column][partition_id] = next_index[column] - first_position
        next_index[column] += size
    offset = constant(offsets, "map<string, array<bigint>>")[F.col("column")][
        F.col("range_no")
    ]
    return sorted_df.select(
        "column", "value", "frequency", (F.col("place") + offset).alias("index")
    )


def with_index(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_index`` from a ``frequency_index`` lookup table, or null for unseen values.

    The hot values have the lowest indexes, so those entries are broadcast. Rows matched by the
    broadcast join are then salted to avoid skewing the join with the remaining values.
    """
    entries = lookup_df.filter(F.col("column") == column).select("value", "index")
    is_hot = F.col("index") < MAX_BROADCAST_VALUES
    hot_df = entries.filter(is_hot).toDF(column, "_hot")
    cold_df = (
        entries.filter(~is_hot)
        .toDF(column, "_rest")
        .withColumn("_salt", F.xxhash64(column))
    )
    salt = F.when(F.col("_hot").isNull(), F.xxhash64(column)).otherwise(
        F.xxhash64(*df.columns)
    )
    salted_df = df.join(F.broadcast(hot_df), column, "left").withColumn("_salt", salt)
    return skew_join(salted_df, cold_df, ["_salt", column], "left").select(
        *df.columns, F.coalesce("_hot", "_rest").alias(f"{column}_index")
    )
