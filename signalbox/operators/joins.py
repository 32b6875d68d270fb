"""Equi-joins optimised for skewed keys or a small input on one side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"

# Maximum number of keys to broadcast, each as an 8-byte hash.
MAX_BROADCAST_KEYS = 2_000_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)`` while keeping AQE skew handling applicable.

    Spark splits a skewed join partition across tasks only if both sides read directly from a
    shuffle and no downstream step relies on the join's partitioning. Aggregating by the join keys
    just before or after the join silently disables this. Adding the key hash as an extra join key
    gives the join its own partitioning. No join strategy is forced, so a side that turns out to be
    small is still broadcast.
    """
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key!r} must have the same type on both sides")
    left, right = (df.withColumn(_KEY_HASH, F.xxhash64(*keys)) for df in (left, right))
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Prefilter ``df`` with a broadcast semi-join on the key hashes of ``keys_df``.

    The filter runs in the scan stage, so discarded rows are never shuffled. It may return false
    positives but never drops a matching row. ``n_keys`` is the row count of ``keys_df``; if it
    exceeds the broadcast limit, ``df`` is returned unfiltered.
    """
    if n_keys > MAX_BROADCAST_KEYS:
        return df
    key_hash = F.xxhash64(*keys_df.columns)
    hashes = F.broadcast(keys_df.select(key_hash.alias(_KEY_HASH)))
    return df.join(hashes, key_hash == F.col(_KEY_HASH), "left_semi")
