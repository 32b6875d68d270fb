"""A Bloom filter built with Spark and probed with NumPy."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 2**28

_BITS_PER_VALUE = 128
_PROBES = 4


def broadcast_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MiB from a column of 64-bit hashes.

    Exceeding the filter's capacity only increases the false positive rate.
    """
    n_bits = min(MAX_BITS, _BITS_PER_VALUE << df.count().bit_length())
    low = F.col(hash_col).bitwiseAND(2**32 - 1)
    high = F.shiftrightunsigned(hash_col, 32)
    bit_positions = F.array(
        *((low + probe * high) % n_bits for probe in range(_PROBES))
    )
    nonzero_words = (
        df.select(F.explode(bit_positions).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all unsigned ``hashes`` in the filter, plus rare false positives."""
    candidates = np.arange(len(hashes))
    for probe in range(_PROBES):
        bit_positions = ((hashes & (2**32 - 1)) + probe * (hashes >> 32)) & (
            64 * len(words) - 1
        )
        hits = np.flatnonzero(
            words[(bit_positions >> 6).view(np.int64)] >> (bit_positions & 63) & 1
        )
        candidates = candidates[hits]
        hashes = hashes[hits]
    return candidates
