"""Process Arrow batches in chunks of bounded size, regardless of text length."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sized so that a chunk's per-character arrays fit in the CPU cache.
CHUNK_CHARS = 2**17
MAX_BATCH_TEXTS = 2**10


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below ``limit``."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(sizes)]):
        yield slice(start, end)


def iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield small batches of texts in order. Nulls become empty; invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary())
    sizes = (
        pc.binary_length(encoded).fill_null(0).to_numpy()
        + CHUNK_CHARS // MAX_BATCH_TEXTS
    )
    for batch_slice in iter_batch_slices(sizes, CHUNK_CHARS):
        yield [
            (text or b"").decode(errors="replace")
            for text in encoded[batch_slice].to_pylist()
        ]


def iter_text_chunks(text: str, max_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text into chunks of at most ``max_chars``, before a space or newline if possible."""
    start = 0
    while len(text) - start > max_chars:
        whitespace_pos = max(
            text.rfind(char, start + 1, start + max_chars) for char in " \n"
        )
        end = whitespace_pos if whitespace_pos > 0 else start + max_chars
        yield text[start:end]
        start = end
    yield text[start:]


def sum_over_batches(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the arrays of ``size`` integers that ``count_fn`` returns per batch; collect only the sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(map(count_fn, batches), np.zeros(size, np.int64))
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"slot": indices, "total": totals[indices]})

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, total bigint")
    collected = (
        partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[collected["slot"].to_numpy()] = collected["total"].to_numpy()
    return totals
