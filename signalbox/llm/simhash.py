"""Group near-duplicate documents by their 64-bit SimHash fingerprints."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.batches import CHUNK_CHARS
from signalbox.llm.hamming_join import find_spanning_edges
from signalbox.llm.pigeonhole import BITS
from signalbox.llm.tables import document_key, pack_rows
from signalbox.operators.graphs import connected_components
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import materialise_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_WHITESPACE_OR_END = re.compile(rb"\s|\Z")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a BIGINT.

    The text is split on ASCII whitespace and ASCII letters are lowercased. Each shingle of
    ``shingle_words`` space-joined words is hashed with XXH64; a shorter text is a single shingle.
    A bit is set if it is set in more than half of the hashes. Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py() or b"", shingle_words) for text in texts), pa.int64()
        )

    return simhash(
        F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, group_size`` for each row of ``docs``.

    Groups are connected components, with an edge between fingerprints within Hamming distance
    ``max_distance``. ``component_id`` is the group's smallest id, and is null only if all its ids
    are null. Texts without words are grouped like any other. Duplicate rows are preserved.
    """
    fingerprints, groups = _fingerprint_and_group(docs, shingle_words, max_distance)
    return skew_join(fingerprints, groups, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept (nulls last); ties on both id and text are broken
    arbitrarily. Texts are joined only against the keys of duplicate rows, which avoids shuffling
    them as long as there are few such keys.
    """
    fingerprints, groups = _fingerprint_and_group(docs, shingle_words, max_distance)
    duplicate_keys = materialise_to_parquet(
        skew_join(fingerprints, groups.filter("group_size > 1"), ["fingerprint"])
        .groupBy("key", (F.col("key") == F.col("first")).alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1"),
        "surplus",
    )
    packed_docs = pack_rows(docs)
    deduplicated = skew_join(
        packed_docs, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    tied_keys = duplicate_keys.filter("is_first").select("key")
    if not tied_keys.isEmpty():
        tied_rows = skew_join(
            packed_docs,
            materialise_to_parquet(tied_keys, "repeated"),
            ["key"],
            "left_semi",
        )
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, fingerprint`` per row, and the ``first`` key and ``group_size`` per fingerprint.

    Fingerprints are deduplicated first, so any number of copies is a single node in the search.
    """
    fingerprints = docs.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialise_to_parquet(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("n_docs")
    )
    nodes = materialise_to_parquet(nodes, "distinct-fingerprints")
    components = connected_components(find_spanning_edges(nodes, max_distance))
    members = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    members = materialise_to_parquet(members, "members")
    groups = members.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("n_docs").alias("group_size")
    )
    labelled = skew_join(members, groups, ["component"])
    return fingerprints, labelled.select("fingerprint", "first", "group_size")


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of the text, one bounded chunk at a time."""
    words, n_words, start = [], 0, 0
    while start < len(text):
        end = _WHITESPACE_OR_END.search(text, min(start + CHUNK_CHARS, len(text))).end()
        chunk_words = text[start:end].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        n_words, start = n_words + len(chunk_words), end
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])
