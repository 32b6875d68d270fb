"""Match a text column against a table of literal substring patterns without a cross join.

Small pattern tables are inlined and evaluated during the scan, with no shuffle. For larger ones,
each search string (``needle``) is joined on one of its n-grams, and candidate matches are then
verified against the full text. Both strategies return the same results.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from signalbox.functions.constants import constant_sql, string_literal_sql
from signalbox.functions.evaluation import with_value
from signalbox.functions.text import digest
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import materialise_to_parquet

# Pattern tables within these limits are inlined into the query plan.
MAX_INLINE_PATTERNS = 64
MAX_INLINE_PATTERN_BYTES = 4_096

# Each search string is indexed using the largest n-gram size that does not exceed its byte length.
_NGRAM_SIZES = [0, 1, 2, 4, 8]

# A single-hash Bloom filter (one byte per slot) prunes a text's n-grams before the join.
_SLOTS_PER_NGRAM = 128
_MAX_SLOTS = 2**22


def pattern_matches(
    df: DataFrame,
    text: str,
    patterns: DataFrame,
    needle: str,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Join each row to the ``patterns`` whose ``needle`` is a substring of its ``text``.

    ``df`` may be a streaming DataFrame, regardless of the size of the pattern table.
    """
    inline_matches = _try_search_inline(text, patterns, needle, max_inline)
    if inline_matches is None:
        return _join_on_ngrams(df, text, patterns, needle).select(
            *df.columns, "_pattern.*"
        )
    # With F.inline, the optimiser would repeat the search on every text to filter out empty arrays.
    matches = df.withColumn("_found", inline_matches).select(
        *df.columns, F.inline_outer("_found")
    )
    return matches.filter(F.col(needle).isNotNull())


def with_contained_patterns(
    df: DataFrame,
    text: str,
    patterns: DataFrame,
    needle: str,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Add ``found``, an array of the patterns matching each row, or null if the text is null."""
    inline_matches = _try_search_inline(text, patterns, needle, max_inline)
    if inline_matches is not None:
        return df.withColumn("found", inline_matches)
    matches = (
        _join_on_ngrams(df.select(text).distinct(), text, patterns, needle)
        .groupBy(digest(F.col(text)).alias("_digest"))
        .agg(F.collect_list("_pattern").alias("found"))
    )
    return (
        skew_join(
            df.withColumn("_digest", digest(F.col(text))), matches, ["_digest"], "left"
        )
        .withColumn(
            "found", F.when(F.col(text).isNotNull(), F.coalesce("found", F.array()))
        )
        .drop("_digest")
    )


def _try_search_inline(
    text: str, patterns: DataFrame, needle: str, max_inline: int
) -> Column | None:
    entries = _collect_if_small(patterns.filter(F.col(needle).isNotNull()), max_inline)
    if entries is None:
        return None
    return _search_inline(text, entries, needle, ArrayType(patterns.schema))


def _collect_if_small(patterns: DataFrame, max_inline: int) -> list[dict] | None:
    """Collect the patterns, or return None if the row count or row size limit is exceeded."""
    row_json = F.to_json(F.struct("*"))
    bounded_json = F.when(
        F.octet_length(row_json) <= MAX_INLINE_PATTERN_BYTES, row_json
    )
    entries = [row[0] for row in patterns.select(bounded_json).take(max_inline + 1)]
    if len(entries) > max_inline or None in entries:
        return None
    return [json.loads(entry) for entry in sorted(entries)]


def _search_inline(
    text: str, entries: list[dict], needle: str, array_type: ArrayType
) -> Column:
    """Build one check per pattern. Unlike array ``filter``, this supports whole-stage codegen."""
    match_exprs = (
        f"if(contains(`{text}`, {string_literal_sql(entry[needle])}), "
        f"{constant_sql([entry], array_type)}, array())"
        for entry in entries
    )
    concat_args = ", ".join([constant_sql([], array_type), *match_exprs])
    return F.when(F.col(text).isNotNull(), F.expr(f"concat({concat_args})"))


def _join_on_ngrams(
    df: DataFrame, text: str, patterns: DataFrame, needle: str
) -> DataFrame:
    """Match each row to every ``_pattern`` in its text using an inner join on n-gram hashes.

    Each row is exploded into the distinct n-grams of its text that pass the Bloom filter. A
    pattern is indexed by a single n-gram, so it matches a given row at most once.
    """
    ngram_index = materialise_to_parquet(
        _with_rarest_ngram(patterns, needle), "patterns"
    )
    n_patterns, sizes = ngram_index.agg(F.count("*"), F.collect_set("_size")).first()
    bloom_filter = np.zeros(
        min(_SLOTS_PER_NGRAM * n_patterns + 1, _MAX_SLOTS), np.uint8
    )
    slots = ngram_index.select(F.pmod("_piece", len(bloom_filter))).distinct().toArrow()
    bloom_filter[slots[0].to_numpy()] = 1

    def might_match(ngram_hash: Column) -> Column:
        slot = F.pmod(ngram_hash, len(bloom_filter)).cast("int")
        return F.substr(F.lit(bloom_filter.tobytes()), slot + 1, F.lit(1)) == b"\1"

    def extract_candidate_ngrams(encoded: Column) -> Column:
        size_array = F.lit(sorted(sizes)).cast("array<int>")
        hashes = F.transform(
            size_array, lambda n: F.filter(_hash_byte_ngrams(encoded, n), might_match)
        )
        return F.array_distinct(F.flatten(hashes))

    ngrams = F.explode_outer(
        with_value(F.col(text).cast("binary"), extract_candidate_ngrams)
    )
    joined = skew_join(df.withColumn("_piece", ngrams), ngram_index, ["_piece"])
    return joined.filter(F.col(text).contains(F.col("_pattern")[needle]))


def _with_rarest_ngram(patterns: DataFrame, needle: str) -> DataFrame:
    """Pair each ``_pattern`` with ``_piece``, the hash of its rarest n-gram across all patterns."""
    encoded = F.col("_pattern")[needle].cast("binary")
    ngram_size = F.array_max(
        F.filter(F.lit(_NGRAM_SIZES), lambda n: n <= F.length(encoded))
    )
    deduped = (
        patterns.filter(F.col(needle).isNotNull())
        .select(F.struct("*").alias("_pattern"))
        .groupBy("_pattern")
        .agg(F.count("*").cast("int").alias("copies"))
        .withColumns({"_size": ngram_size, "needle": digest(encoded)})
    )
    ngrams = deduped.select(
        "needle", F.explode(_hash_byte_ngrams(encoded, F.col("_size"))).alias("_piece")
    )
    rarest_ngrams = (
        skew_join(ngrams, ngrams.groupBy("_piece").count(), ["_piece"])
        .groupBy("needle")
        .agg(F.min(F.struct("count", "_piece"))["_piece"].alias("_piece"))
    )
    pattern_copies = F.explode(F.array_repeat("_pattern", "copies")).alias("_pattern")
    return skew_join(deduped, rarest_ngrams, ["needle"]).select(
        "_piece", "_size", pattern_copies
    )


def _hash_byte_ngrams(encoded: Column, size: Column) -> Column:
    """Hash every n-gram of ``size`` bytes. Unlike characters, bytes are sliced in constant time."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(encoded) - size + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.xxhash64(F.substr(encoded, start, size)))
