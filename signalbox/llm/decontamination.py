"""Detect benchmark contamination, including edited or reworded items, by seeding and alignment.

1. Split items into overlapping chunks of bounded length. Word n-grams that are rare within the
   benchmark become seeds, regardless of their frequency in the corpus.
2. Deduplicate the passages around seed hits and join them to the chunks that share those seeds.
3. Score each pair once with Smith-Waterman and reuse it for all documents containing the passage.

The corpus is scanned once and never shuffled. The benchmark can be any size, since only
bounded-size Bloom filters built from it are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.evaluation import with_value
from signalbox.llm.alignment import MATCH, compute_local_alignments
from signalbox.llm.passages import chunk_items, find_candidate_passages
from signalbox.llm.tables import document_key, pack_rows
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import materialise_to_parquet

_PAIRS_PER_BATCH = 128


@dataclass(frozen=True)
class MatchPolicy:
    """Thresholds for selecting seeds and accepting alignments as matches.

    Every n-gram of ``seed_words`` words is a seed, so an item is found however often it leaked.
    Only n-grams in more than ``template_pieces`` chunks count as benchmark boilerplate. These are
    excluded from seeding and scoring, unless that leaves a chunk fewer than ``min_words`` words.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is
    accepted if it reaches the score of ``sure_words`` matching words, or of both ``min_share`` of
    its chunk and ``min_words`` words. Shorter items must match in full.
    """

    seed_words: int = 4
    template_pieces: int = 32
    min_words: int = 8
    sure_words: int = 13
    min_share: float = 0.6

    def gains(self, words: Column, boilerplate_starts: Column) -> Column:
        """Return per-word match scores, given the start positions of boilerplate n-grams."""

        def score_word(_: Column, position: Column) -> Column:
            min_start = position - self.seed_words + 1
            is_boilerplate = F.exists(
                boilerplate_starts, lambda start: start.between(min_start, position)
            )
            return F.when(is_boilerplate, 0).otherwise(MATCH)

        masked = F.transform(words, score_word)
        unmasked = F.array_repeat(F.lit(MATCH), F.size(words))
        has_min_words = F.size(F.array_remove(masked, 0)) >= self.min_words
        return F.when(has_min_words, masked).otherwise(unmasked)

    def needed_score(self, n_words: Column) -> Column:
        """Return the minimum alignment score required to match a chunk of ``n_words`` words."""
        required_words = F.greatest(n_words * self.min_share, F.lit(self.min_words))
        return MATCH * F.least(required_words, F.lit(self.sure_words), n_words)


def find_leaks(
    docs: DataFrame, items: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Match ``docs`` (``doc_id, text``) to the benchmark ``items`` (``item_id, text``) they contain.

    Returns ``doc_id, item_id`` and the best alignment's ``score``, ``similarity`` (1 for an exact
    match of a full chunk), and zero-based ``start_word`` and ``end_word`` offsets in the document.

    Matching ignores case and punctuation. Null texts and items shorter than a seed never match.
    A chunk shared by several items counts for each of them. Rows with the same id and text are
    treated as one document.
    """
    leaks = _find_leaks_by_key(docs, items, policy)
    return leaks.select("key.doc_id", *leaks.drop("key").columns)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best ``find_leaks`` match per ``docs`` row.

    Score ties are broken by the smallest ``item_id``. Uncontaminated rows have score 0.
    """
    leaks = _find_leaks_by_key(docs, items, policy)
    doc_window = Window.partitionBy("key")
    rank = F.row_number().over(
        doc_window.orderBy(F.desc("score"), F.asc_nulls_last("item_id"))
    )
    ranked = leaks.withColumns(
        {"n_items": F.count("*").over(doc_window), "place": rank}
    )
    return (
        skew_join(
            docs.select(document_key()), ranked.filter("place = 1"), ["key"], "left"
        )
        .withColumn("contaminated", F.isnotnull("n_items"))
        .select("key.doc_id", "contaminated", "n_items", *leaks.drop("key").columns)
        .fillna(0, ["n_items", "score", "similarity"])
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_leaks`` match, unchanged."""
    contaminated_keys = materialise_to_parquet(
        _find_leaks_by_key(docs, items, policy).select("key").distinct(), "contaminated"
    )
    return skew_join(pack_rows(docs), contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _find_leaks_by_key(
    docs: DataFrame, items: DataFrame, policy: MatchPolicy
) -> DataFrame:
    docs = docs.select(document_key(), "text")
    chunks = materialise_to_parquet(chunk_items(items, policy.seed_words), "pieces")
    chunk_to_item = chunks.select("piece", "item_id").distinct()
    chunks = chunks.drop("item_id").distinct()
    chunks = materialise_to_parquet(
        _with_seeds_and_gains(chunks, policy), "seeded-pieces"
    )
    seeds = chunks.select("piece", F.explode("seeds").alias("gram"))
    passage_key = F.struct(
        F.xxhash64("words").alias("high"), F.hash("words").alias("low")
    )
    passages = find_candidate_passages(docs, seeds, policy.seed_words).withColumn(
        "passage", passage_key
    )
    passages = materialise_to_parquet(passages, "passages")
    hits = passages.select("passage", F.explode("grams").alias("gram")).distinct()
    pairs = skew_join(hits, seeds, ["gram"]).select("passage", "piece").distinct()
    pairs = skew_join(
        pairs, passages.select("passage", "words").distinct(), ["passage"]
    )
    chunks = chunks.select("piece", "gains", F.col("words").alias("piece_words"))
    matches = _align_pairs(skew_join(pairs, chunks, ["piece"])).filter(
        F.col("score") >= policy.needed_score(F.col("n_words"))
    )
    passage_to_doc = passages.select("passage", "key", "first_word")
    matches = skew_join(
        passage_to_doc, materialise_to_parquet(matches, "copies"), ["passage"]
    ).withColumns(
        {
            column: F.col("first_word") + F.col(column)
            for column in ("start_word", "end_word")
        }
    )
    matches = skew_join(matches, chunk_to_item, ["piece"])
    similarity = (F.col("score") / MATCH / F.col("n_words")).alias("similarity")
    best = F.max(F.struct("score", similarity, "start_word", "end_word")).alias("best")
    return (
        matches.groupBy("key", "item_id").agg(best).select("key", "item_id", "best.*")
    )


def _with_seeds_and_gains(chunks: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Add each chunk's seed n-grams (``seeds``) and per-word match scores (``gains``)."""
    ngrams = chunks.select("piece", F.posexplode("grams").alias("place", "gram"))
    frequencies = ngrams.groupBy("gram").agg(
        F.count_distinct("piece").alias("n_pieces")
    )
    entry = F.struct("place", "n_pieces", "gram")
    max_frequency = F.greatest(F.min("n_pieces"), F.lit(policy.template_pieces))
    ngrams_by_chunk = (
        skew_join(ngrams, frequencies, ["gram"])
        .groupBy("piece")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("all"),
            max_frequency.alias("most_pieces"),
        )
    )
    rare_ngrams = F.filter("all", lambda ngram: ngram.n_pieces <= F.col("most_pieces"))
    boilerplate_starts = F.array_except("all.place", rare_ngrams.place)
    match_scores = with_value(
        boilerplate_starts, lambda starts: policy.gains(F.col("words"), starts)
    )
    seeds = F.when(F.array_contains("gains", 0), rare_ngrams.gram).otherwise(
        F.col("grams")
    )
    return (
        chunks.join(ngrams_by_chunk, "piece")
        .withColumn("gains", match_scores)
        .select("piece", "words", "gains", F.array_distinct(seeds).alias("seeds"))
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    """Align pairs; return ``passage, piece, n_words`` (scored words) and ``score, start_word, end_word``."""
    pairs = pairs.withColumn("n_words", F.size(F.array_remove("gains", 0)))
    passthrough_cols = ["passage", "piece", "n_words"]
    result_cols = ["score", "start_word", "end_word"]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_BATCH):
                sub_batch = batch.slice(start, _PAIRS_PER_BATCH)
                alignments = compute_local_alignments(
                    sub_batch["piece_words"], sub_batch["gains"], sub_batch["words"]
                )
                yield pa.record_batch(
                    [*sub_batch.select(passthrough_cols).columns, *alignments],
                    passthrough_cols + result_cols,
                )

    fields = [
        pairs.select(passthrough_cols).schema.toDDL(),
        *(f"{name} bigint" for name in result_cols),
    ]
    return pairs.mapInArrow(align_partition, ", ".join(fields))
