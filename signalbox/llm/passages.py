"""Split benchmark items into chunks, and find the corpus passages that share their n-grams.

Words are encoded as 32-bit hashes and n-grams as 64-bit hashes. The corpus is matched only against
Bloom filters of bounded size, so there is no limit on the number of n-grams to search for.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.batches import iter_text_batches
from signalbox.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from signalbox.llm.tokens import hash_ngrams, tokenise

ITEM_CHUNK_WORDS = 64

# Context on each side of a passage's seeds: one full chunk, plus 50% to allow for inserted words.
_MARGIN_WORDS = ITEM_CHUNK_WORDS * 3 // 2


class _TokenisedBatch:
    """The word hashes of a batch of texts, and the hash of the n-gram starting at each word."""

    def __init__(self, texts: list[str], n: int):
        tokens = tokenise(texts, words_only=True)
        self.rows = tokens.rows
        self.ids = (tokens.hashes >> 32).astype(np.int32)
        self.edges = np.searchsorted(tokens.rows, np.arange(len(texts) + 1))
        self.grams, self.in_one_text = hash_ngrams(tokens.hashes, tokens.rows, n)

    def hits(self, bloom: np.ndarray) -> np.ndarray:
        """Return the positions of the n-grams that match the Bloom filter."""
        positions = probe_bloom_filter(bloom, self.grams)
        return positions[self.in_one_text[positions]]


def chunk_items(items: DataFrame, n: int) -> DataFrame:
    """Split items into chunks with 50% overlap, returning ``piece, item_id, words, grams``.

    Identical chunks share the same ``piece`` id.
    """

    def iter_chunk_spans(words: _TokenisedBatch) -> Iterator[tuple]:
        for row, (text_start, text_end) in enumerate(pairwise(words.edges)):
            if text_end - text_start >= n:
                last_start = max(text_start, text_end - ITEM_CHUNK_WORDS)
                for start in [
                    *range(text_start, last_start, ITEM_CHUNK_WORDS // 2),
                    last_start,
                ]:
                    end = min(start + ITEM_CHUNK_WORDS, text_end)
                    yield row, start, end, slice(start, end - n + 1)

    spans = _extract_spans(
        items.select("item_id", "text"), "item_id", n, iter_chunk_spans
    )
    return spans.select(F.xxhash64("words").alias("piece"), "item_id", "words", "grams")


def find_candidate_passages(docs: DataFrame, seeds: DataFrame, n: int) -> DataFrame:
    """Return ``key, first_word, words, grams`` for each block of words with a seed match.

    ``grams`` holds the block's matching n-grams, and ``words`` includes the surrounding context.
    """
    bloom = broadcast_bloom_filter(seeds, "gram")

    def iter_seed_spans(words: _TokenisedBatch) -> Iterator[tuple]:
        positions = words.hits(bloom.value)
        blocks = (
            positions
            - (positions - words.edges[words.rows[positions]]) % ITEM_CHUNK_WORDS
        )
        starts, first_indices = np.unique(blocks, return_index=True)
        for start, block_hits in zip(starts, np.split(positions, first_indices[1:])):
            row = int(words.rows[start])
            end = min(start + ITEM_CHUNK_WORDS + _MARGIN_WORDS, words.edges[row + 1])
            yield row, max(start - _MARGIN_WORDS, words.edges[row]), end, block_hits

    return _extract_spans(docs.select("key", "text"), "key", n, iter_seed_spans)


def _extract_spans(
    texts: DataFrame,
    id_col: str,
    n: int,
    select_spans: Callable[[_TokenisedBatch], Iterator[tuple]],
) -> DataFrame:
    """Return one row per span, with ``id_col``, ``first_word, words`` and the selected ``grams``.

    ``select_spans`` yields each span's row index, start, end and n-gram positions.
    """

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids = batch[id_col]
            for text_batch in iter_text_batches(batch["text"]):
                words = _TokenisedBatch(text_batch, n)
                if spans := list(select_spans(words)):
                    rows, starts, ends, positions = map(list, zip(*spans))
                    yield pa.record_batch(
                        {
                            id_col: text_ids.take(rows),
                            "first_word": np.array(starts) - words.edges[rows],
                            "words": [
                                words.ids[start:end] for start, end in zip(starts, ends)
                            ],
                            "grams": [
                                words.grams[indices].view(np.int64)
                                for indices in positions
                            ],
                        }
                    )
                text_ids = text_ids[len(text_batch) :]

    span_schema = "first_word bigint, words array<int>, grams array<bigint>"
    return texts.mapInArrow(
        extract_from_batches, f"{texts.select(id_col).schema.toDDL()}, {span_schema}"
    )
