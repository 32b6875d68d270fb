"""Vectorised character and token extraction for text batches; no Python code runs per word."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from signalbox.llm.batches import CHUNK_CHARS, iter_text_chunks, iter_batch_slices

# Character classes. Order matters: DIGIT to UPPER combine into words, and MARK onwards are letters.
BLANK, LINE_BREAK, PUNCTUATION, SYMBOL, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(9)

STEM_CHARS = 4
LONG_WORD_CHARS = 7

_SENTENCE_MARKS = ".,;:"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class CharacterBatch(NamedTuple):
    """Per-character arrays for concatenated text chunks, each padded with a space on both sides."""

    codes: np.ndarray
    kinds: np.ndarray
    rows: np.ndarray


class TokenBatch(NamedTuple):
    """Per-token arrays, in text order: row index, token hash, stem hash and word shape."""

    rows: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray
    shapes: np.ndarray


def iter_character_batches(texts: list[str]) -> Iterator[CharacterBatch]:
    """Yield each character's lowercase code point, class and row index in bounded batches."""
    rows, chunks = zip(
        *(
            (row, chunk)
            for row, text in enumerate(texts)
            for chunk in iter_text_chunks(text)
        )
    )
    sizes = np.array([len(chunk) + 2 for chunk in chunks])
    # End a batch wherever a text is split, so its batch boundaries never depend on adjacent texts.
    is_split = np.diff(rows, append=-1) == 0
    for batch_slice in iter_batch_slices(
        np.where(is_split, CHUNK_CHARS, sizes), CHUNK_CHARS
    ):
        batch_text = "".join(f" {chunk} " for chunk in chunks[batch_slice])
        codes = np.frombuffer(batch_text.encode("utf-32-le"), "<u4").astype(np.intp)
        unique_codes = np.flatnonzero(np.bincount(codes))
        lower_lookup = np.zeros(unique_codes[-1] + 1, np.uint64)
        class_lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
        lower_lookup[unique_codes] = [
            ord(chr(code).lower()[0]) for code in unique_codes.tolist()
        ]
        class_lookup[unique_codes] = [
            _classify_char(chr(code)) for code in unique_codes.tolist()
        ]
        yield CharacterBatch(
            lower_lookup[codes],
            class_lookup[codes],
            np.array(rows[batch_slice], np.uint16).repeat(sizes[batch_slice]),
        )


def iter_token_batches(
    texts: list[str], words_only: bool = False
) -> Iterator[TokenBatch]:
    """Tokenise the texts case-insensitively, yielding bounded batches.

    A word is a run of letters and digits, or one ideograph or kana. Unless ``words_only`` is set,
    each line break, punctuation mark and symbol is also a token.
    """
    return (_tokenize(batch, words_only) for batch in iter_character_batches(texts))


def tokenise(texts: list[str], words_only: bool = False) -> TokenBatch:
    """Concatenate the output of ``iter_token_batches`` into a single batch."""
    return TokenBatch(*map(np.concatenate, zip(*iter_token_batches(texts, words_only))))


def hash_ngrams(
    values: np.ndarray, rows: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram and a mask of the n-grams that lie within a single text."""
    count = max(0, len(values) - n + 1)
    hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        hashes += values[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes, rows[:count] == rows[n - 1 : n - 1 + count]


def _classify_char(char: str) -> int:
    if char.isalpha():
        is_wide = unicodedata.east_asian_width(char) == "W" and not "가" <= char <= "힣"
        return IDEOGRAPH if is_wide else UPPER if char.isupper() else LOWER
    if char.isalnum():
        return DIGIT
    if char.isspace():
        return LINE_BREAK if char == "\n" else BLANK
    if unicodedata.category(char).startswith("M"):
        return MARK
    return PUNCTUATION if char in _SENTENCE_MARKS else SYMBOL


def _tokenize(batch: CharacterBatch, words_only: bool) -> TokenBatch:
    classes = batch.kinds
    is_word_char = (classes >= DIGIT) & (classes <= UPPER)
    is_token_char = classes >= (DIGIT if words_only else LINE_BREAK)
    is_boundary = ~(is_word_char[:-1] & is_word_char[1:])
    starts = np.flatnonzero(is_token_char[1:] & is_boundary) + 1
    ends = np.flatnonzero(is_token_char[:-1] & is_boundary) + 1

    # A substring's polynomial hash is the difference of two prefix sums, scaled to a common power.
    powers = np.cumprod(np.full(len(classes), _HASH_MULTIPLIER, np.uint64))
    prefix_sums = np.cumsum(batch.codes * powers)
    start_sums = prefix_sums[starts - 1]
    scale = powers[-starts] * pow(_HASH_MULTIPLIER, -len(classes), 2**64)
    hashes = (prefix_sums[ends - 1] - start_sums) * scale
    stems = (
        prefix_sums[np.minimum(ends, starts + STEM_CHARS) - 1] - start_sums
    ) * scale
    lengths = np.minimum(ends - starts, LONG_WORD_CHARS).astype(np.uint64)
    return TokenBatch(
        batch.rows[starts],
        hashes,
        stems,
        lengths << 8 | classes[starts] << 4 | classes[ends - 1],
    )
