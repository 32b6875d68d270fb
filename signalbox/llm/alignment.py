"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np
import pyarrow as pa

MATCH, MISMATCH, GAP = 2, -1, -1

# Each matrix cell is packed as score * _UNIT + the alignment's start offset in the passage.
_UNIT = 2**32


def compute_local_alignments(
    items: pa.ListArray, match_scores: pa.ListArray, passages: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best alignment score and its start and end offsets in the passage.

    Words are 32-bit integers, and ``match_scores`` holds the score for matching each item word.
    The scoring matrix is filled one row (item word) at a time across all pairs. Within a row, the
    best gap score is computed as a running maximum.
    """
    item_words = _pad_sequences(items, 2**32)
    passage_words = _pad_sequences(passages, -(2**32))
    n_pairs, width = passage_words.shape
    initial_row = np.arange(width + 1, dtype=np.int64)
    gap_penalties = initial_row * GAP * _UNIT
    row = np.tile(initial_row, (n_pairs, 1))
    best = row.copy()
    for words, match_score in zip(item_words.T, _pad_sequences(match_scores, 0).T):
        substitution = np.where(
            passage_words == words[:, None],
            match_score[:, None] * _UNIT,
            MISMATCH * _UNIT,
        )
        row[:, 1:] = np.maximum(row[:, :-1] + substitution, row[:, 1:] + GAP * _UNIT)
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) - gap_penalties, axis=1)
            + gap_penalties
        )
        np.maximum(best, row, out=best)
    scores, starts = np.divmod(best.max(axis=1), _UNIT)
    return scores, starts * (scores > 0), best.argmax(axis=1) * (scores > 0)


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    padded = np.full((len(sequences), lengths.max(initial=0)), pad_value, np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return padded
