"""Vectorised tokenisation and sparse matrices, checked against plain Python and dense NumPy."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from signalbox.llm.batches import (
    MAX_BATCH_TEXTS,
    CHUNK_CHARS,
    iter_text_chunks,
    iter_text_batches,
)
from signalbox.llm.sparse import SparseRows, build_count_matrix, minimise, stack_rows
from signalbox.llm.tokens import hash_ngrams, tokenise
from tests.llm.corpus import generate_text


def to_sparse_rows(dense):
    indices = np.nonzero(dense)
    return SparseRows(*dense.shape, *indices, dense[indices])


@given(st.lists(st.text("aAbé É1\n.’漢", max_size=12), min_size=1, max_size=5))
def test_hashes_match_iff_lowercase_tokens_match(texts):
    expected = [
        (row, token)
        for row, text in enumerate(texts)
        for token in re.findall("[abé1]+|[^ ]", text.lower())
    ]
    tokens = tokenise(texts)
    assert tokens.rows.tolist() == [row for row, _ in expected]
    for hashes, length in ((tokens.hashes, None), (tokens.stems, 4)):
        token_texts = [token[:length] for _, token in expected]
        assert (
            len(set(zip(token_texts, hashes)))
            == len(set(token_texts))
            == len(set(hashes))
        )


def test_chunking_long_text_preserves_tokens():
    part = generate_text(1, 5_000)
    assert len(part) * 20 > 3 * CHUNK_CHARS
    assert np.array_equal(
        tokenise([f"{part} " * 20]).hashes, np.tile(tokenise([part]).hashes, 20)
    )


def test_ngrams_respect_text_boundaries():
    tokens = tokenise(["a b c", "a b", "b a"])
    hashes, valid_mask = hash_ngrams(tokens.hashes, tokens.rows, 2)
    assert valid_mask.tolist() == [True, True, False, True, False, True]
    assert hashes[0] == hashes[3] != hashes[5]


@given(st.text("ab \n", max_size=40), st.integers(1, 9))
def test_chunks_cover_text_within_size_limit(text, size):
    assert "".join(iter_text_chunks(text, size)) == text
    assert max(map(len, iter_text_chunks(text, size))) <= size


def test_batches_contain_each_text_once():
    batches = list(
        iter_text_batches(pa.array([None, b"\xff", b"x" * 10**6, *[b""] * 3_000]))
    )
    assert [text for batch in batches for text in batch] == [
        "",
        "\ufffd",
        "x" * 10**6,
        *[""] * 3_000,
    ]
    assert max(map(len, batches)) <= MAX_BATCH_TEXTS


def test_sparse_operations_match_dense():
    rng = np.random.default_rng(1)
    dense = rng.integers(0, 3, (9, 6)) / 2
    extra = rng.random((9, 2))
    weights = rng.random((4, 3))
    sparse = (
        stack_rows([to_sparse_rows(dense[:4]), to_sparse_rows(dense[4:])])
        .only(np.array([4, 1]))
        .beside(extra)
    )
    expected = np.column_stack([dense[:, [4, 1]], extra])
    assert np.allclose(sparse.dot(weights), expected @ weights)
    assert np.allclose(sparse.dot(weights[:, 0]), expected @ weights[:, 0])
    assert np.allclose(sparse.column_sums(extra[:, 0], 2), extra[:, 0] @ expected**2)


def test_count_matrix_accumulates_across_chunks():
    counts = build_count_matrix(
        np.array([[0, 5, 5], [5, 6, 0]], np.uint32), n_rows=2, bits=2
    )
    assert counts.dot(np.eye(4)).tolist() == [[2, 0, 0, 0], [0, 3, 1, 0]]


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    solution = minimise(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.ones(3)
    )
    assert np.allclose(solution, 2, atol=1e-3)
