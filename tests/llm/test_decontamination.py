"""Tests for benchmark decontamination. The items and their edited copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from signalbox.llm import bloom
from signalbox.llm.alignment import GAP, MATCH, MISMATCH, compute_local_alignments
from signalbox.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)
from signalbox.llm.queries import benchmark_contamination
from signalbox.llm.tables import read_corpus_table
from tests.building import column, make_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[j + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def surround_with_filler(text, seed):
    return f"{generate_text(seed, 150)}\n{text} {generate_text(-seed - 10**6, 100)}"


def test_alignment_scores_match_smith_waterman_reference():
    rng = random.Random(1)
    items, passages = (
        [rng.choices(range(4), k=rng.randrange(length_limit)) for _ in range(300)]
        for length_limit in (12, 30)
    )
    inputs = items, [[MATCH] * len(item) for item in items], passages
    alignments = compute_local_alignments(
        *(pa.array(lists, pa.list_(pa.int32())) for lists in inputs)
    )
    for item, passage, score, start, end in zip(items, passages, *alignments):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )
        assert not score or score > reference_score(item, passage[start + 1 : end])


@pytest.mark.parametrize(
    "max_bits, most_strangers", [(bloom.MAX_BITS, 3), (256, 100_000)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_bits, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_BITS", max_bits)
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63, 100_000)
    members_df = column(spark, "hash bigint", hashes[:500].tolist())
    bloom_filter = bloom.broadcast_bloom_filter(members_df, "hash").value
    hit_indices = bloom.probe_bloom_filter(bloom_filter, hashes.view(np.uint64))
    assert (
        hit_indices[:500].tolist() == list(range(500))
        and len(hit_indices) <= 500 + most_strangers
    )


def test_detects_edited_copies_and_ignores_chance_overlaps(spark):
    words = generate_text("item", 40).split()
    long_item_words = generate_text("long", 3_000).split()
    leaked_texts = {
        1: " ".join(words),
        2: " — ".join(words).upper(),
        3: " ".join("other" if n % 5 == 4 else word for n, word in enumerate(words)),
        4: " ".join(words[:10] + ["well", "then"] + words[10:25] + words[28:]),
        5: " ".join(words[20:] + words[:20]),
        6: " ".join(long_item_words[1_500:1_530]),
        7: "what is the square root of nine",
    }
    clean_texts = {
        8: " ".join(words[5:12]),
        9: " ".join(sorted(words)),
        10: "what is the square root of it",
    }
    docs_df = make_documents_df(
        spark,
        [
            (n, surround_with_filler(text, n))
            for n, text in (leaked_texts | clean_texts).items()
        ],
    )
    items = [
        (100, " ".join(words)),
        (101, " ".join(long_item_words)),
        (102, "What is the square root of nine?"),
    ]
    leaks = find_leaks(docs_df, make_df(spark, ITEMS_SCHEMA, items)).toArrow()
    assert_rows(
        leaks.select(["doc_id", "item_id", "score"]),
        [
            (1, 100, 80),
            (2, 100, 80),
            (3, 100, 57),
            (4, 100, 69),
            (5, 100, 40),
            (6, 101, 60),
            (7, 102, 14),
        ],
    )
    assert rows(leaks)[0] == (1, 100, 80, 1.0, 150, 190)


def test_detects_frequent_item_and_ignores_shared_instructions(spark):
    instructions = generate_text("instructions", 20)
    items = [
        (n, f"{instructions} {generate_text(f'question {n}', 20)}") for n in range(40)
    ]
    inserted_texts = [items[7][1], instructions, ""]
    docs_df = make_documents_df(
        spark, [(n, surround_with_filler(inserted_texts[n % 3], n)) for n in range(150)]
    )
    leaks_df = find_leaks(docs_df, make_df(spark, ITEMS_SCHEMA, items))
    assert_rows(
        leaks_df.select("doc_id", "item_id", "similarity"),
        [(n, 7, 1.0) for n in range(0, 150, 3)],
    )


def test_detects_frequent_edited_copy_in_every_affected_document(spark):
    words = generate_text("item", 40).split()
    edited_text = " ".join(
        "other" if n % 5 == 4 else word for n, word in enumerate(words)
    )
    # Use five distinct surrounding contexts, each at several offsets across documents.
    texts = [
        (
            n,
            f"{generate_text(f'lead {n}', n % 4 * 64)} {surround_with_filler('' if n % 3 else edited_text, n % 5)}",
        )
        for n in range(150)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))]),
    )
    assert_rows(
        leaks_df.select("doc_id", "score", "start_word", "end_word"),
        [(n, 57, n % 4 * 64 + 150, n % 4 * 64 + 189) for n in range(0, 150, 3)],
    )


@pytest.mark.parametrize("n_variants", [32, 33])
def test_unseen_question_variant_matches_all_benchmark_variants(spark, n_variants):
    def make_variant(number):
        return f"{generate_text('opening', 20)} {number} {generate_text('ending', 19)}"

    items_df = make_df(
        spark, ITEMS_SCHEMA, [(n, make_variant(n)) for n in range(n_variants)]
    )
    texts = [
        (1, surround_with_filler(make_variant(999), 1)),
        (2, surround_with_filler(generate_text("opening", 7), 2)),
    ]
    leaks_df = find_leaks(make_documents_df(spark, texts), items_df)
    assert_rows(
        leaks_df.select("doc_id", "item_id", "score"),
        [(1, n, 77) for n in range(n_variants)],
    )


def test_document_matches_all_items_with_shared_prefix(spark):
    prefix = generate_text("opening", 64)
    items = [
        (n, f"{prefix} {generate_text(f'question {n}', 40)}") for n in (1, 2, 3, 3)
    ]
    docs_df = make_documents_df(
        spark, [(1, surround_with_filler(generate_text("opening", 30), 1))]
    )
    leaks_df = find_leaks(docs_df, make_df(spark, ITEMS_SCHEMA, items))
    assert_rows(
        leaks_df.select("doc_id", "item_id", "score"), [(1, n, 60) for n in (1, 2, 3)]
    )


def test_sample_document_flags_match_substring_search(spark, data_dir):
    docs, items = (
        read_corpus_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id, any(item.text in doc.text for item in items)) for doc in docs
    ]
    assert_rows(
        benchmark_contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_handles_edge_case_rows(spark):
    text_a = generate_text("one", 30)
    text_b = generate_text("other", 30)
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(2, text_a), (1, text_a), (None, text_b), (3, None), (4, ""), (5, "so it is")],
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "so it is"),
        (None, text_b),
        (4, f"{text_b} {text_a}"),
        (5, "clean"),
    ]
    texts += [(5, f"{generate_text(1, 100_000)} {text_a}")] * 2
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    assert_rows(
        flag_contaminated(docs_df, with_conflicting_columns(items_df)).select(
            "doc_id", "contaminated", "n_items", "item_id"
        ),
        [(n, False, 0, None) for n in (1, 2, 3, 5)]
        + [(None, True, 1, None), (4, True, 3, 1), (5, True, 2, 1), (5, True, 2, 1)],
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert_rows(clean_df.select("doc_id"), [(1,), (2,), (3,), (5,)])
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(1))])
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1))])
    assert rows(
        flag_contaminated(docs_df, items_df.limit(0)).select("contaminated")
    ) == [(False,)]
    assert rows(flag_contaminated(docs_df.limit(0), items_df)) == []
