"""Tests for language identification. The languages are synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

from signalbox.llm import language_id
from signalbox.llm.language_id import fit_language_model
from signalbox.llm.queries import document_languages
from signalbox.llm.tables import read_corpus_table
from tests.building import make_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"

# The "south" language is written in two scripts, Latin and Cyrillic.
LANGUAGE_SYLLABLES = [
    ("north", "sk ja rn ve ok ull ter".split()),
    ("south", "ma ri no la te chi zu".split()),
    ("south", "ма ри но ла те чи зу".split()),
]


def generate_language_text(variant_index, seed, n_words=40):
    return generate_text(seed, n_words, LANGUAGE_SYLLABLES[variant_index][1])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (LANGUAGE_SYLLABLES[n % 3][0], generate_language_text(n % 3, n))
        for n in range(150)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("north", None),
        ("digits", "123"),
        *[examples[0]] * 200,
    ]
    labelled_df = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, examples + edge_cases)
    )
    return fit_language_model(labelled_df, centroids_per_language=2, max_examples=40)


def test_fits_centroid_for_each_script_of_a_language(spark, model):
    assert model.languages == ["north", "north", "south", "south"]
    docs_df = make_documents_df(
        spark,
        [(n, generate_language_text(n % 3, n, 200).upper()) for n in range(300, 330)],
    )
    predictions = model.identify(docs_df).collect()
    assert all(
        row.detected_lang == LANGUAGE_SYLLABLES[row.doc_id % 3][0]
        for row in predictions
    )
    # A single shared centroid could not exceed a cosine similarity of 0.71 with both scripts.
    assert min(row.score for row in predictions if row.detected_lang == "south") > 0.9


def test_rejects_unknown_languages_but_accepts_short_texts(spark, model):
    unknown_lang_text = generate_text(1, 200, "pf wy xo qua dhe ib".split())
    docs_df = make_documents_df(
        spark, [(1, unknown_lang_text), (2, "καλημέρα κόσμε"), (3, "chila")]
    )
    predictions_df = model.identify(docs_df).select(
        "doc_id", "detected_lang", "rejected", F.col("nearest_lang") != "und"
    )
    assert_rows(
        predictions_df,
        [(1, "und", True, True), (2, "und", True, True), (3, "south", False, True)],
    )


def test_handles_edge_case_rows(spark, model):
    mostly_south_text = (
        f"{generate_language_text(0, 1, 20)} {generate_language_text(1, 2, 100_000)}"
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (None, mostly_south_text),
        (4, "skjarn"),
        (4, "skjarn"),
    ]
    predictions_df = model.identify(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert_rows(
        predictions_df.select("doc_id", "nearest_lang", F.col("score") > 0),
        [(n, "und", False) for n in (1, 2, 3)]
        + [(None, "south", True)]
        + [(4, "north", True)] * 2,
    )
    assert rows(model.identify(make_documents_df(spark, []))) == []


def test_model_fitted_on_empty_data_predicts_undetermined(spark):
    predictions_df = fit_language_model(make_df(spark, LABELLED_SCHEMA, [])).identify(
        make_documents_df(spark, [(1, "word")])
    )
    assert rows(predictions_df.select("nearest_lang", "score", "rejected")) == [
        ("und", 0.0, True)
    ]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_CENTROIDS", 4)
    with pytest.raises(ValueError, match="at most 1 languages"):
        fit_language_model(make_df(spark, LABELLED_SCHEMA, [("a", "a"), ("b", "b")]))


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == sorted(
        held_out_ids
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in predictions)
    n_correct = sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    )
    assert n_correct / len(held_out_ids) > 0.98
