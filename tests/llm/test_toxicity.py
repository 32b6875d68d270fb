"""Tests for the toxicity classifier chain. Made-up words stand in for abusive terms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.llm.tables import read_corpus_table
from signalbox.llm.toxicity import CategoryModelFitter, fit_toxicity, word_features
from tests.building import make_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def make_labelled_example(number):
    """Return an ID, text and labels. Text with both an insult and a threat is labelled severe."""
    insult, threat = number % 3 == 0, number % 4 == 0
    text = (
        generate_text(number, 30)
        + f" Zxqv{'aeiou'[number % 5]}" * insult
        + " grrkh" * threat
    )
    return number, text, int(insult), int(threat), int(insult and threat)


@pytest.fixture(scope="module")
def chain(spark):
    examples = list(map(make_labelled_example, range(360)))
    labels = make_df(
        spark, LABELS_SCHEMA, [(number, *flags) for number, _, *flags in examples]
    )
    return fit_toxicity(
        make_documents_df(spark, [example[:2] for example in examples]),
        labels,
        CATEGORIES,
    )


def test_predicts_all_categories_on_unseen_texts(spark, chain):
    examples = list(map(make_labelled_example, range(400, 460)))
    scored = chain.score(
        make_documents_df(spark, [example[:2] for example in examples])
    )
    prediction_cols = (F.round(f"p_{name}").cast("int") for name in CATEGORIES)
    expected = [(number, *flags, any(flags)) for number, _, *flags in examples]
    assert_rows(scored.select("doc_id", *prediction_cols, "is_toxic"), expected)


def test_each_classifier_has_one_weight_per_previous_category(chain):
    assert [
        len(model.weights) - len(model.columns) for model in chain.links.values()
    ] == [0, 1, 2]


def test_classifier_uses_previous_probabilities_when_words_are_uninformative():
    target = np.arange(200) % 2 == 0
    features = word_features(["same words"] * 200)
    previous_probs = np.where(target, 0.9, 0.1)[:, None]
    model = CategoryModelFitter(
        features, previous_probs, target, max_features=10, lasso=1
    ).fit(np.ones(200, bool))
    assert np.allclose(model.predict(features, previous_probs), target, atol=0.05)


def test_out_of_fold_probabilities_do_not_leak_labels():
    features = word_features([f"{n}x" for n in range(200)])
    target = np.random.default_rng(1).random(200) < 0.5
    previous_probs = np.zeros((200, 0))
    fitter = CategoryModelFitter(
        features, previous_probs, target, max_features=999, lasso=0.01
    )
    in_sample_probs = fitter.fit(np.ones(200, bool)).predict(features, previous_probs)
    assert np.mean((in_sample_probs > 0.5) == target) == 1
    assert np.mean((fitter.out_of_fold(np.arange(200) % 4) > 0.5) == target) < 0.65


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 4 > 0
    scored = fit_toxicity(docs, labels.filter(is_train), ["toxic"]).score(docs)
    by_label = scored.join(labels.filter(~is_train), "doc_id").groupBy("toxic")
    positive_rates = dict(by_label.agg(F.avg(F.col("is_toxic").cast("int"))).collect())
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.7


def test_handles_edge_case_rows(spark, chain):
    long_text = " ".join([generate_text(1, 30)] * 3_000)
    texts = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "zxqvy zxqva"),
        (4, long_text),
        (5, f"{long_text} grrkh grrkh"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, [*texts, texts[-1]]))
    scored = chain.score(docs.withColumn("toxicity", F.lit("old")))
    assert_rows(scored.filter("is_toxic").select("doc_id"), [(None,), (5,), (5,)])
    assert_rows(scored.filter("doc_id < 4").select("toxicity"), [(0.0,)] * 3)
    assert_conflicting_columns_preserved(scored)
    assert rows(chain.score(make_documents_df(spark, []))) == []


def test_predicts_non_toxic_without_training_labels(spark):
    docs = make_documents_df(spark, [(1, "grrkh")])
    scored = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, []), CATEGORIES).score(
        docs
    )
    assert rows(scored.select("toxicity", "is_toxic")) == [(0.0, False)]
