"""Tests for the ordinal quality model, using held-out documents and data from a known model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.llm.examples import fit_on_sample
from signalbox.llm.quality import (
    fit_cumulative_link,
    fit_quality_model,
    extract_quality_features,
)
from signalbox.llm.queries import quality_ratings
from signalbox.llm.tables import read_corpus_table
from tests.building import make_df
from tests.comparing import assert_rows, get_final_plan, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import to_sparse_rows

RATINGS_SCHEMA = "doc_id bigint, grade int"
GRADES = (1, 2, 3, 5)


def generate_graded_text(doc_id):
    """Generate text where lower grades have more uppercase words ending in "!!"."""
    words = generate_text(doc_id).split()
    n_uppercase = 60 - 20 * (doc_id % 4)
    return " ".join(
        [f"{word.upper()}!!" for word in words[:n_uppercase]] + words[n_uppercase:]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, [(n, generate_graded_text(n)) for n in range(200)])
    return fit_quality_model(
        docs, make_df(spark, RATINGS_SCHEMA, [(n, GRADES[n % 4]) for n in range(200)])
    )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.0]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(to_sparse_rows(features), levels, ridge=0)
    assert np.allclose(fitted, [weights, thresholds], atol=0.07)


def test_features_are_independent_of_other_texts_in_batch():
    long_text = f"a {'x' * 200_000} {generate_text(1, 60_000)}"
    single = extract_quality_features([long_text])
    batched = extract_quality_features([generate_text(2, 9_000), long_text, "z"])
    assert np.array_equal(single.columns, batched.columns[batched.rows == 1])
    assert np.array_equal(single.values, batched.values[batched.rows == 1])


def test_grades_unseen_texts_with_monotonic_tail_probabilities(spark, model):
    docs = make_documents_df(
        spark, [(n, generate_graded_text(n)) for n in range(200, 280)]
    )
    lenient, strict = (
        model.rate(docs, min_grade).orderBy("doc_id").collect() for min_grade in (2, 4)
    )
    assert (
        np.mean([abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in lenient])
        < 0.25
    )
    assert all(
        a.tail_probability >= b.tail_probability for a, b in zip(lenient, strict)
    )
    assert [row.keep for row in lenient] == [False, True, True, True] * 20
    assert [row.keep for row in strict] == [False, False, False, True] * 20


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 3 > 0
    fitted = fit_quality_model(
        docs, labels.filter(is_train).withColumnRenamed("quality", "grade")
    )
    predictions = fitted.rate(docs, min_grade=1).join(
        labels.filter(~is_train), "doc_id"
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.98


def test_query_rates_all_documents_with_single_udf(spark, data_dir):
    ratings = quality_ratings(spark, data_dir)
    assert get_final_plan(ratings).count("rating(") == 1
    assert ratings.count() == read_corpus_table(spark, data_dir, "documents").count()


def test_handles_edge_case_rows(spark, model):
    text_with_spam_suffix = f"{generate_text(1, 1_000)} {'BUY!! ' * 100_000}"
    texts = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (None, generate_text(1)),
        (4, generate_text(2)),
        (4, generate_text(2)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, (5, generate_text(3, 100_000)), (6, text_with_spam_suffix)]
        )
    )
    rated = model.rate(docs.withColumn("keep", F.lit("old")), min_grade=3).filter(
        "doc_id < 4"
    )
    assert_rows(
        rated.select("expected_grade", "tail_probability", "keep"),
        [(None, 0.0, False)] * 3,
    )
    assert_rows(
        model.select(docs, min_grade=3).select("doc_id"), [(None,), (4,), (4,), (5,)]
    )
    assert_conflicting_columns_preserved(model.select(docs, min_grade=3))
    assert rows(model.rate(make_documents_df(spark, []), min_grade=3)) == []


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (None, 1.0)), ([(1, 0)], (0.0, 0.0)), ([(1, 4)], (4.0, 1.0))],
)
def test_handles_fewer_than_two_grades(spark, ratings, expected):
    docs = make_documents_df(spark, [(1, "text")])
    rated = fit_quality_model(docs, make_df(spark, RATINGS_SCHEMA, ratings)).rate(
        docs, min_grade=1
    )
    assert rows(rated.select("expected_grade", "tail_probability")) == [expected]


def test_sample_is_bounded_deduplicated_and_excludes_incomplete_rows(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (None, "c"), (3, "d"), (4, "")]
    )
    ratings = make_df(
        spark,
        RATINGS_SCHEMA,
        [(1, 1), (1, 2), (2, 5), (None, 5), (3, None), (4, 0), (9, 5)],
    )

    def sample_grades(ratings_df, max_examples):
        def get_sorted_labels(examples):
            return sorted(examples.labels[:, 0])

        return fit_on_sample(
            docs,
            ratings_df,
            ["grade"],
            extract_quality_features,
            get_sorted_labels,
            max_examples,
        )

    assert sample_grades(ratings, 10) == [0, 2]
    assert len(sample_grades(ratings.filter("doc_id != 2"), 1)) == 1
