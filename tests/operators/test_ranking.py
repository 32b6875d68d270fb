"""Top values and frequency indexes."""

import random

import pytest
from pyspark.ml.feature import StringIndexer

from signalbox.operators import ranking
from tests.building import column, make_df
from tests.comparing import assert_rows

JOBS = ["Engineer"] * 4 + ["Scientist", "Doctor"] * 2 + ["Cook"] + [None] * 5


@pytest.mark.parametrize(
    "n, kept",
    [(0, []), (1, ["Engineer"]), (2, ["Engineer", "Doctor"]), (20_000, JOBS[:9])],
)
def test_replaces_values_outside_top_n_with_other(spark, n, kept):
    df = make_df(spark, "id int, job string", enumerate(JOBS))
    labelled = ranking.keep_top_values(df, "job", n)
    assert_rows(
        labelled, [(i, job if job in kept else "Other") for i, job in enumerate(JOBS)]
    )


def test_ranks_top_values_by_weight_column(spark):
    df = make_df(spark, "job string, n int", [("a", 1), ("a", 1), ("b", 3)])
    labelled = ranking.keep_top_values(df, "job", 1, weight="n", other="-")
    assert_rows(labelled, [("-", 1), ("-", 1), ("b", 3)])


def test_frequency_index_matches_string_indexer(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ranking, "MAX_BROADCAST_VALUES", 5)
    rng = random.Random(2)
    pairs = [
        (str(int(rng.paretovariate(0.5))), str(rng.randrange(90))) for _ in range(1_000)
    ]
    df = make_df(spark, "a string, b string", pairs)

    lookup_df = ranking.frequency_index(df, ["a", "b"])
    indexed = ranking.with_index(ranking.with_index(df, lookup_df, "a"), lookup_df, "b")

    indexer = StringIndexer(inputCols=["a", "b"], outputCols=["a_index", "b_index"])
    assert_rows(indexed, indexer.fit(df).transform(df))


def test_null_and_unseen_values_have_no_index(spark):
    lookup_df = ranking.frequency_index(
        column(spark, "id string", ["7", "007", None]), ["id"]
    )
    indexed = ranking.with_index(
        column(spark, "id string", ["7", "8", None]), lookup_df, "id"
    )
    assert_rows(indexed, [("7", 1), ("8", None), (None, None)])
