"""Mixing sources to target weights."""

import re
from collections import Counter

import pytest

from signalbox.llm.mixing import plan_mix
from signalbox.llm.queries import assign_round_robin_weights
from tests.building import make_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return make_documents_df(
        spark, [(n, generate_text(n, 10)) for n in range(len(sources))], sources
    )


def sum_taken_by_source(report):
    return report.groupBy("source", "target").sum("taken")


def test_redistributes_excess_weight_until_no_source_exceeds_cap(spark, written_plans):
    docs = make_corpus(spark, {"tiny": 2, "small": 10, "large": 44, None: 44})
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("tiny", 10), ("small", 4), ("large", 3), (None, 1)]
    )
    # With a 1,000-word budget, "tiny" is capped immediately and "small" only after redistribution.
    assert_rows(
        sum_taken_by_source(plan_mix(docs, weights).report()),
        [
            ("tiny", 60.0, 60),
            ("small", 300.0, 300),
            ("large", 480.0, 480),
            (None, 160.0, 160),
        ],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_mix_is_deterministic_and_within_half_a_document_of_targets(spark, settings):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 1 + n * 7 % 40)) for n in range(400)], "aaaaabc"
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 2), ("b", 1), ("c", 1)])
    report = plan_mix(docs, weights).report()
    assert all(
        abs(taken - target) <= 20
        for _, target, taken in rows(sum_taken_by_source(report))
    )
    assert {row.repeats for row in report.where("source = 'b'").collect()} == {1, 2}

    settings({"spark.sql.shuffle.partitions": "3"})
    assert rows(plan_mix(docs.repartition(5), weights).report()) == rows(report)
    assert rows(plan_mix(docs, weights, seed=1).report()) != rows(report)


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    texts = [
        (1, None),
        (2, " \t\n"),
        (3, "a\xa0b\x0bc"),
        (3, "a\xa0b\x0bc"),
        (None, "w " * 200_000),
    ]
    edge_case_rows = [(doc_id, text, None, "odd", None) for doc_id, text in texts]
    other_rows = [(7, "unwanted", "en", "unweighted", 8), (8, "", "en", "wordless", 0)]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, edge_case_rows + other_rows))
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("odd", 1), ("wordless", 1), ("absent", 1)]
    )
    mix = plan_mix(docs, weights, share=10, max_epochs=2)
    sizes = [(1, 0), (2, 0), (3, 2), (3, 2), (None, 200_000)]
    assert_rows(
        mix.report().select("doc_id", "size", "source_size", "target", "taken"),
        [(doc_id, size, 200_004, 400_008.0, 2 * size) for doc_id, size in sizes]
        + [(7, 1, 1, 0.0, 0), (8, 0, 0, 0.0, 0)],
    )
    epochs = Counter(rows(mix.rows().select("doc_id", "epoch")))
    assert epochs == Counter((doc_id, epoch) for doc_id, _ in sizes for epoch in (0, 1))
    assert_conflicting_columns_preserved(mix.rows())


def test_empty_corpus_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    mix = plan_mix(docs, assign_round_robin_weights(docs))
    assert rows(mix.report()) == rows(mix.rows()) == []


def test_assigns_round_robin_weights_in_code_point_order(spark):
    sources = ["B", "a", "src10", "src2", "\uff5e", "😀", None]
    docs = make_corpus(spark, dict.fromkeys(reversed(sources), 2))
    assert_rows(
        assign_round_robin_weights(docs), list(zip(sources, [5, 2, 1, 5, 2, 1, 5]))
    )


def test_rejects_invalid_max_epochs(spark):
    with pytest.raises(ValueError):
        plan_mix(
            make_documents_df(spark, []),
            make_df(spark, WEIGHTS_SCHEMA, []),
            max_epochs=0,
        )
