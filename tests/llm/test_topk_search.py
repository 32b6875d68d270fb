"""Exact top-k search, checked against brute-force and SQL reference implementations."""

import math
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalbox.llm import topk_search
from signalbox.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from signalbox.llm.topk_search import top_k
from tests.building import make_arrow_table, make_df
from tests.comparing import assert_rows, get_final_plan, rows
from tests.llm.corpus import with_conflicting_columns

SPARSE_SCHEMA_TEMPLATE = "vec_id bigint, terms array<int>, weights array<{}>"


def assert_matches_sql(spark, input_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{input_dir}/embeddings.parquet'")
    assert_rows(
        nearest_vectors(spark, str(input_dir)),
        pa.table(connection.sql(NEAREST_VECTORS_SQL).arrow()),
    )


@pytest.mark.parametrize(
    "kind, unit", [("int", 1), ("bigint", 10**6), ("double", 0.25)]
)
def test_block_search_matches_brute_force(spark, kind, unit):
    rng = random.Random(3)
    vectors = {
        vec_id: {
            int(rng.paretovariate(0.7)) % 50: rng.randint(-2, 3) * unit
            for _ in range(vec_id % 6)
        }
        for vec_id in range(120)
    }
    expected = []
    for query_id in range(0, 120, 2):
        scored = sorted(
            (
                -sum(
                    (w * candidate.get(t, 0) for t, w in vectors[query_id].items()),
                    0 * unit,
                ),
                vec_id,
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:7])
        ]
    vectors_df = make_df(
        spark,
        SPARSE_SCHEMA_TEMPLATE.format(kind),
        [(n, list(v), list(v.values())) for n, v in vectors.items()],
    )
    vectors_df = with_conflicting_columns(vectors_df)
    result = top_k(vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=7, block_rows=40)
    assert_rows(result, expected)
    assert "Join" not in get_final_plan(result)


def test_matches_sql_on_sample_embeddings(spark, data_dir):
    assert_matches_sql(spark, data_dir)


@pytest.mark.parametrize("count", [0, 1, 12])
def test_matches_sql_on_edge_case_embeddings(spark, tmp_path, count):
    vectors = [
        (0, [0.5, -0.001]),
        (20, []),
        (-40, [0.1, 0.2, 0.3]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
    ]
    vectors += [
        (2, [0.5, 1.0]),
        (None, [1.0, 1.0]),
        (60, None),
        (80, [0.5, None]),
        (3, [math.nan, 1.0]),
    ]
    vectors += [(100, [-math.inf, 1.0]), (4, [0.01] * 5_000)]
    embeddings = make_arrow_table(
        "vec_id bigint, embedding array<float>", vectors[:count]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    assert_matches_sql(spark, tmp_path)


def test_deduplicates_queries_and_can_include_self_matches(spark):
    queries = make_df(
        spark,
        SPARSE_SCHEMA_TEMPLATE.format("int"),
        [(1, [7], [2])] * 2 + [(2, None, None)],
    )
    candidates = make_df(
        spark, SPARSE_SCHEMA_TEMPLATE.format("int"), [(1, [7], [2]), (5, [8], [9])]
    )
    assert rows(top_k(queries, candidates, 3, exclude_self=False)) == [
        (1, 1, 1, 4),
        (1, 2, 5, 0),
    ]


def test_block_size_is_bounded_with_hot_ids_and_duplicate_rows(spark, monkeypatch):
    search_block = topk_search._search_block

    def search_with_size_check(query_block, candidate_block, *args):
        assert max(len(query_block), len(candidate_block)) < 200
        return search_block(query_block, candidate_block, *args)

    monkeypatch.setattr(topk_search, "_search_block", search_with_size_check)
    hot_id_rows = [(1, [0], [weight]) for weight in range(500)]
    candidates = hot_id_rows + [(2, [0], [498])] * 500 + [(3, [0], [600])] * 2
    queries = [(0, [0], [1])] + [(9, [term], [1]) for term in range(1, 500)]
    input_dfs = (
        make_df(spark, SPARSE_SCHEMA_TEMPLATE.format("int"), vectors)
        for vectors in (queries, candidates)
    )
    top_matches = [(3, 600), (3, 600), (1, 499), (1, 498), (2, 498), (2, 498)]
    assert_rows(
        top_k(*input_dfs, k=6, block_rows=100),
        [(0, n + 1, *match) for n, match in enumerate(top_matches)]
        + [(9, n + 1, 1, 0) for n in range(6)],
    )


def test_duplicate_candidates_can_fill_all_k_results(spark):
    vectors = [(0, [0], [1]), (1, [0], [2])] + [(2, [0], [3])] * 9
    vectors_df = make_df(spark, SPARSE_SCHEMA_TEMPLATE.format("int"), vectors)
    assert_rows(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 3),
        [(0, n, 2, 3) for n in (1, 2, 3)],
    )


def test_ignores_malformed_sparse_rows(spark):
    vectors = [(1, [0], [2.0]), (2, [0], [3.0]), (3, [0], [None]), (4, [None], [1.0])]
    vectors += [(5, [0], [math.nan]), (6, [0], [-math.inf]), (7, [0, 1], [9.0])]
    vectors_df = make_df(spark, SPARSE_SCHEMA_TEMPLATE.format("double"), vectors)
    assert_rows(top_k(vectors_df, vectors_df, 3), [(1, 1, 2, 6.0), (2, 1, 1, 6.0)])


def test_raises_on_potential_score_overflow(spark):
    vectors_df = make_df(
        spark,
        SPARSE_SCHEMA_TEMPLATE.format("bigint"),
        [(1, [0], [2**40]), (2, [0], [2**40])],
    )
    with pytest.raises(Exception, match="could exceed 64 bits"):
        top_k(vectors_df, vectors_df, 1).collect()
