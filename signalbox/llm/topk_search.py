"""Exact top-k search by inner product, with term-at-a-time accumulation.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of query and
candidate blocks (a tile) is processed in one task. The task builds an inverted index of its
candidates. For each query, it accumulates weighted postings into a dense score array and takes the
top k by partial selection. A final step merges the per-block results. Neither side is collected or
broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from signalbox.functions.evaluation import evaluate_once

# Sized so that a block's candidate scores fit in the CPU cache.
BLOCK_ROWS = 16_384

# A posting list covering at least this fraction of a block is faster to add as a dense array.
_DENSE_SHARE = 0.125
_MAX_TASKS = 100_000

_Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Convert ``vec_id, embedding`` to sparse integer vectors with weights ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    entries = F.transform(
        vector,
        lambda x, index: F.struct(
            index.alias("term"), F.floor(x * scale).alias("weight")
        ),
    )
    return (
        embeddings.filter(F.forall(vector, lambda x: F.abs(x) < math.inf))
        .select(
            "vec_id",
            F.filter(entries, lambda entry: entry.weight != 0).alias("entries"),
        )
        .selectExpr("vec_id", "entries.term AS terms", "entries.weight AS weights")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top candidates per query.

    Both inputs are sparse vectors: an integer ``vec_id``, distinct integer ``terms`` and their
    finite ``weights``. Ranks start at 1 and ties go to the smaller id. A candidate that shares no
    term with a query scores 0. Integer weights give exact integer scores, or raise an error if these
    could overflow 64 bits. With ``exclude_self``, candidates with the query's id are skipped.

    Rows with a null column or array element, a non-finite weight or mismatched array lengths are
    ignored. Duplicate candidates get consecutive ranks. Identical queries are deduplicated;
    different queries with the same id share one ranking. Either input may be arbitrarily skewed
    towards one id or row.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    weight_types = [
        df.schema["weights"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(data_type, IntegralType) for data_type in weight_types)
        else "double"
    )
    queries, candidates = _to_valid_sparse_rows(
        queries, numeric_type
    ).distinct(), _to_valid_sparse_rows(candidates, numeric_type)

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = {"candidate": max(1, math.ceil(candidates.count() / block_rows))}
    candidates = _cap_duplicates(candidates, k)
    n_blocks["query"] = math.ceil(
        max(queries.count() / block_rows, parallelism / n_blocks["candidate"])
    )
    # Tiles are small but compute-heavy, so Spark must not choose the task count by data size.
    n_tasks = min(2 * math.prod(n_blocks.values()), _MAX_TASKS)

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.withColumn(
                side, F.pmod(F.xxhash64(*df.columns), n_blocks[side]).cast("int")
            )
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_side] - 1))),
            )
            .repartition(n_tasks, "query", "candidate")
            .groupBy("query", "candidate")
        )

    def search_tile(asked: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(asked, block.sort_by("vec_id"), k, exclude_self)

    tiles = group_by_tile(queries, "query", "candidate").cogroup(
        group_by_tile(candidates, "candidate", "query")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {numeric_type}"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _to_valid_sparse_rows(df: DataFrame, numeric_type: str) -> DataFrame:
    column_types = {
        "vec_id": "bigint",
        "terms": "array<bigint>",
        "weights": f"array<{numeric_type}>",
    }
    cast_cols = (
        evaluate_once(F.col(name).cast(data_type)).alias(name)
        for name, data_type in column_types.items()
    )
    return df.select(*cast_cols).filter(
        F.isnotnull("vec_id")
        & (F.array_size("terms") == F.array_size("weights"))
        & F.forall("terms", F.isnotnull)
        & F.forall("weights", lambda weight: F.abs(weight.cast("double")) < math.inf)
    )


def _cap_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row, since no more can appear in a top-k ranking."""
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    counts = candidates.groupBy(*candidates.columns).count()
    return counts.withColumn("copy", copies).select(*candidates.columns)


def _search_block(
    asked: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` candidates for each query in ``asked``. ``block`` must be sorted by id."""
    ids = block["vec_id"].to_numpy()
    scores = np.zeros(len(ids), _score_type(asked, block))
    postings = _build_inverted_index(block, scores.dtype)
    query_ids = [ids[:0]]
    top_ids = [ids[:0]]
    top_scores = [scores[:0]]
    for query_id, terms, weights in _iter_rows(asked):
        scores[:] = 0
        for term, weight in zip(terms, weights):
            if term in postings:
                rows, row_weights = postings[term]
                scores[rows] += weight * row_weights
        eligible = (
            np.flatnonzero(ids != query_id) if exclude_self else np.arange(len(ids))
        )
        top_indices = eligible[_top_k_indices(scores[eligible], k)]
        query_ids.append(np.full(len(top_indices), query_id))
        top_ids.append(ids[top_indices])
        top_scores.append(scores[top_indices])
    return pa.table(
        {
            "query_id": np.concatenate(query_ids),
            "vec_id": np.concatenate(top_ids),
            "score": pa.array(
                np.concatenate(top_scores), block["weights"].type.value_type
            ),
        }
    )


def _iter_rows(table: pa.Table) -> Iterator[tuple]:
    for row in zip(table["vec_id"], table["terms"], table["weights"]):
        yield tuple(value.as_py() for value in row)


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _row_indices(table: pa.Table) -> np.ndarray:
    lengths = table["terms"].combine_chunks().value_lengths().to_numpy()
    return np.repeat(np.arange(len(table)), lengths)


def _score_type(asked: pa.Table, block: pa.Table) -> type:
    """Return the narrowest dtype that fits every partial sum, using the Cauchy-Schwarz bound."""
    if pa.types.is_floating(block["weights"].type.value_type):
        return np.float64
    bound = 1.0
    for table in (asked, block):
        squared_norms = np.bincount(
            _row_indices(table), _flatten_column(table, "weights").astype(float) ** 2
        )
        bound *= math.sqrt(squared_norms.max(initial=1))
    if bound >= 2**63:
        raise OverflowError(
            "scores could exceed 64 bits; use smaller or floating-point weights"
        )
    return np.int32 if bound < 2**30 else np.int64


def _build_inverted_index(block: pa.Table, dtype: np.dtype) -> _Postings:
    """Map each term to its posting list of row indices and weights."""
    terms = _flatten_column(block, "terms")
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    rows_by_term = np.split(_row_indices(block)[order], starts[1:])
    weights_by_term = np.split(
        _flatten_column(block, "weights")[order].astype(dtype), starts[1:]
    )
    postings = {}
    for term, rows, weights in zip(
        unique_terms.tolist(), rows_by_term, weights_by_term
    ):
        if len(rows) < _DENSE_SHARE * len(block):
            postings[term] = rows, weights
        else:
            dense_weights = np.zeros(len(block), dtype)
            dense_weights[rows] = weights
            postings[term] = slice(None), dense_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )
