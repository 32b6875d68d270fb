"""Connect 64-bit fingerprints within a Hamming distance, without emitting every matching pair.

Index entries and probes are grouped by bucket. Skewed buckets are split into a grid of cells, so
every probe is still compared with every entry while the number of each per task stays bounded.
Each task verifies its candidate pairs and emits only a spanning forest of the matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.batches import iter_batch_slices
from signalbox.llm.pigeonhole import (
    BITS,
    best_partition_count,
    count_balanced_probes,
    plan_search,
    to_unsigned,
)
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import materialise_to_parquet

CELL_ROWS = 2**12

_TILE_ROWS = 2**15
_COMPARISONS_PER_BATCH = 2**20


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges ``a, b`` spanning the connected components of the fingerprint match graph.

    Two fingerprints match if they differ in at most ``max_distance`` bits. ``fingerprints`` must be
    a materialised table of distinct, non-null ``fingerprint`` values. The number of bit partitions
    and the cell size affect only performance, never the connected components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints = fingerprints.count()
    n_partitions = n_partitions or best_partition_count(n_fingerprints, max_distance)
    plan = plan_search(fingerprints, max_distance, n_partitions)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_probe, bucket_fn in (
                (False, plan.index_entries),
                (True, plan.probes),
            ):
                for buckets, values in bucket_fn(to_unsigned(batch["fingerprint"])):
                    yield pa.record_batch(
                        {
                            "bucket": buckets.view(np.int64),
                            "fingerprint": values.view(np.int64),
                            "is_probe": np.full(len(buckets), is_probe),
                        }
                    )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, max_distance)

    bucketed_df = fingerprints.mapInArrow(
        assign_buckets, "bucket bigint, fingerprint bigint, is_probe boolean"
    )
    n_rows = n_fingerprints * (
        n_partitions + count_balanced_probes(max_distance, n_partitions)
    )
    return (
        _assign_grid_cells(bucketed_df, cell_rows)
        .withColumn("tile", F.pmod("cell", max(1, math.ceil(n_rows / _TILE_ROWS))))
        .groupBy("tile")
        .applyInArrow(verify_candidates, "a bigint, b bigint")
    )


def _assign_grid_cells(bucketed_df: DataFrame, cell_rows: int) -> DataFrame:
    """Split skewed buckets into grids, replicating probes along a row and entries down a column."""
    is_probe = F.col("is_probe")
    grids = (
        bucketed_df.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_probe) / cell_rows).alias("height"),
            F.ceil(F.count_if(~is_probe) / cell_rows).alias("width"),
        )
        .filter(F.greatest("height", "width") > 1)
    )

    def explode_grid_indices(size_column: str, is_salted: Column) -> Column:
        axis_size = F.greatest(size_column, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), axis_size))
        return F.explode(
            F.when(is_salted, salt).otherwise(F.sequence(F.lit(0), axis_size - 1))
        )

    return (
        skew_join(
            bucketed_df,
            materialise_to_parquet(grids, "crowded-buckets"),
            ["bucket"],
            "left",
        )
        .withColumn("row", explode_grid_indices("height", is_probe))
        .withColumn("column", explode_grid_indices("width", ~is_probe))
        .select(
            F.xxhash64("bucket", "row", "column").alias("cell"),
            "fingerprint",
            "is_probe",
        )
    )


def _build_spanning_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare probes with entries per cell and link each matched node to its component's root."""
    cells = tile["cell"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    values, nodes = np.unique(to_unsigned(tile["fingerprint"]), return_inverse=True)
    order = np.argsort(cells[~is_probe])
    entry_cells = cells[~is_probe][order]
    entries = nodes[~is_probe][order]
    probes = nodes[is_probe]
    starts = np.searchsorted(entry_cells, cells[is_probe], "left")
    counts = np.searchsorted(entry_cells, cells[is_probe], "right") - starts
    roots = np.arange(len(values))
    for batch_slice in iter_batch_slices(counts, _COMPARISONS_PER_BATCH):
        n = counts[batch_slice]
        left = probes[batch_slice].repeat(n)
        right = entries[
            np.arange(n.sum()) + (starts[batch_slice] - (np.cumsum(n) - n)).repeat(n)
        ]
        is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table(
        {"a": values[linked].view(np.int64), "b": values[roots[linked]].view(np.int64)}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each ``left``/``right`` pair and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
