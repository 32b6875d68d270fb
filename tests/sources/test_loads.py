"""Tests for incremental table loads with LoadStore."""

import pytest
from pyspark.sql import functions as F

from signalbox.sources import loads
from signalbox.sources.loads import FLAGGED, UNFLAGGED, LoadStore
from tests.building import make_df
from tests.comparing import assert_rows

SCHEMA = "key int, n bigint"


def sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_writes_become_visible_atomically_on_commit(spark, open_store):
    store = open_store()
    store.append("one", make_df(spark, SCHEMA, [(1, 1)]))
    store.replace("other", make_df(spark, SCHEMA, [(2, 2)]))
    assert open_store().live_folders() == []

    store.commit(1)
    assert open_store().has(1)
    assert_rows(open_store().read("one", SCHEMA), [(1, 1)])
    assert_rows(open_store().read("other", SCHEMA), [(2, 2)])


def test_merge_writes_only_deltas_until_compaction_threshold(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr(loads, "FOLDERS_PER_GENERATION", 3)
    store = open_store()

    def merge_and_read(load_no, changes):
        store.merge(
            "sums", make_df(spark, SCHEMA, changes), F.col("key") % 2, sum_by_key
        )
        store.commit(load_no)
        return store.read("sums", SCHEMA)

    first_snapshot_df = merge_and_read(1, [(1, 1), (2, 2), (3, 3)])
    second_snapshot_df = merge_and_read(2, [(1, 4), (1, 6), (5, 5)])
    new_files = set(second_snapshot_df.inputFiles()) - set(
        first_snapshot_df.inputFiles()
    )
    assert_rows(spark.read.parquet(*new_files).select("key", "n"), [(1, 10), (5, 5)])
    assert_rows(sum_by_key(second_snapshot_df), [(1, 11), (2, 2), (3, 3), (5, 5)])

    assert_rows(merge_and_read(3, [(3, 1)]), [(1, 11), (2, 2), (3, 4), (5, 5)])
    assert set(store.read("sums", SCHEMA, [0]).inputFiles()) <= set(
        first_snapshot_df.inputFiles()
    )
    assert_rows(first_snapshot_df, [(1, 1), (2, 2), (3, 3)])


def test_unpartitioned_merge_compacts_only_latest_loads(spark, open_store, monkeypatch):
    monkeypatch.setattr(loads, "FOLDERS_PER_GENERATION", 2)
    folders_by_load = []
    for i in range(4):
        store = open_store()
        store.merge(
            "sums", make_df(spark, SCHEMA, [(1, i), (None, 1)]), None, sum_by_key
        )
        store.commit(10 * i)
        folders_by_load.append(set(store.live_folders()))
    assert list(map(len, folders_by_load)) == [1, 1, 2, 2]
    assert folders_by_load[1] < folders_by_load[3]
    assert_rows(store.read("sums", SCHEMA), [(1, 1), (None, 2), (1, 5), (None, 2)])


def test_unpartitioned_merge_preserves_existing_partitioned_data(spark, open_store):
    store = open_store()
    for load_no, partition_expr in enumerate([F.col("key") % 2, None]):
        store.merge(
            "sums", make_df(spark, SCHEMA, [(1, 1), (2, 2)]), partition_expr, sum_by_key
        )
        store.commit(load_no)
    assert_rows(sum_by_key(store.read("sums", SCHEMA)), [(1, 2), (2, 4)])


def test_repeated_appends_are_compacted_without_data_loss(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr(loads, "FOLDERS_PER_GENERATION", 2)
    store, folder_counts = open_store(), []
    for load_no in range(5):
        store.append_flagged(
            "rows", make_df(spark, SCHEMA, [(load_no, 1)]), F.lit(True)
        )
        store.commit(load_no)
        folder_counts.append(len(open_store().live_folders()))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert_rows(
        open_store().read("rows", SCHEMA, [FLAGGED]), [(n, 1) for n in range(5)]
    )


def test_tracks_loads_committed_out_of_order(open_store):
    store = open_store()
    for load_no in (5, 6, 7, 1, 9, 2):
        store.commit(load_no)
    assert list(filter(open_store().has, range(12))) == [1, 2, 5, 6, 7, 9]


def test_flagged_and_unflagged_rows_can_be_read_separately(spark, open_store):
    store = open_store()
    store.append_flagged(
        "rows", make_df(spark, SCHEMA, [(1, 1), (2, 9), (3, None)]), F.col("n") > 5
    )
    store.commit(1)
    assert_rows(store.read("rows", SCHEMA, [FLAGGED]), [(2, 9)])
    assert_rows(store.read("rows", SCHEMA, [UNFLAGGED]), [(1, 1), (3, None)])


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, open_store, small_cluster_limits
):
    df = spark.range(20_000).select(F.sha1(F.col("id").cast("string")).alias("text"))
    write_result = open_store().append("rows", df, F.lit(-3))
    assert write_result.parts == {-3}
    assert len(write_result.rows.inputFiles()) > 1


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = LoadStore(spark, str(tmp_path))
    second_writer = LoadStore(spark, str(tmp_path))
    first_writer.commit(1)
    with pytest.raises(FileExistsError):
        second_writer.commit(2)
