"""Tests for storing intermediate results in the cluster's shared directory."""

from types import SimpleNamespace

import pytest

from signalbox.sources import workspace
from tests.comparing import assert_rows


def test_checkpoints_and_materialised_tables_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = spark.range(5)
    assert_rows(workspace.checkpoint_rows(df), df)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()

    materialised_df = workspace.materialise_to_parquet(df, "numbers")
    assert_rows(materialised_df, df)
    assert all(checkpoint_dir in path for path in materialised_df.inputFiles())


def test_new_folder_returns_unique_paths(spark):
    assert workspace.new_folder(spark, "job") != workspace.new_folder(spark, "job")


def test_cluster_without_checkpoint_dir_raises():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
