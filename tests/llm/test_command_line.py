"""Tests for the corpus query CLI and for running tasks without the package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from signalbox.llm.__main__ import main
from signalbox.llm.html_text import extract_page_text
from signalbox.llm.tables import read_corpus_table


def test_saves_full_result_of_named_query(spark, data_dir, tmp_path, capsys):
    main(["page_texts", "--tables", data_dir, "--save-to", str(tmp_path / "texts")])
    assert "title" in capsys.readouterr().out
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert output_df.count() == read_corpus_table(spark, data_dir, "pages").count()


@pytest.mark.parametrize(
    "name, source, key, column",
    [
        ("toxicity_ratings", "documents", "doc_id", "p_toxic"),
        ("chat_tokens", "conversations", "conv_id", "loss_mask"),
    ],
)
def test_query_writes_one_row_per_key(
    spark, data_dir, tmp_path, name, source, key, column
):
    main([name, "--tables", data_dir, "--save-to", str(tmp_path / name)])
    output_keys_df = (
        spark.read.parquet(str(tmp_path / name)).dropna(subset=column).select(key)
    )
    source_keys_df = read_corpus_table(spark, data_dir, source).select(key).distinct()
    assert sorted(output_keys_df.collect()) == sorted(source_keys_df.collect())


def test_pickled_task_runs_without_package_installed():
    worker_script = (
        "import pickle, sys; sys.modules['signalbox'] = None; "
        "print(pickle.load(sys.stdin.buffer)('<li>works')[1])"
    )
    pickled_task = cloudpickle.dumps(extract_page_text)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task
        )
        == b"- works\n"
    )
