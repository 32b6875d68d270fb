"""Stage-by-stage tests of the corpus pipeline, using sample documents with injected test cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from signalbox.llm import stage_results
from signalbox.llm.tables import read_corpus_table
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

CLEAN, LONG, JUNK, NULL, EMPTY, COPY, QUOTING, NEAR_COPY, LEAK, REPEATED = range(
    10**6, 10**6 + 10
)


def make_injected_texts(docs, labels, benchmark):
    """Build test texts from the corpus vocabulary, each targeting one stage."""
    clean_docs = docs.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id").filter(
        "lang = 'en'"
    )
    words = " ".join(
        row.text for row in clean_docs.orderBy("doc_id").collect()
    ).split()[::-1]
    lines = [" ".join(words[start : start + 80]) for start in range(0, 480, 80)]
    long_text = " ".join(words[480:30_000])
    return [
        (CLEAN, lines[0]),
        (LONG, long_text),
        (JUNK, " ".join(f"{word.upper()}!!" for word in words[:80])),
        (NULL, None),
        (EMPTY, ""),
        (COPY, lines[0]),
        (QUOTING, f"{lines[1]}\n{lines[0]}"),
        (NEAR_COPY, f"{long_text} the"),
        (LEAK, f"{lines[2]} {' '.join(benchmark.first().text.split())} {lines[3]}"),
        (REPEATED, lines[4]),
        (REPEATED, lines[4]),
        (None, lines[5]),
    ]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Write the pipeline's input tables to a temporary directory and return its path."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        name: read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    injected_docs = make_df(
        spark,
        SCHEMA,
        [(*row, None, None, None) for row in make_injected_texts(*tables.values())],
    )
    tables["documents"] = with_conflicting_columns(
        tables["documents"].union(injected_docs)
    )
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the pipeline and return its input and each stage's output."""
    return corpus_pipeline.run_stages(spark, folder, f"{folder}/work")


def collect_injected_ids(docs):
    return sorted(
        row.doc_id
        for row in docs.filter(F.col("doc_id") >= CLEAN).select("doc_id").collect()
    )


def test_each_stage_removes_only_its_target_documents(results):
    expected = collect_injected_ids(results["input"])
    removed_ids_by_stage = {
        "quality": [JUNK, NULL, EMPTY],
        "line_dedup": [COPY],
        "near_dedup": [NEAR_COPY, REPEATED],
        "decontamination": [LEAK],
    }
    for stage, removed_ids in removed_ids_by_stage.items():
        for doc_id in removed_ids:
            expected.remove(doc_id)
        assert collect_injected_ids(results[stage]) == expected, stage
        assert results[stage].filter("doc_id IS NULL").count() == 1
        assert results[stage].dtypes == results["input"].dtypes


def test_line_dedup_updates_n_chars(results):
    before, after = (
        results[name].filter(F.col("doc_id") == QUOTING).first()
        for name in ("input", "line_dedup")
    )
    assert after.text == before.text.split("\n")[0] and after.n_chars == len(after.text)


def test_mixing_resamples_documents_and_preserves_word_count(results):
    def count_words(docs):
        return docs.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]

    mixed = results["mixing"]
    clean = results["decontamination"]
    assert count_words(mixed) == pytest.approx(count_words(clean), rel=0.05)
    assert {row.epoch for row in mixed.select("epoch").collect()} == {0, 1, 2}
    assert mixed.filter("epoch = 0").count() < clean.count()
    assert_conflicting_columns_preserved(mixed)


def test_rerun_skips_completed_stages(spark, folder, results, monkeypatch):
    stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "new_folder", lambda *_: f"{folder}/work")
    mix = corpus_pipeline.run(spark, folder)
    assert sorted(mix.inputFiles()) == sorted(results["mixing"].inputFiles())


def test_stage_reruns_after_interruption_or_input_change(spark, tmp_path, stop_at):
    def materialise_and_count(input_path, n_rows):
        path = stage_results.materialise_stage(
            spark, str(tmp_path), input_path, lambda: spark.range(n_rows)
        )
        return spark.read.parquet(path).count()

    with stop_at(stage_results, "publish_small_text"):
        materialise_and_count("one", 1)
    assert [
        materialise_and_count("one", 2),
        materialise_and_count("one", 3),
        materialise_and_count("other", 4),
    ] == [2, 2, 4]


def test_funnel_counts_by_stage_and_source(spark):
    docs = make_df(
        spark,
        "source string, n_chars bigint",
        [("a", 5), ("a", 9), ("b", None), (None, 7)],
    )
    assert_rows(
        stage_results.funnel({"input": docs, "long": docs.filter("n_chars > 5")}),
        [(0, "input", "a", 2, 14), (0, "input", "b", 1, 0), (0, "input", None, 1, 7)]
        + [(1, "long", "a", 1, 9), (1, "long", None, 1, 7)],
    )


def test_cli_handles_empty_tables(spark, data_dir, tmp_path, monkeypatch):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, data_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    args = [str(tmp_path), f"{tmp_path}/mix", "--funnel", f"{tmp_path}/funnel"]
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", *args])
    corpus_pipeline.main()
    assert spark.read.parquet(f"{tmp_path}/mix").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/funnel").isEmpty()
