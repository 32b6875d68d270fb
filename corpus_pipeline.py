"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Every stage accepts nulls, duplicate rows, extra
columns and empty tables, with the behaviour documented by its underlying operator.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm import decontamination, line_dedup, mixing, queries, simhash
from signalbox.llm.stage_results import funnel, materialise_stage
from signalbox.llm.tables import read_corpus_table, read_texts
from signalbox.sources.workspace import new_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or have null or blank text."""
    return queries.quality_model(spark, sf_dir).select(docs, min_grade=queries.READABLE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("document")
    deduplicated = line_dedup.dedup_lines(docs.select("doc_id", "text", metadata))
    is_unchanged = F.col("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("text")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select(document.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, using at most three epochs."""
    return mixing.plan_mix(
        docs, queries.assign_round_robin_weights(docs), share=1.0, max_epochs=3
    ).rows()


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix: the document columns plus the ``epoch`` of each repetition.

    Each stage's output is materialised as Parquet in the shared folder and read by the next stage.
    """
    return run_stages(spark, sf_dir)["mixing"]


def run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> dict[str, DataFrame]:
    """Return the ``input`` and each stage's output, stored in ``work_dir`` or a new shared folder.

    Reusing the ``work_dir`` of an interrupted run resumes after the last completed stage. Tables
    are identified only by path, so use a new ``work_dir`` whenever their content changes.
    """
    work_dir = work_dir or new_folder(spark, "pipeline")
    docs, path = read_texts(spark, sf_dir), sf_dir
    results = {"input": docs}
    for name, stage in STAGES:
        path = materialise_stage(
            spark, f"{work_dir}/{name}", path, partial(stage, spark, docs, sf_dir)
        )
        docs = results[name] = spark.read.parquet(path)
    return results


def main() -> None:
    """Run the pipeline from the command line and write the training mix."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    parser.add_argument(
        "--work-dir", help="shared folder for the stages; name it again to resume"
    )
    parser.add_argument(
        "--funnel", help="new folder for what each stage kept of each source"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    results = run_stages(spark, args.tables, args.work_dir)
    results["mixing"].write.parquet(args.output)
    if args.funnel:
        funnel(results).write.parquet(args.funnel)


if __name__ == "__main__":
    main()
