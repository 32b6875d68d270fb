"""Checkpoint pipeline stage outputs so that runs can resume, and report per-stage retention."""

import hashlib
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.sources.files import list_names, publish_small_text, read_small_text


def materialise_stage(
    spark: SparkSession, folder: str, input_path: str, compute: Callable[[], DataFrame]
) -> str:
    """Materialise the stage output for ``input_path`` as Parquet in ``folder`` and return its path.

    ``compute`` is skipped if an earlier run completed. Each attempt writes a new table and commits
    it with a marker file that names it, so partial output is never read and nothing is overwritten.
    """
    commit_marker = f"{hashlib.sha256(input_path.encode()).hexdigest()}.done"
    if commit_marker not in list_names(spark, folder):
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{folder}/{attempt_dir}")
        publish_small_text(spark, f"{folder}/{commit_marker}", attempt_dir)
    return f"{folder}/{read_small_text(spark, f'{folder}/{commit_marker}')}"


def funnel(stage_outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise each stage's output by source as ``step, stage, source, n_docs, n_chars``.

    The text column is not read; lengths come from ``n_chars``, with null treated as 0. Null sources
    form their own group. A source with no remaining documents has no row for that stage.
    """
    totals = (
        docs.groupBy(
            F.lit(step).alias("step"), F.lit(stage).alias("stage"), "source"
        ).agg(
            F.count("*").alias("n_docs"),
            F.coalesce(F.sum("n_chars"), F.lit(0)).alias("n_chars"),
        )
        for step, (stage, docs) in enumerate(stage_outputs.items())
    )
    return reduce(DataFrame.union, totals)
