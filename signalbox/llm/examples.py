"""Fit a classifier on a bounded sample of labelled documents."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.batches import iter_text_batches
from signalbox.llm.sparse import SparseRows

MAX_EXAMPLES = 10_000

Parameters = TypeVar("Parameters")

_SCHEMA = "draw long, text_hash long, labels array<double>, columns array<int>, values array<float>"


class Examples(NamedTuple):
    """Training examples: features, a label matrix, and text hashes that identify duplicates."""

    features: SparseRows
    labels: np.ndarray
    text_hashes: np.ndarray


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    featurise: Callable[[list[str]], SparseRows],
    fit: Callable[[Examples], Parameters],
    max_examples: int = MAX_EXAMPLES,
) -> Parameters:
    """Run ``fit`` on up to ``max_examples`` labelled documents, sampled by lowest id hash.

    Features are extracted in parallel and the model is fitted in a single task. Only the fitted
    parameters are collected to the driver, and they must be plain values and arrays. Rows with a
    null id, text or label are dropped. Duplicate ids are resolved by taking the maximum of each
    label and of the text.
    """

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.drop_columns("text")
            for features in map(featurise, iter_text_batches(batch["text"])):
                yield _with_sparse_features(remaining[: features.n_rows], features)
                remaining = remaining[features.n_rows :]

    def fit_parameters(batches: Iterable[pa.RecordBatch]) -> Parameters:
        return fit(
            _build_examples(
                list(batches), featurise([""]).n_columns, len(label_columns)
            )
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"parameters": [pickle.dumps(fit_parameters(batches))]})

    results = (
        _sample_labelled_texts(
            docs.select("doc_id", "text"), labels, label_columns, max_examples
        )
        .mapInArrow(featurise_batches, _SCHEMA)
        .repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit_partition, "parameters binary")
        .collect()
    )
    return pickle.loads(results[0].parameters) if results else fit_parameters([])


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_examples: int
) -> DataFrame:
    max_labels = F.array(*(F.max(name).cast("double") for name in label_columns))
    sampled_labels = (
        labels.select("doc_id", *label_columns)
        .dropna()
        .groupBy("doc_id")
        .agg(max_labels.alias("labels"), F.xxhash64("doc_id").alias("draw"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    return (
        texts.dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "labels")
        .agg(F.max("text").alias("text"))
        .select("draw", F.xxhash64("text").alias("text_hash"), "labels", "text")
    )


def _with_sparse_features(
    batch: pa.RecordBatch, features: SparseRows
) -> pa.RecordBatch:
    offsets = np.searchsorted(features.rows, np.arange(features.n_rows + 1))
    entries = {"columns": features.columns.astype(np.int32), "values": features.values}
    for name, flat_values in entries.items():
        batch = batch.append_column(
            name, pa.ListArray.from_arrays(offsets, flat_values)
        )
    return batch


def _build_examples(
    batches: list[pa.RecordBatch], n_columns: int, n_labels: int
) -> Examples:
    def concat_arrays(arrays: Iterable[pa.Array], dtype: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, dtype), *arrays], dtype=dtype)

    def flatten_column(name: str, dtype: type) -> np.ndarray:
        return concat_arrays((batch[name].flatten() for batch in batches), dtype)

    lengths = concat_arrays(
        (batch["columns"].value_lengths() for batch in batches), np.int32
    )
    rows = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    entries = (
        rows,
        flatten_column("columns", np.int32),
        flatten_column("values", np.float32),
    )
    return Examples(
        SparseRows(len(lengths), n_columns, *entries),
        flatten_column("labels", np.float64).reshape(-1, n_labels),
        concat_arrays((batch["text_hash"] for batch in batches), np.int64),
    )
