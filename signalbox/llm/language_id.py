"""Identify languages by nearest-centroid classification of character n-gram TF-IDF vectors.

Each language has several centroids, fitted by spherical k-means, so that its scripts, registers or
spellings need not be averaged together. A text that is too far from its nearest centroid is
rejected as an unknown language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions.numbers import seeded_uniform
from signalbox.llm.batches import sum_over_batches, iter_text_batches
from signalbox.llm.parameters import read_parameters, write_parameters
from signalbox.llm.sparse import (
    SparseRows,
    hash_to_flat_indices,
    build_count_matrix,
    stack_rows,
)
from signalbox.llm.tokens import (
    MARK,
    CharacterBatch,
    iter_character_batches,
    hash_ngrams,
)
from signalbox.sources.workspace import materialise_to_parquet

UNDETERMINED = "und"
FEATURE_BITS = 15
NGRAM_LENGTHS = (1, 2, 3)

# Centroids are broadcast, at 128 KiB each.
MAX_CENTROIDS = 2048

_KMEANS_STEPS = 10
_STORED = "lang string, scatter double, vector array<float>"


def count_ngrams(texts: list[str]) -> SparseRows:
    """Count hashed lowercase letter n-grams per text, treating non-letters as word boundaries."""

    def get_ngram_indices(batch: CharacterBatch) -> np.ndarray:
        is_letter = batch.kinds >= MARK
        codes, indices = batch.codes * is_letter, []
        for n in NGRAM_LENGTHS:
            hashes, _ = hash_ngrams(codes, batch.rows, n)
            masks = [is_letter[offset : offset + len(hashes)] for offset in range(n)]
            within_word = (
                np.all(masks[1:-1], axis=0) if n > 2 else np.any(masks, axis=0)
            )
            indices.append(
                hash_to_flat_indices(batch.rows[: len(hashes)], hashes, FEATURE_BITS)[
                    within_word
                ]
            )
        return np.concatenate(indices)

    return build_count_matrix(
        map(get_ngram_indices, iter_character_batches(texts)), len(texts), FEATURE_BITS
    )


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids, one per column, with the language and ``scatter`` of each.

    A text with n n-grams has an expected cosine similarity of ``1 / sqrt(1 + scatter / n)`` to the
    nearest centroid of its language: shorter texts score lower because of sampling noise.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    scatter: np.ndarray

    def identify(self, docs: DataFrame, tolerance: float = 0.5) -> DataFrame:
        """Add ``nearest_lang``, ``score``, ``rejected`` and ``detected_lang`` columns to ``docs``.

        ``score`` is the cosine similarity to the nearest centroid. A text is rejected if its score
        is below ``tolerance`` times the expected similarity for its length. ``detected_lang`` is
        ``und`` for rejected texts and the nearest language otherwise, with ties broken by code
        point order. If the text is null or has no letters, or the model is empty, ``nearest_lang``
        is ``und`` and ``score`` is 0. Existing columns with the same names are replaced.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_params.value)
            return pa.concat_arrays(
                [model._nearest(batch, tolerance) for batch in iter_text_batches(texts)]
            )

        prediction = predict_language("text")
        return docs.withColumns(
            {
                "nearest_lang": prediction.lang,
                "score": prediction.score,
                "rejected": prediction.rejected,
                "detected_lang": F.when(prediction.rejected, UNDETERMINED).otherwise(
                    prediction.lang
                ),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory: one row for ``idf``, then one per centroid."""
        centroids = (
            {"lang": lang, "scatter": scatter, "vector": vector}
            for lang, scatter, vector in zip(
                self.languages, self.scatter, self.centroids.T
            )
        )
        write_parameters(spark, [{"vector": self.idf}, *centroids], _STORED, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        idf_row, *rows = read_parameters(spark, _STORED, path)
        idf = idf_row["vector"]
        scatter = np.array([row["scatter"] for row in rows])
        centroids = np.array([row["vector"] for row in rows], np.float32).reshape(
            -1, len(idf)
        )
        return cls(idf, centroids.T.copy(), [row["lang"] for row in rows], scatter)

    def _nearest(self, texts: list[str], tolerance: float) -> pa.Array:
        counts = count_ngrams(texts)
        und_scores = np.where(
            [any(map(str.isalpha, text)) for text in texts], -np.inf, np.inf
        )
        similarities = np.column_stack(
            [_tf_idf(counts, self.idf).dot(self.centroids), und_scores]
        )
        best = similarities.argmax(axis=1)
        is_known = best < len(self.languages)
        scores = np.where(is_known, np.clip(similarities.max(axis=1), 0, 1), 0)
        expected = (
            1 + np.append(self.scatter, 0)[best] / np.maximum(_row_sums(counts), 1)
        ) ** -0.5
        langs = pa.array([*self.languages, UNDETERMINED]).take(best)
        rejected = ~is_known | (scores < tolerance * expected)
        return pa.StructArray.from_arrays(
            [langs, scores, rejected], ["lang", "score", "rejected"]
        )


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, max_examples: int = 1000
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all of these rows. Each language's centroids are fitted
    independently in a single task, on up to ``max_examples`` distinct, untruncated texts sampled
    by hash.
    """
    labelled_df = docs.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled_df)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].combine_chunks()
        counts = stack_rows([count_ngrams(batch) for batch in iter_text_batches(texts)])
        centroids, similarities = spherical_kmeans(
            _tf_idf(counts, idf), centroids_per_language
        )
        scatter = np.median(
            _row_sums(counts) * (np.clip(similarities, 1e-3, 1) ** -2 - 1)
        )
        metadata = {"lang": sample["lang"][0].as_py(), "scatter": scatter}
        return pa.Table.from_pylist(
            [{**metadata, "centroid": row.tobytes()} for row in centroids.T]
        )

    sample_df = _sample_per_language(
        labelled_df, max_examples, MAX_CENTROIDS // centroids_per_language
    )
    centroids_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, scatter double, centroid binary"
    )
    rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    centroids = centroids.reshape(-1, len(idf))
    scatter = np.array([row.scatter for row in rows])
    return LanguageModel(idf, centroids.T.copy(), [row.lang for row in rows], scatter)


def spherical_kmeans(vectors: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster unit vectors into at most ``k`` clusters.

    Return the centroids as columns, and each vector's cosine similarity to its nearest centroid.
    Clusters are initialised from quantiles of distance to the global centroid, so no seed is needed.
    """

    def compute_centroid(mask: np.ndarray) -> np.ndarray:
        total = vectors.column_sums(mask)
        return (total / max(np.linalg.norm(total), 1e-12)).astype(np.float32)

    global_similarities = vectors.dot(compute_centroid(np.ones(vectors.n_rows)))
    assignments = (
        global_similarities.argsort(kind="stable").argsort() * k // vectors.n_rows
    )
    for _ in range(_KMEANS_STEPS):
        centroids = np.column_stack(
            [
                compute_centroid(assignments == cluster)
                for cluster in np.unique(assignments)
            ]
        )
        similarities = vectors.dot(centroids)
        if np.array_equal(assignments, assignments := similarities.argmax(axis=1)):
            break
    return centroids, similarities.max(axis=1)


def _row_sums(counts: SparseRows) -> np.ndarray:
    return np.bincount(counts.rows, counts.values, counts.n_rows)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.with_values(
        (1 + np.log(counts.values)) * idf[counts.columns]
    ).normalised()


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        feature_ids = (
            count_ngrams(texts).columns for texts in iter_text_batches(batch["text"])
        )
        doc_freqs = sum(
            np.bincount(ids, minlength=2**FEATURE_BITS) for ids in feature_ids
        )
        return np.append(doc_freqs, len(batch))

    totals = sum_over_batches(
        labelled_df.select("text"), count_doc_freqs, 2**FEATURE_BITS + 1
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, max_examples: int, max_languages: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts per language, by lowest ``draw``.

    Pre-filtering to about twice the sample size keeps all other texts out of the shuffle.
    """
    hashed_df = labelled_df.withColumn("draw", seeded_uniform(0, "text"))
    threshold = 2 * max_examples / F.approx_count_distinct("draw")
    thresholds_df = materialise_to_parquet(
        hashed_df.groupBy("lang").agg(threshold.alias("cut")), "languages"
    )
    if thresholds_df.count() > max_languages:
        raise ValueError(f"a model holds at most {max_languages} languages")
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        hashed_df.join(F.broadcast(thresholds_df), "lang")
        .filter(F.col("draw") < F.col("cut"))
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_examples)
    )
