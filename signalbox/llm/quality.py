"""Rate document quality using ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives a score s, and ordered thresholds map it to
grades: P(grade >= k) = sigmoid(s - threshold k). This encodes the order of the grades and
guarantees that the cumulative probabilities are monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.batches import iter_text_batches
from signalbox.llm.examples import MAX_EXAMPLES, Examples, fit_on_sample
from signalbox.llm.parameters import read_parameters, write_parameters
from signalbox.llm.sparse import (
    SparseRows,
    hash_to_flat_indices,
    build_count_matrix,
    minimise,
    select_correlated_features,
    sigmoid,
)
from signalbox.llm.tokens import TokenBatch, hash_ngrams, iter_token_batches

FEATURE_BITS = 20

_REPEATED = 1 << 16
_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, columns array<bigint>, weights array<double>"

# Second derivative of the per-example loss with respect to the score, for a reasonably good fit.
_TYPICAL_CURVATURE = 0.05


def extract_quality_features(texts: list[str]) -> SparseRows:
    """Return hashed frequencies of each text's tokens, stems, token shapes and shape bigrams.

    A shape encodes case, length, character classes, and whether the token repeats one of the
    previous two. Values are square roots of relative frequencies, so every row has unit L2 norm and
    the score depends on a text's style rather than its length.
    """
    counts = build_count_matrix(
        map(_style_feature_indices, iter_token_batches(texts)), len(texts), FEATURE_BITS
    )
    return counts.with_values(np.sqrt(counts.values)).normalised()


def _style_feature_indices(found: TokenBatch) -> np.ndarray:
    rows, hashes, stems, shapes = found
    for lag in (1, 2):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (rows[lag:] == rows[:-lag])
        shapes[lag:][is_repeat] |= _REPEATED
    bigrams, in_one_text = hash_ngrams(shapes, rows, 2)
    return np.concatenate(
        [
            hash_to_flat_indices(rows, hashes, FEATURE_BITS),
            hash_to_flat_indices(rows, stems, FEATURE_BITS)[stems != hashes],
            hash_to_flat_indices(rows, shapes, FEATURE_BITS),
            hash_to_flat_indices(rows[: len(bigrams)], bigrams, FEATURE_BITS)[
                in_one_text
            ],
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them, and the weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def rate(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add or overwrite the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        The tail probability is P(grade >= ``min_grade``), and ``keep`` is true if it is at least
        ``min_probability``. Null or blank text gets a null expected grade and probability 0. A
        model fitted on no ratings has no basis to reject any other text, so it gives probability 1.
        """
        rating = self._rating(min_grade)
        return docs.withColumns(
            {
                "expected_grade": rating.expected_grade,
                "tail_probability": rating.tail_probability,
                "keep": rating.tail_probability >= min_probability,
            }
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that ``rate`` would keep, without adding columns."""
        return docs.filter(self._rating(min_grade).tail_probability >= min_probability)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        write_parameters(spark, [vars(self)], _MODEL_SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        (parameters,) = read_parameters(spark, _MODEL_SCHEMA, path)
        return cls(**parameters)

    def _rating(self, min_grade: float) -> Column:
        @F.arrow_udf("struct<expected_grade: double, tail_probability: double>")
        def rate_texts(texts: pa.Array) -> pa.Array:
            weights = np.zeros(2**FEATURE_BITS, np.float32)
            weights[self.columns] = self.weights
            batches = iter_text_batches(texts)
            return pa.concat_arrays(
                [self._rated(batch, weights, min_grade) for batch in batches]
            )

        return rate_texts("text")

    def _rated(
        self, texts: list[str], weights: np.ndarray, min_grade: float
    ) -> pa.Array:
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        tail_probs = sigmoid(
            extract_quality_features(texts).dot(weights)[:, None] - edges
        )
        expected_grades = -np.diff(tail_probs)[:, : len(self.grades)] @ self.grades
        is_blank = np.array([not text or text.isspace() for text in texts])
        return pa.StructArray.from_arrays(
            [
                pa.array(expected_grades, mask=is_blank | (len(self.grades) == 0)),
                pa.array(
                    np.where(
                        is_blank,
                        0.0,
                        tail_probs[:, np.searchsorted(self.grades, min_grade)],
                    )
                ),
            ],
            ["expected_grade", "tail_probability"],
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 2048,
    ridge: float = 0.01,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id, grade``) of ``docs`` by penalised maximum likelihood.

    Grades are numeric with few distinct levels; higher is better. Training uses at most
    ``max_examples`` whole documents (see ``fit_on_sample``) and the ``max_features`` features most
    correlated with the grade.
    """

    def fit(examples: Examples) -> tuple[np.ndarray, ...]:
        grades, levels = np.unique(examples.labels[:, 0], return_inverse=True)
        if len(grades) < 2:
            return grades, np.zeros(0), np.zeros(0, int), np.zeros(0)
        all_rows = np.ones(len(levels), bool)
        columns = select_correlated_features(
            examples.features, levels, all_rows, max_features
        )
        weights, thresholds = fit_cumulative_link(
            examples.features.only(columns), levels, ridge
        )
        return grades, thresholds, columns, weights

    parameters = fit_on_sample(
        docs, ratings, ["grade"], extract_quality_features, fit, max_examples
    )
    return QualityModel(*parameters)


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to 0-based ``levels``; every level must occur at least once.

    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.
    """
    n_levels = levels.max() + 1

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params, [features.n_columns, features.n_columns + 1]
        )
        gaps = np.exp(np.clip(log_gaps, -30, 6))
        return weights, np.cumsum([*first_threshold, *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack_params(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features.dot(weights)
        lower_margin = scores - edges[levels]
        upper_margin = edges[levels + 1] - scores
        width = np.array([np.inf, *gaps, np.inf])[levels]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-width))
        )
        grad_lower = sigmoid(-lower_margin) + 1 / np.expm1(width)
        grad_upper = -sigmoid(-upper_margin) - 1 / np.expm1(width)
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *gaps]
        grad_weights = ridge * weights - features.column_sums(grad_lower + grad_upper)
        return loss.sum() + ridge / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_threshold_params]
        )

    sum_squares = features.column_sums(np.ones(len(levels)), 2)
    curvature = (
        _TYPICAL_CURVATURE * np.append(sum_squares, [len(levels)] * (n_levels - 1))
        + ridge
    )
    return unpack_params(minimise(objective, curvature))[:2]
