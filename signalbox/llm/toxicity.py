"""Predict toxicity categories with a classifier chain.

Each category has a logistic model over hashed words and the probabilities of the preceding
categories, which captures correlations between categories. Training uses out-of-fold predictions
for those probabilities, so later models weight them by their accuracy on unseen documents rather
than by their fit to the training set.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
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
from signalbox.llm.tokens import TokenBatch, iter_token_batches

FEATURE_BITS = 20

# The penalty is quadratic for weights below about this magnitude, which keeps the lasso smooth.
_SMOOTHING = 0.01
_PRIOR_COUNT = 4
_MODEL_SCHEMA = (
    "category string, columns array<bigint>, weights array<double>, bias double"
)


def word_features(texts: list[str]) -> SparseRows:
    """Return log-scaled counts of hashed words and stems.

    Counts are not normalised, so a toxic word has the same weight regardless of text length.
    """

    def to_feature_indices(tokens: TokenBatch) -> np.ndarray:
        stem_indices = hash_to_flat_indices(tokens.rows, tokens.stems, FEATURE_BITS)[
            tokens.stems != tokens.hashes
        ]
        return np.concatenate(
            [
                hash_to_flat_indices(tokens.rows, tokens.hashes, FEATURE_BITS),
                stem_indices,
            ]
        )

    counts = build_count_matrix(
        map(to_feature_indices, iter_token_batches(texts, words_only=True)),
        len(texts),
        FEATURE_BITS,
    )
    return counts.with_values(1 + np.log(counts.values))


@dataclass(frozen=True)
class CategoryModel:
    """A logistic regression model for one category.

    ``weights`` holds the coefficients of the word ``columns``, then those of preceding categories.
    """

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(
        self, features: SparseRows, previous_probabilities: np.ndarray
    ) -> np.ndarray:
        """Predict the category's probability for each row."""
        return sigmoid(
            features.only(self.columns).beside(previous_probabilities).dot(self.weights)
            + self.bias
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model per category, in prediction order."""

    links: dict[str, CategoryModel]

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return one column of probabilities per category. Rows without words score 0."""
        probabilities = np.zeros((features.n_rows, 0))
        for model in self.links.values():
            probabilities = np.column_stack(
                [probabilities, model.predict(features, probabilities)]
            )
        return (
            probabilities
            * (np.bincount(features.rows, minlength=features.n_rows) > 0)[:, None]
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<category>`` columns, their maximum ``toxicity``, and ``is_toxic`` to ``docs``.

        A document is toxic if its toxicity is at least ``threshold``. The new columns replace input
        columns of the same names. A null text, or one without words, scores 0 in every category.
        """

        @F.arrow_udf("array<double>")
        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    self.predict(word_features(batch))
                    for batch in iter_text_batches(texts)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(scores) + 1) * scores.shape[1], scores.ravel()
            )

        probabilities = predict_batch("text")
        columns = {
            f"p_{name}": probabilities[index] for index, name in enumerate(self.links)
        }
        toxicity = F.array_max(probabilities)
        return docs.withColumns(
            {"is_toxic": toxicity >= threshold, "toxicity": toxicity, **columns}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain to a new directory, with one row per category."""
        rows = ({"category": name, **vars(model)} for name, model in self.links.items())
        write_parameters(spark, rows, _MODEL_SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityChain":
        """Load a chain written by ``save``."""
        rows = read_parameters(spark, _MODEL_SCHEMA, path)
        return cls({row.pop("category"): CategoryModel(**row) for row in rows})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 1024,
    l1_penalty: float = 1.0,
) -> ToxicityChain:
    """Fit a classifier chain on ``docs`` and ``labels`` (``doc_id`` and a 0/1 column per category).

    List general categories first. Training uses at most ``max_examples`` whole documents (see
    ``fit_on_sample``) and the ``max_features`` most predictive words per model. Duplicate texts
    share a fold. A category with no positive examples always gets probability 0.
    """
    if n_folds < 2 or not categories:
        raise ValueError("a chain needs at least one category and two folds")

    def fit_chain(examples: Examples) -> list[dict]:
        features, model_params = examples.features, []
        previous_probabilities = np.zeros((features.n_rows, 0))
        for target in examples.labels.T > 0:
            fitter = CategoryModelFitter(
                features, previous_probabilities, target, max_features, l1_penalty
            )
            model_params.append(vars(fitter.fit(np.ones(features.n_rows, bool))))
            if len(model_params) < len(categories):
                oof_probabilities = fitter.out_of_fold(examples.text_hashes % n_folds)
                previous_probabilities = np.column_stack(
                    [previous_probabilities, oof_probabilities]
                )
        return model_params

    fitted_params = fit_on_sample(
        docs, labels, categories, word_features, fit_chain, max_examples
    )
    return ToxicityChain(
        {
            name: CategoryModel(**params)
            for name, params in zip(categories, fitted_params)
        }
    )


@dataclass(frozen=True)
class CategoryModelFitter:
    """Fits one category's boolean target on word features and preceding category probabilities."""

    words: SparseRows
    earlier: np.ndarray
    target: np.ndarray
    max_features: int
    lasso: float

    def fit(self, train_mask: np.ndarray) -> CategoryModel:
        """Select features and fit a lasso logistic regression, both on ``train_mask`` rows only.

        Word features are scaled by their log-count ratios (Wang and Manning, 2012), so that the
        penalty does not suppress a rare word that occurs in only one class.
        """
        if not self.target[train_mask].any():
            return CategoryModel(
                np.zeros(0, int), np.zeros(self.earlier.shape[1]), -np.inf
            )
        columns = select_correlated_features(
            self.words, self.target, train_mask, self.max_features
        )
        features = self.words.only(columns)
        scale = np.append(
            self._log_count_ratios(features, train_mask), np.ones(self.earlier.shape[1])
        )
        inputs = features.beside(self.earlier)
        inputs = inputs.with_values(inputs.values * scale[inputs.columns])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:-1]
            logits = inputs.dot(params[:-1]) + params[-1]
            loss = (np.logaddexp(0, logits) - self.target * logits) @ train_mask
            errors = (sigmoid(logits) - self.target) * train_mask
            smooth_abs = np.hypot(weights, _SMOOTHING)
            weight_gradient = (
                inputs.column_sums(errors) + self.lasso * weights / smooth_abs
            )
            return loss + self.lasso * smooth_abs.sum(), np.append(
                weight_gradient, errors.sum()
            )

        solution = minimise(
            objective, np.full(inputs.n_columns + 1, len(train_mask)), tolerance=1e-7
        )
        return CategoryModel(columns, solution[:-1] * scale, solution[-1])

    def out_of_fold(self, fold_ids: np.ndarray) -> np.ndarray:
        """Predict each row's probability with a model fitted on the other folds."""
        probabilities = np.zeros(len(fold_ids))
        for fold in np.unique(fold_ids):
            held_out = fold_ids == fold
            model = self.fit(~held_out)
            probabilities[held_out] = model.predict(self.words, self.earlier)[held_out]
        return probabilities

    def _log_count_ratios(
        self, features: SparseRows, train_mask: np.ndarray
    ) -> np.ndarray:
        positive, negative = (
            _PRIOR_COUNT
            + features.column_sums(class_mask)
            * train_mask.sum()
            / max(class_mask.sum(), 1)
            for class_mask in (train_mask & self.target, train_mask & ~self.target)
        )
        return np.log(positive / negative)
