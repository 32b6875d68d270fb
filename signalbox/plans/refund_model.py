"""Linear regression models for refunds.

The main model predicts a report row's refund from its price and the frequency indexes of its
passenger and trip ids. The cardinality of both ids grows with the data, so their lookup table is
joined as a DataFrame rather than broadcast as a list.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.constants import constant
from signalbox.functions.numbers import seeded_uniform
from signalbox.operators.ranking import frequency_index, with_index
from signalbox.operators.regression import (
    LinearModel,
    cross_validate,
    fit_linear,
    regression_metrics,
    moments_by_fold,
)
from signalbox.plans.refunds import REFUND_TOTAL, REPORT_COLUMNS
from signalbox.sources.workspace import materialise_to_parquet

IDS = ("user_id", "trip_id")
FEATURES = ("user_id_index", "trip_id_index", "price")
FEATURE_SETS = {"mean": (), "price": ("price",), "full": FEATURES}

_COEFFICIENT_NAMES = dict(zip(FEATURES, ("coef_user", "coef_trip", "coef_price")))
_FOLD_SCORE_TYPE = (
    "struct<model: string, fold: int, n_train: bigint, n_test: bigint, rmse: double>"
)


@dataclass(frozen=True)
class RefundModel:
    """The id lookup table and fitted model. ``line`` is None if there was no training data."""

    dictionary: DataFrame
    line: LinearModel | None

    def score(self, report: DataFrame) -> DataFrame:
        """Add the id indexes and a ``prediction``. Unseen ids get the first unused index."""
        cardinalities = dict(self.dictionary.groupBy("column").count().collect())
        default_indexes = {
            f"{column}_index": cardinalities.get(column, 0) for column in IDS
        }
        indexed = _with_id_indexes(report, self.dictionary).fillna(default_indexes)
        return indexed.withColumn("prediction", _prediction(self.line))


def is_complete() -> Column:
    """Return whether a report row has no nulls and can be used for training or scoring."""
    return ~F.greatest(*(F.isnull(column) for column in REPORT_COLUMNS))


def train(report: DataFrame) -> RefundModel:
    """Fit the model on all complete rows of a materialised report, which is scanned twice."""
    id_lookup, examples = _prepare_training_data(report)
    return RefundModel(id_lookup, fit_linear(examples, FEATURES, REFUND_TOTAL))


def train_and_predict(report: DataFrame) -> tuple[RefundModel, DataFrame]:
    """Return the trained model and the complete rows with their indexes and ``prediction``."""
    id_lookup, examples = _prepare_training_data(report)
    examples = materialise_to_parquet(examples, "indexed-refunds")
    linear_model = fit_linear(examples, FEATURES, REFUND_TOTAL)
    predictions = examples.select(
        *IDS, *FEATURES, REFUND_TOTAL, _prediction(linear_model)
    )
    return RefundModel(id_lookup, linear_model), predictions


def summarise(model: RefundModel, predictions: DataFrame) -> DataFrame:
    """Return a single row with the model's coefficients and regression metrics."""
    fit = model.line
    params = {
        name: fit and fit.coefficients[key] for key, name in _COEFFICIENT_NAMES.items()
    }
    params["intercept"] = fit and fit.intercept
    columns = (
        F.lit(value).cast("double").alias(name) for name, value in params.items()
    )
    metrics = predictions.agg(*regression_metrics(REFUND_TOTAL, "prediction"))
    return metrics.select("n_rows", *columns, "rmse", "r2")


def holdout_predictions(
    report: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Score all complete rows with a model trained on those not marked ``is_test``.

    The train/test split is derived from each row's ids, so it is deterministic. If the training
    set is empty, the prediction is 0.
    """
    _, examples = _prepare_training_data(materialise_to_parquet(report, "refunds"))
    is_test = seeded_uniform(seed, *IDS) < test_fraction
    examples = materialise_to_parquet(
        examples.withColumn("is_test", is_test), "indexed-refunds"
    )
    linear_model = fit_linear(
        examples.filter(~F.col("is_test")), FEATURES, REFUND_TOTAL
    )
    prediction = _prediction(linear_model or LinearModel(0.0, {}))
    return examples.select(*IDS, *FEATURES, REFUND_TOTAL, "is_test", prediction)


def holdout_fit(predictions: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and ``r2`` separately for the training and test sets."""
    return predictions.groupBy("is_test").agg(
        *regression_metrics(REFUND_TOTAL, "prediction")
    )


def compare_feature_sets(
    report: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate each feature set on a report that includes ``trip_date``.

    Folds are grouped by day to prevent data leakage, since rows of the same trip share its delay.
    """
    _, examples = _prepare_training_data(materialise_to_parquet(report, "refunds"))
    folds = moments_by_fold(
        examples, [*FEATURES, REFUND_TOTAL], F.day("trip_date"), n_folds
    )
    scores = [
        {"model": name, **score._asdict()}
        for name, features in feature_sets.items()
        for score in cross_validate(folds, features, REFUND_TOTAL)
    ]
    one_row = report.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.inline(constant(scores, f"array<{_FOLD_SCORE_TYPE}>")))


def _prepare_training_data(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the id lookup table built from complete rows, and those rows with their indexes."""
    complete_rows = report.filter(is_complete())
    id_lookup = frequency_index(complete_rows, IDS)
    return id_lookup, _with_id_indexes(complete_rows, id_lookup)


def _with_id_indexes(df: DataFrame, id_lookup: DataFrame) -> DataFrame:
    for column in IDS:
        df = with_index(df, id_lookup, column)
    return df


def _prediction(model: LinearModel | None) -> Column:
    return (model.prediction() if model else F.lit(None).cast("double")).alias(
        "prediction"
    )
