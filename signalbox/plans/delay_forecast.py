"""Predict a train's departure delay from the features available at arrival."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.evaluation import evaluate_once
from signalbox.functions.times import Day, parse_date_arg, seconds_between
from signalbox.operators.regression import (
    LinearModel,
    Moments,
    cross_validate,
    moments_by_fold,
)

_LABEL = "dep_delay"
_LINEAR_FEATURES = ("arr_delay",)
# Trains never depart early, and the scheduled dwell time absorbs part of an arrival delay.
_PIECEWISE_FEATURES = ("arr_delay", "lateness", "overrun")

_FOLDS = 5
# Relative RMSE reduction the piecewise model must reach on every fold, to guard against noise.
_MIN_IMPROVEMENT = 0.02


def forecast_departures(trips: DataFrame, first_day: Day) -> DataFrame:
    """Return ``trip_id, dep_delay, predicted_delay`` for arrivals on or after ``first_day``.

    The model is trained only on earlier trips, and predicts 0 if there are none.
    """
    is_training = F.col("trip_date") < parse_date_arg(first_day)
    trips = trips.withColumn("arr_delay", evaluate_once(F.col("arr_delay")))
    arrivals = _with_features(trips.filter(F.col("arr_delay").isNotNull()))
    folds = moments_by_fold(
        arrivals.filter(is_training),
        [*_PIECEWISE_FEATURES, _LABEL],
        F.unix_date("trip_date"),
        _FOLDS,
    )
    prediction = _select_best_model(folds).prediction().alias("predicted_delay")
    return arrivals.filter(~is_training).select("trip_id", _LABEL, prediction)


def _with_features(trips: DataFrame) -> DataFrame:
    dwell_time = F.greatest(
        seconds_between(F.col("sked_arr_time"), F.col("sked_dep_time")), F.lit(0)
    )
    return trips.withColumns(
        {
            "lateness": F.greatest("arr_delay", F.lit(0)),
            "overrun": F.greatest(F.col("arr_delay") - dwell_time, F.lit(0)),
        }
    )


def _select_best_model(folds: Mapping[int, Moments]) -> LinearModel:
    """Fit the piecewise model if cross-validation clearly favours it, otherwise the linear one."""
    if not folds:
        return LinearModel(0.0, {})
    scores = zip(
        *(
            cross_validate(folds, features, _LABEL)
            for features in (_PIECEWISE_FEATURES, _LINEAR_FEATURES)
        )
    )
    improved = [
        piecewise.rmse < (1 - _MIN_IMPROVEMENT) * linear.rmse
        for piecewise, linear in scores
    ]
    moments = reduce(Moments.merge, folds.values())
    return moments.fit(
        _PIECEWISE_FEATURES if improved and all(improved) else _LINEAR_FEATURES, _LABEL
    )
