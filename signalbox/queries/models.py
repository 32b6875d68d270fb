"""Queries that train, evaluate and apply linear regression models for refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs import refund_model as model_jobs
from signalbox.plans import refund_model
from signalbox.plans.refunds import refund_report
from signalbox.plans.station_lines import fit_station_regressions
from signalbox.queries.periods import CUTOFF
from signalbox.queries.refunds import (
    REFUND_LINES_SQL,
    delay_refunds,
    read_period_journeys,
    read_trips_and_bookings,
)
from signalbox.sources.reports import read_refund_report, write_report
from signalbox.sources.workspace import new_folder, materialise_to_parquet


def refund_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the refund model on the saved report and return its coefficients and fit metrics."""
    output_dir = new_folder(spark, "refund-model")
    return model_jobs.run_model_job(
        spark, _write_refund_report(spark, data_dir), output_dir
    ).fit


def refund_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete row of the saved refund report with its features and prediction."""
    report = read_refund_report(spark, _write_refund_report(spark, data_dir))
    _, predictions = refund_model.train_and_predict(
        materialise_to_parquet(report, "refunds")
    )
    return predictions


def refund_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the refund model with a random 20% holdout and return its predictions."""
    report = delay_refunds(spark, data_dir)
    return model_jobs.run_holdout_job(
        report, new_folder(spark, "refund-holdout")
    ).predictions


def refund_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on refunds for trips before the cutoff, then score the rest."""
    report = materialise_to_parquet(
        _report_with_trip_date(spark, data_dir), "dated-report"
    )
    is_before_cutoff = F.col("trip_date") < CUTOFF
    output_dir = new_folder(spark, "refund-scoring")
    model = refund_model.train(report.filter(is_before_cutoff))
    model_path = model_jobs.save_model(model, output_dir)
    return model_jobs.run_scoring_job(
        report.filter(~is_before_cutoff), model_path, output_dir
    )


def refund_regression_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three feature sets using five-fold cross-validation grouped by trip date."""
    return refund_model.compare_feature_sets(_report_with_trip_date(spark, data_dir))


def station_refund_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of refund on ticket price for each station."""
    return fit_station_regressions(*read_trips_and_bookings(spark, data_dir))


STATION_REFUND_REGRESSIONS_SQL = f"""
SELECT station, count(*) AS n_lines, any_value(a) AS slope, any_value(b) AS intercept,
       sqrt(avg((refund - a * price - b) ^ 2)) AS rmse,
       if(count(DISTINCT refund) > 1, 1 - rmse ^ 2 / var_pop(refund), NULL) AS r2
FROM (
    SELECT *, regr_slope(refund, price) OVER s AS a, regr_intercept(refund, price) OVER s AS b
    FROM ({REFUND_LINES_SQL}) WHERE price IS NOT NULL WINDOW s AS (PARTITION BY station)
) GROUP BY station HAVING count(*) >= 30 AND count(DISTINCT price) > 1
"""


def _report_with_trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_report(read_period_journeys(spark, data_dir), keep=["trip_date"])


def _write_refund_report(spark: SparkSession, data_dir: str) -> str:
    """Write the refund report as JSON Lines and return the directory path.

    This reproduces the rail job's output, which the model takes as input.
    """
    path = new_folder(spark, "refund-report")
    write_report(delay_refunds(spark, data_dir), path)
    return path
