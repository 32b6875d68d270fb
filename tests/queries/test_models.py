"""Check the model queries against NumPy least-squares fits on reference data from DuckDB."""

from collections import Counter

import numpy as np
import pytest

from signalbox.queries import models
from signalbox.queries.periods import CUTOFF
from signalbox.queries.refunds import DATED_REFUNDS_SQL
from signalbox.queries.trips import TRIP_ROWS_SQL, departure_delay_forecast
from tests.comparing import assert_rows, run_sql

ID_COLUMNS = ["user_id", "trip_id"]
FEATURES = ["user_id_index", "trip_id_index", "price"]
LABEL = "reimbursement_for_delay_total"


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def report(folder):
    return run_sql(DATED_REFUNDS_SQL, folder).to_pandas().dropna()


def index_id_columns(pdf, train_pdf):
    def index_column(column):
        counts = Counter(train_pdf[column])
        ranked_values = sorted(counts, key=lambda value: (-counts[value], value))
        index_by_value = {value: index for index, value in enumerate(ranked_values)}
        return [index_by_value.get(value, len(index_by_value)) for value in pdf[column]]

    return pdf.assign(
        **{f"{column}_index": index_column(column) for column in ID_COLUMNS}
    )


def build_design_matrix(pdf, features):
    return np.column_stack([pdf[features].to_numpy(float), np.ones(len(pdf))])


def fit_least_squares(train_pdf, features=FEATURES, label=LABEL):
    return np.linalg.lstsq(build_design_matrix(train_pdf, features), train_pdf[label])[
        0
    ]


def fit_and_predict(pdf, train_pdf, features=FEATURES, label=LABEL):
    coefficients = fit_least_squares(train_pdf, features, label)
    return pdf.assign(prediction=build_design_matrix(pdf, features) @ coefficients)


def rmse(predictions_pdf, label=LABEL):
    return float(
        np.sqrt(np.mean((predictions_pdf[label] - predictions_pdf.prediction) ** 2))
    )


def assert_matches_pandas(result_df, expected_pdf):
    assert_rows(
        result_df,
        list(expected_pdf[result_df.columns].itertuples(index=False)),
        tolerance=1e-4,
    )


def test_coefficients_and_fit_metrics(spark, folder, report):
    indexed_pdf = index_id_columns(report, report)
    train_rmse = rmse(fit_and_predict(indexed_pdf, indexed_pdf))
    r2 = float(1 - train_rmse**2 / indexed_pdf[LABEL].var(ddof=0))
    expected = [
        (len(indexed_pdf), *fit_least_squares(indexed_pdf).tolist(), train_rmse, r2)
    ]
    assert_rows(models.refund_regression_job(spark, folder), expected, tolerance=1e-6)


def test_predictions(spark, folder, report):
    indexed_pdf = index_id_columns(report, report)
    assert_matches_pandas(
        models.refund_regression_predictions(spark, folder),
        fit_and_predict(indexed_pdf, indexed_pdf),
    )


def test_holdout_excludes_20_percent_from_training(spark, folder, report):
    result_df = models.refund_regression_holdout(spark, folder)
    indexed_pdf = index_id_columns(report, report).merge(
        result_df.select(*ID_COLUMNS, "is_test").toArrow().to_pandas()
    )
    assert len(indexed_pdf) == len(report)
    assert abs(indexed_pdf.is_test.sum() - len(report) / 5) <= 2 * np.sqrt(len(report))
    assert_matches_pandas(
        result_df, fit_and_predict(indexed_pdf, indexed_pdf[~indexed_pdf.is_test])
    )


def test_scoring_uses_model_trained_on_rows_before_cutoff(spark, folder, report):
    is_train = report.trip_date < CUTOFF
    indexed_pdf = index_id_columns(report, report[is_train])
    expected_pdf = fit_and_predict(indexed_pdf[~is_train], indexed_pdf[is_train])
    assert_matches_pandas(models.refund_model_scoring(spark, folder), expected_pdf)


@pytest.mark.parametrize("folder", ["data_dir"], indirect=True)
def test_cross_validation(spark, folder, report):
    indexed_pdf = index_id_columns(report, report)
    folds = np.array([date.day % 5 for date in indexed_pdf.trip_date])
    expected = []
    for model_name, features in {
        "mean": [],
        "price": ["price"],
        "full": FEATURES,
    }.items():
        for fold in range(5):
            test_pdf = indexed_pdf[folds == fold]
            train_pdf = indexed_pdf[folds != fold]
            fold_rmse = rmse(fit_and_predict(test_pdf, train_pdf, features))
            expected.append(
                (model_name, fold, len(train_pdf), len(test_pdf), fold_rmse)
            )
    assert_rows(
        models.refund_regression_cross_validation(spark, folder),
        expected,
        tolerance=1e-5,
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_is_no_worse_than_linear_baseline_after_cutoff(spark, samples, size):
    data_dir = str(samples / size)
    delays_sql = (
        f"SELECT trip_id, trip_date, arr_delay, dep_delay FROM ({TRIP_ROWS_SQL})"
    )
    trips_pdf = (
        run_sql(delays_sql, data_dir)
        .to_pandas()
        .dropna(subset=["trip_date", "arr_delay"])
    )
    train_pdf = trips_pdf[trips_pdf.trip_date < CUTOFF]
    test_pdf = trips_pdf[trips_pdf.trip_date >= CUTOFF]
    baseline_pdf = fit_and_predict(
        test_pdf.dropna(), train_pdf.dropna(), ["arr_delay"], "dep_delay"
    )

    result_df = departure_delay_forecast(spark, data_dir).toDF(
        "trip_id", "dep_delay", "prediction"
    )
    forecast_pdf = result_df.toArrow().to_pandas()
    assert sorted(forecast_pdf.trip_id) == sorted(test_pdf.trip_id)
    assert np.isfinite(forecast_pdf.prediction).all()
    assert rmse(forecast_pdf.dropna(), "dep_delay") <= 1.01 * rmse(
        baseline_pdf, "dep_delay"
    )


@pytest.mark.parametrize(
    "query",
    [
        models.refund_regression_predictions,
        models.refund_regression_holdout,
        models.refund_model_scoring,
        models.refund_regression_cross_validation,
        departure_delay_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])
