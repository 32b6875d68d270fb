"""Tests for training, saving and scoring the refund model."""

import pytest

from signalbox.jobs import refund_model
from signalbox.sources.reports import REFUND_REPORT_SCHEMA, write_report
from tests.building import make_df
from tests.comparing import assert_rows

USERS = {"b": 0, "10": 1, "9": 2}
TRIPS = {"1:0": 0, "2:0": 1}
INCOMPLETE_ROWS = [(None, "2:0", 1.0, 1.0), ("9", "2:0", None, None)]


def linear_refund(user_index, trip_index, price):
    return 2.0 * user_index - 3 * trip_index + price / 2 + 7


@pytest.fixture
def train(spark, tmp_path):
    def run(report_rows):
        write_report(
            make_df(spark, REFUND_REPORT_SCHEMA, report_rows), str(tmp_path / "report")
        )
        return refund_model.run_model_job(
            spark, str(tmp_path / "report"), str(tmp_path)
        )

    return run


@pytest.fixture
def score(spark, tmp_path):
    def run(report_rows):
        report_df = make_df(spark, REFUND_REPORT_SCHEMA, report_rows)
        return refund_model.run_scoring_job(
            report_df, str(tmp_path / "model"), str(tmp_path)
        )

    return run


def test_model_recovers_coefficients_and_scores_unseen_ids(
    spark, tmp_path, train, score
):
    features = zip(
        ["b", "b", "b", "10", "10", "9", "9"], [*TRIPS] * 4, [1.0, 5, 2, 8, 3, 13, 21]
    )
    report_rows = [
        (u, t, price, linear_refund(USERS[u], TRIPS[t], price))
        for u, t, price in features
    ]
    assert_rows(
        train([*report_rows, *INCOMPLETE_ROWS]).fit,
        [(7, 2.0, -3.0, 0.5, 7.0, 0.0, 1.0)],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "incomplete_rows")), INCOMPLETE_ROWS)

    assert_rows(
        score([("9", "3:0", 4.0, 1e9), ("new", "1:0", 6.0, 0.0), *INCOMPLETE_ROWS]),
        [
            ("9", "3:0", 2, 2, 4.0, linear_refund(2, 2, 4)),
            ("new", "1:0", 3, 0, 6.0, linear_refund(3, 0, 6)),
        ],
    )


def test_empty_training_set_overwrites_model_and_predicts_null(train, score):
    train([("a", "1:0", 1.0, 2.0)])
    assert_rows(train(INCOMPLETE_ROWS).fit, [(0, *[None] * 6)])
    assert_rows(score([("a", "1:0", 4.0, 0.0)]), [("a", "1:0", 0, 0, 4.0, None)])


def test_holdout_job_evaluates_train_and_test_sets_separately(spark, tmp_path):
    report_rows = [(str(n % 9), f"{n}:0", float(n * n), n * n / 2) for n in range(60)]
    report_df = make_df(spark, REFUND_REPORT_SCHEMA, report_rows)
    predictions_df, metrics_df = refund_model.run_holdout_job(report_df, str(tmp_path))
    n_test = predictions_df.filter("is_test").count()
    assert_rows(metrics_df, [(False, 60 - n_test, 0.0, 1.0), (True, n_test, 0.0, 1.0)])
