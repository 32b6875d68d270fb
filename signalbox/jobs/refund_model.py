"""Jobs to train the refund model on a stored report, evaluate it, save it and run batch scoring."""

import dataclasses
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators.regression import LinearModel
from signalbox.plans import refund_model
from signalbox.plans.refund_model import FEATURES, IDS, RefundModel, is_complete
from signalbox.sources.files import publish_small_text, read_small_text, replace_table
from signalbox.sources.reports import read_refund_report
from signalbox.sources.workspace import materialise_to_parquet

_DICTIONARY_SCHEMA = "column string, value string, frequency bigint, index bigint"


class Evaluation(NamedTuple):
    """A model's stored predictions and goodness-of-fit metrics."""

    predictions: DataFrame
    fit: DataFrame


def run_model_job(spark: SparkSession, report_path: str, output_dir: str) -> Evaluation:
    """Train the model on a refund report stored as a directory of JSON Lines files.

    Overwrites ``model``, ``predictions``, ``fit`` and ``incomplete_rows`` (the report rows
    excluded because of null values) under ``output_dir``.
    """
    report = materialise_to_parquet(read_refund_report(spark, report_path), "refunds")
    model, predictions = refund_model.train_and_predict(report)
    save_model(model, output_dir)
    replace_table(report.filter(~is_complete()), f"{output_dir}/incomplete_rows")
    predictions = replace_table(predictions, f"{output_dir}/predictions")
    metrics = replace_table(
        refund_model.summarise(model, predictions), f"{output_dir}/fit"
    )
    return Evaluation(predictions, metrics)


def run_holdout_job(report: DataFrame, output_dir: str) -> Evaluation:
    """Evaluate on a 20% holdout set and overwrite ``holdout_predictions`` and ``holdout_fit``."""
    predictions = refund_model.holdout_predictions(report)
    predictions = replace_table(predictions, f"{output_dir}/holdout_predictions")
    metrics = replace_table(
        refund_model.holdout_fit(predictions), f"{output_dir}/holdout_fit"
    )
    return Evaluation(predictions, metrics)


def run_scoring_job(report: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    """Score the complete rows of a report with a saved model and overwrite ``scores``."""
    scores = load_model(report.sparkSession, model_path).score(
        report.filter(is_complete())
    )
    return replace_table(
        scores.select(*IDS, *FEATURES, "prediction"), f"{output_dir}/scores"
    )


def save_model(model: RefundModel, output_dir: str) -> str:
    """Overwrite ``model`` and return its path. Write ``_line.json`` last, as a success marker."""
    path = f"{output_dir}/model"
    replace_table(model.dictionary, path)
    linear_params = model.line and dataclasses.asdict(model.line)
    publish_small_text(
        model.dictionary.sparkSession, f"{path}/_line.json", json.dumps(linear_params)
    )
    return path


def load_model(spark: SparkSession, path: str) -> RefundModel:
    """Load a model written by ``save_model``."""
    linear_params = json.loads(read_small_text(spark, f"{path}/_line.json"))
    dictionary = spark.read.schema(_DICTIONARY_SCHEMA).parquet(path)
    return RefundModel(dictionary, linear_params and LinearModel(**linear_params))
