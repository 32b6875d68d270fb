"""Tests for the ``constant`` and ``evaluate_once`` expression helpers."""

from pyspark.sql import functions as F

from signalbox.functions.constants import constant
from signalbox.functions.evaluation import evaluate_once
from tests.comparing import get_final_plan


def test_constant_preserves_special_characters(spark):
    value = {"it's": ["\\", "${user.name}", "'; --", "🚆\n"], "": []}
    assert (
        spark.range(1).select(constant(value, "map<string, array<string>>")).first()[0]
        == value
    )


def test_evaluate_once_prevents_reevaluation_in_filter(spark):
    expensive_expr = F.sha1(F.col("id").cast("string"))
    filtered = (
        spark.range(50)
        .select(evaluate_once(expensive_expr).alias("x"))
        .filter(F.col("x") > "8")
    )
    assert get_final_plan(filtered).count("sha1(") == 1
