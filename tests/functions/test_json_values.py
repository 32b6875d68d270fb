"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

from pyspark.sql import functions as F

from signalbox.functions import json_values
from tests.building import evaluate_column_function

MALFORMED_JSON = [
    "[{}] [{}]",
    "[{}],[{}]",
    "[{}]]",
    "[{}]]}",
    "{}] x",
    '[{"a": "b',
    "[{'a': 1}]",
    "[{},]",
]
MALFORMED_JSON += ['[{"a": NaN}]', "", " ", "NaN", "null", "{}", '""', None]


def assert_function_outputs(spark, function, expected):
    def parse_and_apply(text):
        return function(
            json_values.parse_json_array(F.concat(F.lit("["), text, F.lit("]")))[0]
        )

    assert (
        dict(zip(expected, evaluate_column_function(spark, parse_and_apply, expected)))
        == expected
    )


def test_parsers_accept_only_a_single_well_formed_array(spark):
    texts = [' [{"a": 2}, {}]\n', "[]", *MALFORMED_JSON]
    for parse in (
        json_values.parse_json_array,
        lambda text: json_values.parse_records(text, "a: int"),
    ):
        sizes = evaluate_column_function(
            spark, lambda text: F.array_size(parse(text)), texts
        )
        assert sizes == [2, 0] + [None] * len(MALFORMED_JSON)


def test_parse_records_returns_null_on_schema_mismatch(spark):
    mismatches = [
        '[{"a": [1, "2"]}]',
        '[{"a": [1.0]}]',
        '[{"a": 1}]',
        "[{}, null]",
        "[{}, 5]",
        "[[]]",
    ]
    texts = ['[{"a": [1]}]', *mismatches]
    actual = evaluate_column_function(
        spark, lambda text: json_values.parse_records(text, "a: array<int>"), texts
    )
    assert actual == [[{"a": [1]}]] + [None] * len(mismatches)


def test_json_type_identifies_each_type(spark):
    expected = {
        "null": "null",
        "true": "boolean",
        '"[]"': "string",
        "[]": "array",
        "{}": "object",
    }
    numbers = dict.fromkeys(["1", "-0.5", "1e300", "1e999", str(10**30)], "number")
    assert_function_outputs(
        spark, json_values.json_type, {**expected, **numbers, '"true"': "string"}
    )


def test_as_text_decodes_strings_and_strips_markers(spark):
    expected = {
        '""': "",
        '"\'"': "'",
        r'"\"$1\\"': '"$1\\',
        r'"\u00e9"': "é",
        "70": "70",
        "[]": None,
    }
    assert_function_outputs(spark, json_values.as_text, expected)


def test_is_integer_rejects_quotes_fractions_and_exponents(spark):
    non_integers = dict.fromkeys(['"4"', "4.0", "4e0", "true", "[4]"], False)
    integers = dict.fromkeys(["-4", str(10**20), str(10**40)], True)
    assert_function_outputs(spark, json_values.is_integer, {**integers, **non_integers})
