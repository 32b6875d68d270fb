"""Tests that the text functions match plain Python, including on special characters."""

import random
from collections import Counter

from pyspark.sql import functions as F

from signalbox.functions import text
from tests.building import evaluate_column_function, make_df
from tests.comparing import assert_rows

ALPHABET = "aab  .*\\$é🚆\t\n "


def random_texts(seed, count, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ALPHABET, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_count_occurrences_counts_literal_non_overlapping_matches(spark):
    pairs = [
        ("aaa", "aa"),
        ("abc", ""),
        *zip(random_texts(1, 500, 40), random_texts(2, 500, 2)),
    ]
    result = make_df(spark, "text string, phrase string", pairs).withColumn(
        "n", text.count_occurrences(F.col("text"), F.col("phrase"))
    )
    assert_rows(
        result,
        [
            (value, phrase, value.count(phrase) if phrase else 0)
            for value, phrase in pairs
        ],
    )


def test_fill_spaces_uses_first_least_frequent_character(spark):
    def fill_spaces_in_python(remark):
        counts = Counter(remark.replace(" ", ""))
        ranked = sorted(
            counts, key=lambda character: (counts[character], remark.index(character))
        )
        return remark.replace(" ", ranked[0]) if ranked else remark

    remarks = [*random_texts(3, 500, 30), "x " + "ab " * 30_000 + "xy"]
    assert evaluate_column_function(spark, text.fill_spaces, remarks) == list(
        map(fill_spaces_in_python, remarks)
    )


def test_fill_spaces_matches_known_examples(spark):
    expected = {
        "dbc deb abed gade": "dbccdebcabedcgade",
        "   ": "   ",
        "": "",
        None: None,
    }
    assert evaluate_column_function(spark, text.fill_spaces, expected) == list(
        expected.values()
    )


def test_digit_shape_masks_only_ascii_digits(spark):
    masked = evaluate_column_function(
        spark, text.digit_shape, ["Car 007, seat 1.5", "١٢", "", None]
    )
    assert masked == ["Car #, seat #.#", "١٢", "", None]


def test_digest_hashes_entire_string(spark):
    long_prefix = "x" * 100_000
    *digests, null_digest = evaluate_column_function(
        spark, text.digest, [long_prefix + "a", long_prefix + "b", "", None]
    )
    assert len(set(digests)) == 3
    assert null_digest is None


def test_null_unless_matches_rejects_trailing_newline(spark):
    actual = evaluate_column_function(
        spark, lambda value: text.null_unless_matches(value, "a|b"), ["a", "b\n", "ab"]
    )
    assert actual == ["a", None, None]
