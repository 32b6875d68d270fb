"""Pattern matching gives the same results whether patterns are inlined in the plan or joined."""

import pytest
from pyspark.sql import functions as F

from signalbox.operators.matching import (
    MAX_INLINE_PATTERN_BYTES,
    MAX_INLINE_PATTERNS,
    pattern_matches,
    with_contained_patterns,
)
from tests.building import column, make_df
from tests.comparing import assert_rows

SEARCH_PATTERNS = [
    "Jam",
    "Jam again",
    "jam",
    ".*",
    "é",
    "é",
    "🚆",
    "it's \\",
    "",
    None,
]
TEXTS = [
    "Jam again",
    "Jam again",
    "pyjamas.*",
    "café 🚆",
    "it's \\",
    "x" * 50_000 + "Jam",
    "",
    None,
]


def assert_pattern_matches(spark, texts, patterns, **options):
    patterns_df = make_df(spark, "number int, needle string", enumerate(patterns))
    texts_df = column(spark, "text string", texts)
    matched = with_contained_patterns(
        texts_df, "text", patterns_df, "needle", **options
    )

    def find_pattern_ids(text):
        return [
            n
            for n, pattern in enumerate(patterns)
            if pattern is not None and pattern in text
        ]

    assert_rows(
        matched.select("text", F.sort_array("found.number")),
        [(text, None if text is None else find_pattern_ids(text)) for text in texts],
    )
    assert_rows(
        pattern_matches(texts_df, "text", patterns_df, "needle", **options).select(
            "text", "number"
        ),
        [
            (text, pattern_id)
            for text in texts
            if text is not None
            for pattern_id in find_pattern_ids(text)
        ],
    )


@pytest.mark.parametrize("max_inline", [100, 2])
def test_patterns_match_as_literal_substrings(spark, max_inline):
    assert_pattern_matches(spark, TEXTS, SEARCH_PATTERNS, max_inline=max_inline)


def test_empty_pattern_table_matches_nothing(spark):
    assert_pattern_matches(spark, TEXTS, [])


@pytest.mark.parametrize("count", [MAX_INLINE_PATTERNS, MAX_INLINE_PATTERNS + 1, 1_025])
def test_handles_pattern_counts_at_and_above_inline_limit(spark, count):
    patterns = [f"code {n};" for n in range(count)]
    assert_pattern_matches(spark, [f"code 0; code {count - 1};", "code 7"], patterns)


def test_handles_patterns_exceeding_inline_byte_limit(spark):
    pattern = "n" * MAX_INLINE_PATTERN_BYTES
    assert_pattern_matches(spark, [pattern + "!", pattern[1:]], [pattern, "!"])
