"""String functions that treat text literally and are sensitive to case and whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_occurrences(text: Column, phrase: Column) -> Column:
    """Count non-overlapping occurrences of ``phrase`` in ``text``; return 0 for an empty phrase."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, phrase))
    return (removed_bytes / F.greatest(F.octet_length(phrase), F.lit(1))).cast("int")


def rarest_character(text: Column) -> Column:
    """Return the least frequent non-space code point (the first on ties), or null if there is none."""
    characters = F.array_except(F.split(text, ""), F.array(F.lit(" "), F.lit("")))
    character_counts = F.transform(
        characters,
        lambda character, index: F.struct(
            count_occurrences(text, character).alias("count"),
            index.alias("place"),
            character.alias("character"),
        ),
    )
    return F.array_min(character_counts)["character"]


def fill_spaces(text: Column) -> Column:
    """Replace each space with the text's rarest character. Text with only spaces is unchanged."""
    return F.replace(text, F.lit(" "), F.coalesce(rarest_character(text), F.lit(" ")))


def digit_shape(text: Column) -> Column:
    """Replace each run of ASCII digits with ``#`` to normalise ids and codes."""
    return F.regexp_replace(text, "[0-9]+", "#")


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest for use in compact keys, or null for null input."""
    return F.unhex(F.sha2(text, 256))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null.

    Spark's casts tolerate padding, case differences and missing parts; this guard makes them strict.
    """
    return F.when(matches_pattern(text, pattern), text)
