"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

from tests.building import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key row size draw origin rank pos before count runs fingerprint first score words columns"
    " values document _value _block _key_hash a.b odd`name"
).split()

_SYLLABLES = (
    "an be co du er fi go ha in jo ka lu me no op pra qui ro st tu ul ve wa yo".split()
)


def generate_text(seed, n_words=60, syllables=_SYLLABLES):
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_documents_df(spark, texts, sources=("web",)):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, assigning sources round-robin."""
    rows = [
        (
            doc_id,
            text,
            "en",
            sources[i % len(sources)],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(texts)
    ]
    return make_df(spark, SCHEMA, rows)


def with_conflicting_columns(df):
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df):
    """Assert that the columns added by ``with_conflicting_columns`` are present and unchanged."""
    table = df.toArrow()
    assert table.num_rows
    assert all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)
