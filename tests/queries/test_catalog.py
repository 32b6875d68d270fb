"""Check that the documentation lists every named query."""

import re
from pathlib import Path

from signalbox.queries.catalog import named_queries


def test_every_named_query_is_documented():
    markdown = (Path(__file__).parents[2] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE)) == sorted(
        named_queries()
    )
