"""Tests for extracting visible text from HTML. All markup, valid or malformed, is synthetic."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalbox.llm.html_layout import MAX_TABLE_WIDTH
from signalbox.llm.html_text import extract_text, extract_page_text
from signalbox.llm.queries import page_texts
from signalbox.llm.tables import read_corpus_table
from tests.building import column
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

LAYOUT_CASES = {
    "<h1>Title</h1>\n<p>One  <b>bo</b>ld\n word<p>Two<br>lines<br><br>apart": (
        "Title\n\nOne bold word\n\nTwo\nlines\n\napart"
    ),
    "<div>a</div><div><div>b</div></div>c<hr>d": "a\nb\nc\n\nd",
    "<pre>\nif a:\n\tb  &lt; c\n\nd</pre>e": "if a:\n        b  < c\n\nd\n\ne",
    "a&nbsp;&nbsp;b &amp;amp; &copy &#x41; 1 < 2": "a  b &amp; © A 1 < 2",
    "<ul><li>a<ul><li>b<br>c<li>d</ul><li>e</ul>f": "- a\n  - b\n    c\n  - d\n- e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value='20'>d</ol>": "9. a\n10. b\n    c\n20. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<ol type=a start=26><li>x<li>y<li type=I value=1994>z<li value=0>w": (
        "z. x\naa. y\nMCMXCIV. z\n0. w"
    ),
    "<ol type=a style='list-style: inside lower-roman'><li>a<ul><li>b</ul><li>c": (
        "i. a\n   - b\nii. c"
    ),
    "<ul style='list-style-type:none'><li>a<li>b": "a\nb",
    "<style>li{display:inline-block}</style><ul><li>Home<li>Fares</ul>a": "Home Fares\n\na",
    "a<span style='display:block'>b</span>c<i style='display:inline'>d</i>": "a\nb\ncd",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  meaning\nnext\n\n  said"
    ),
    "<table><caption>Fares<tr><th>Station<th>Fare<tr><td>Elm<td>4</table>": (
        "Fares\nStation  Fare\nElm      4"
    ),
    "<table><td>a<br>long<td>b<tr><td><td>c": "a     b\nlong\n      c",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<td>d": (
        "a  b  c\n   wide one  d"
    ),
    "<table><tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": (
        "a  b   c  f\n   dd  e"
    ),
    "<table>stray<tr><div>also</div><td>cell</table><td>after": "stray\nalso\ncell\n\nafter",
    "<b>a<p>b</b>c</p>d</p>e</div></br>f": "a\n\nbc\n\nd\n\ne\nf",
}

VISIBILITY_CASES = {
    '<head><title>x</title><style>p{}</style><script>s="</p><!--"</script>a</body>b': "ab",
    "a<!-- x > --><?x?><![CDATA[x]]><template><p>x</template><noscript>x</noscript>b": "ab",
    "<p hidden>x<p>a<span style='DISPLAY: none !important'>x<i>x</i></span><dialog>x</dialog>": "a",
    "<div style=visibility:hidden>x<b style='visibility:visible'>a</b></div>": "a",
    "<p class='k ad'>x<p id=m>x<p>a<style>.ad, #m {display: none}": "a",
    "<style>@media print {.s {display: none}}</style><p class=s>a": "a",
    "<style>.ad{display:none}</style><p class=ad style='display:block'>a": "a",
    "<style>.off{display:none} .on{display:block}</style><p class='on off'>a": "a",
    "<style>.on{display:block} .off{display:none}</style><p class='off on'>x<p>a": "a",
    "<style>p#m{display:block} #m, p.k{display:none}</style><p id=m class=k>a<p class=k>x": "a",
    "<style>p{display:none!important} p{display:block}</style>a<p style='display:block'>x": "a",
    "<p style='display:none; /* shown */ display:block'>a": "a",
    "<span hidden><div>x</span></div>a": "a",
    "<a title='1 > 0' href=x/>a</a><svg><title>x</title><path/></svg><img alt=x>b": "ab",
    "<table><tr><td>a<template><tr><td>x</template></table>": "a",
    "a<script>x": "a",
    "a<a href='x": "a",
    "a<!-- x": "a",
}


class ReferenceTextExtractor(HTMLParser):
    """Extract text outside script, style and title tags using the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.text, self.skipping = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, _):
        self.skipping = tag in ("script", "style", "title")

    def handle_endtag(self, _):
        self.skipping = False

    def handle_data(self, data):
        self.text += "" if self.skipping else data


def keep_alphanumeric(text):
    return "".join(filter(str.isalnum, text))


@pytest.mark.parametrize(
    "html, text", [*LAYOUT_CASES.items(), *VISIBILITY_CASES.items()]
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert extract_page_text(html)[1] == text


TAGS = "a b br caption dd div h1 li ol option p pre table tbody td tr ul".split()
TAGS += [f"{tag} style=display:inline" for tag in ("li", "ol", "table", "td")]
TAGS += ["b style=display:block"]


@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=25,
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(tags):
    _, text = extract_page_text("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))
    assert sorted(w for w in text.split() if "w" in w) == sorted(
        f"w{n}" for n in range(len(tags))
    )


DEEP_NESTING_FRAGMENTS = ["<div>w", "<ul><li>w", "<table><td>w", "<b>w</i>"]
OVERSIZED_FRAGMENTS = [
    "<td colspan=999 rowspan=999>w",
    "<tr><td>w<br>",
    f"&#{'9' * 50} w",
]


@pytest.mark.parametrize("unit", DEEP_NESTING_FRAGMENTS + OVERSIZED_FRAGMENTS)
def test_adversarial_html_has_bounded_runtime_and_output_size(unit):
    start = time.process_time()
    _, text = extract_page_text("<table><td>" + unit * 10_000)
    assert text.count("w") == 10_000 and len(text) < 2_000_000
    assert time.process_time() - start < 10


def test_large_stylesheet_has_bounded_runtime():
    selectors = ",".join(f".c{i}" for i in range(10_000))
    stylesheet = (
        f"{selectors}{{{'display:none;' * 10_000}}}" + ".c1{display:block}" * 10_000
    )
    start = time.process_time()
    _, text = extract_page_text(
        f"<style>{stylesheet}</style>" + "<p class=c1>w<p class=c2>x" * 10_000
    )
    assert text.split() == ["w"] * 10_000 and time.process_time() - start < 10


def test_nested_table_padding_is_bounded():
    _, text = extract_page_text(
        ("<table>" + f"<td>{'x' * 80}" * 5 + "<td>") * 20 + "w<br>" * 100
    )
    assert max(map(len, text.split("\n")[1:])) <= MAX_TABLE_WIDTH + 1


def test_sample_page_text_matches_reference_parser(spark, data_dir):
    pages_df = read_corpus_table(spark, data_dir, "pages").filter(
        F.col("html").endswith(">")
    )
    joined_rows = page_texts(spark, data_dir).join(pages_df, "page_id").collect()
    assert joined_rows and all(
        keep_alphanumeric(row.text)
        == keep_alphanumeric(ReferenceTextExtractor(row.html).text)
        for row in joined_rows
    )


def test_handles_edge_case_rows(spark):
    html_values = [
        None,
        "",
        "<title> A\n&amp; B </title>",
        "plain",
        "plain",
        "<p>" + "word " * 500_000,
    ]
    pages_df = with_conflicting_columns(column(spark, "html string", html_values))
    pages_df = pages_df.withColumn("text", F.lit(1))
    assert_rows(
        extract_text(pages_df).select("title", F.length("text")),
        [
            (None, None),
            (None, 0),
            ("A & B", 0),
            (None, 5),
            (None, 5),
            (None, 2_499_999),
        ],
    )
    assert_conflicting_columns_preserved(extract_text(pages_df))
    assert rows(extract_text(column(spark, "html string", []))) == []
