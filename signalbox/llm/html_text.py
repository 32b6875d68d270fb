"""Extract all visible text from web pages, preserving its layout."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.batches import iter_text_batches
from signalbox.llm.html_layout import collapse_whitespace, render
from signalbox.llm.html_tree import parse

_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``title`` and ``text`` columns to ``pages``, replacing any with the same names.

    Blocks get their own lines, with a blank line around paragraphs, headings, lists and tables.
    List items get the marker for their list style and are indented by depth, table cells are padded
    into columns, and preformatted text keeps its whitespace. CSS ``display`` can switch an element
    between block and inline layout. Navigation and footers are visible, so they are retained.

    Scripts, styles, comments, templates and fallback content are dropped. So is content hidden by
    the ``hidden`` attribute or by ``display`` or ``visibility``, whether set inline or by a tag,
    class or id rule in a style element. Linked stylesheets are not fetched and scripts are not run.

    Malformed or truncated markup is parsed on a best-effort basis. ``text`` is null for a null page
    and empty for a page with no visible text. ``title`` is null if the page has none. Rows are
    processed independently, so no shuffle is needed.
    """

    @F.arrow_udf("struct<title: string, text: string>")
    def render_pages(html_array: pa.Array) -> pa.Array:
        batches = iter_text_batches(html_array)
        return pa.concat_arrays(
            [pa.array(map(extract_page_text, batch), _PAGE_TYPE) for batch in batches]
        )

    page = render_pages(column)
    return pages.withColumns(
        {"title": page.title, "text": F.when(F.isnotnull(column), page.text)}
    )


def extract_page_text(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, title = parse(html)
    return title and collapse_whitespace(title), render(root)
