"""Parse real-world HTML into a tree of visible content.

Omitted optional tags are inferred as in a browser, and hidden content is excluded from the tree.
The parser accepts any input and runs in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

from signalbox.llm.html_style import StyleRules

# Content nested deeper than this is flattened into its ancestor at this depth.
MAX_DEPTH = 128

# Element categories, as defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li listing main nav p pre search section summary table"
    " xmp".split()
).union(HEADINGS, LISTS, TABLE_PARTS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style title".split()
)
_HIDDEN_TAGS = _HIDDEN_TEXT_TAGS.union(
    "audio canvas datalist desc metadata rp template video".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_TABLE_SCOPES = frozenset("table template".split())
_SCOPES = CELLS | _TABLE_SCOPES | {"caption", "object"}
_FOREIGN_TAGS = ("math", "svg")
_WRAPPER_TAGS = frozenset("body colgroup head html".split())

# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS),
    "li": ({"li"}, LISTS | _SCOPES),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "tr": ({"tr", "caption"}, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"} | _SCOPES)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPES)),
    **dict.fromkeys(
        ROW_GROUPS | {"caption"}, (ROW_GROUPS | {"caption"}, _TABLE_SCOPES)
    ),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)|\Z", re.IGNORECASE)
    for tag in _HIDDEN_TEXT_TAGS | {"textarea", "xmp"}
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,}+")


class Element:
    """An HTML element with its declared ``style`` and visible ``children`` (elements and text)."""

    __slots__ = (
        "tag",
        "attributes",
        "style",
        "children",
        "displayed",
        "visible",
        "preformatted",
    )

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.style = {}
        self.children = []
        self.displayed = True
        self.visible = True
        self.preformatted = False


def parse(html: str) -> tuple[Element, str | None]:
    """Parse HTML and return the root of its visible content and the page title, if any."""
    tokens = list(
        _tokenise(html.lstrip("\ufeff").replace("\r\n", "\n").replace("\0", ""))
    )
    builder = _TreeBuilder(
        StyleRules(text for tag, _, _, text in tokens if tag == "style")
    )
    for tag, end_tag, attributes, text in tokens:
        if end_tag:
            builder.end(end_tag)
        elif tag:
            builder.start(tag, attributes)
        if text:
            builder.text(text)
    return builder.open[0], builder.title


def _tokenise(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (start tag, end tag, attributes, trailing text) for each markup token."""
    position, tag, end_tag, attributes = 0, "", "", ""
    while True:
        is_raw = tag in _RAW_TEXT_ENDS and not attributes.endswith("/")
        search_start = (
            _RAW_TEXT_ENDS[tag].search(html, position).start() if is_raw else position
        )
        markup = _MARKUP.search(html, search_start)
        yield tag, end_tag, attributes, html[
            position : markup.start() if markup else None
        ]
        if not markup:
            return
        slash, name, attributes = markup.groups("")
        tag, end_tag = ("", name.lower()) if slash else (name.lower(), "")
        position = markup.end()


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source)
    return {name.lower(): "".join(values) for name, *values in reversed(matches)}


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag for constant-time lookups."""

    def __init__(self, rules: StyleRules):
        self.rules, self.title = rules, None
        self.open = [Element("body", {})]
        self.places = defaultdict(list)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _WRAPPER_TAGS or (tag in TABLE_PARTS and "table" not in self.places):
            return
        if tag in BLOCKS and "p" in self.places:
            self._close({"p"}, _SCOPES)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "tr" and self._innermost(ROW_GROUPS) < self._innermost(_TABLE_SCOPES):
            self.start("tbody")
        if tag in CELLS and self._innermost({"tr"}) < self._innermost(_TABLE_SCOPES):
            self.start("tr")
        if tag in TABLE_PARTS:
            self._pop_to(self._innermost(ROW_GROUPS | _TABLE_SCOPES | {"tr"}) + 1)
        self._push(Element(tag, _parse_attributes(attributes) if attributes else {}))
        is_self_closing = attributes.endswith("/") and (
            tag in _RAW_TEXT_ENDS or self._innermost(_FOREIGN_TAGS)
        )
        if tag in _VOID_TAGS or is_self_closing:
            self._pop_to(len(self.open) - 1)

    def end(self, tag: str) -> None:
        if tag in _WRAPPER_TAGS:
            return
        if self.open[-1].tag == tag:
            self._pop_to(len(self.open) - 1)
        elif tag == "br":
            self.start(tag)
        elif tag == "table" or tag in TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPES)
        elif tag in BLOCKS:
            if (
                not self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPES)
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        elif tag in _HIDDEN_TAGS or tag in _SCOPES:
            self._close({tag}, ())
        elif not self._close({tag}, BLOCKS) and self._innermost(
            {tag}
        ) > self._innermost(_SCOPES):
            self._outlive(self._innermost({tag}))

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if "&" in text and parent.tag != "xmp":
            text = unescape(_OVERLONG_REFERENCE.sub("&#65533", text))
        if (
            parent.tag == "title"
            and self.title is None
            and not self._innermost(_FOREIGN_TAGS)
        ):
            self.title = text
        if parent.displayed and parent.visible:
            parent.children.append(text)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            (self.places[tag][-1] for tag in self.places.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        index = self._innermost(tags)
        if in_scope := index > 0 and index >= self._innermost(scope_tags):
            self._pop_to(index)
        return in_scope

    def _outlive(self, index: int) -> None:
        """Close a misnested inline element while leaving the blocks inside it open.

        Content that follows those blocks is appended to the inline element's parent.
        """
        parent = self.open[index - 1]
        placeholder = Element(self.open[index].tag, {})
        for name in ("children", "displayed", "visible", "preformatted"):
            setattr(placeholder, name, getattr(parent, name))
        self.open[index] = placeholder

    def _push(self, element: Element) -> None:
        parent = self.open[-1]
        self._apply_style(element, parent)
        if element.displayed and len(self.open) <= MAX_DEPTH:
            parent.children.append(element)
        elif element.displayed:
            element.children = parent.children
            self._mark_edge(element)
        self.places[element.tag].append(len(self.open))
        self.open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.places[element.tag].pop()
            if not self.places[element.tag]:
                del self.places[element.tag]
            if len(self.open) > MAX_DEPTH:
                self._mark_edge(element)

    @staticmethod
    def _mark_edge(element: Element) -> None:
        """Preserve the line break at the boundary of a block flattened beyond ``MAX_DEPTH``."""
        if element.tag in BLOCKS or element.tag == "br":
            element.children.append(Element("div", {}))

    def _apply_style(self, element: Element, parent: Element) -> None:
        tag, attributes = element.tag, element.attributes
        element.style = style = self.rules.style_of(tag, attributes)
        hidden_by_default = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = style.get("display", "none" if hidden_by_default else "")
        element.displayed = (
            parent.displayed and tag not in _HIDDEN_TAGS and display != "none"
        )
        visibility = style.get("visibility", "inherit")
        is_visible = visibility not in ("hidden", "collapse")
        element.visible = parent.visible if visibility == "inherit" else is_visible
        pre_by_default = parent.preformatted or tag in _PREFORMATTED_TAGS
        element.preformatted = style.get(
            "white-space", "pre" if pre_by_default else ""
        ).startswith("pre")
