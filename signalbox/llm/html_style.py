"""Resolve the subset of the CSS cascade that controls text visibility and layout.

Supported selectors are ``tag``, ``.class``, ``#id``, ``tag.class`` and ``tag#id``. As in a browser,
precedence is decided by ``!important``, then specificity, then source order.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_PROPERTIES = frozenset(["display", "list-style-type", "visibility", "white-space"])
_SHORTHANDS = {"list-style": "list-style-type"}
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)

# Specificity components, most significant first: inline style, id, class, tag.
_INLINE_SPECIFICITY = (True, False, False, False)


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in ascending order of cascade precedence."""

    important: bool
    specificity: tuple[bool, ...]
    place: tuple[int, int]
    name: str
    value: str


class StyleRules:
    """A page's stylesheet rules, excluding conditional group rules such as ``@media``."""

    def __init__(self, stylesheets: Iterable[str]):
        self._by_selector: dict[str, dict[str, _Declaration]] = {}
        for rule_no, (selectors, body) in enumerate(
            _parse_top_level_rules(stylesheets)
        ):
            declarations = _resolve_cascade(
                _parse_declarations(body, (), rule_no)
            ).values()
            for selector in map(
                str.strip, selectors.split(",") if declarations else ()
            ):
                specificity = (
                    False,
                    "#" in selector,
                    "." in selector,
                    selector[:1].isalpha(),
                )
                existing = self._by_selector.get(selector, {}).values()
                incoming = (
                    decl._replace(specificity=specificity) for decl in declarations
                )
                self._by_selector[selector] = _resolve_cascade([*existing, *incoming])

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the cascaded property values for an element with this tag and attributes."""
        matched = []
        if self._by_selector:
            names = [f".{name}" for name in attributes.get("class", "").split()]
            if "id" in attributes:
                names.append(f"#{attributes['id']}")
            for selector in (tag, *names, *(tag + name for name in names)):
                matched += self._by_selector.get(selector, {}).values()
        if "style" in attributes:
            matched += _parse_declarations(
                _COMMENT.sub("", attributes["style"]), _INLINE_SPECIFICITY, 0
            )
        return {decl.name: decl.value for decl in sorted(matched)}


def _parse_top_level_rules(stylesheets: Iterable[str]) -> Iterator[tuple[str, str]]:
    for stylesheet in stylesheets:
        parts = re.split("([{}])", _COMMENT.sub("", stylesheet))
        depth = 0
        for before, brace, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if brace == "{" and depth == 0:
                yield before.rpartition(";")[2], after
            depth = depth + 1 if brace == "{" else max(0, depth - 1)


def _parse_declarations(
    body: str, specificity: tuple[bool, ...], rule_no: int
) -> Iterator[_Declaration]:
    for index, declaration in enumerate(body.lower().split(";")):
        name, _, raw_value = map(str.strip, declaration.partition(":"))
        value, _, priority = map(str.strip, raw_value.partition("!"))
        if value and (name := _SHORTHANDS.get(name, name)) in _PROPERTIES:
            yield _Declaration(
                priority == "important", specificity, (rule_no, index), name, value
            )


def _resolve_cascade(declarations: Iterable[_Declaration]) -> dict[str, _Declaration]:
    return {decl.name: decl for decl in sorted(declarations)}
