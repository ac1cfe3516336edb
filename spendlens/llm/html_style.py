"""Resolve the ``display``, ``visibility`` and ``white-space`` CSS properties of a page's elements.

Supports tag, class, id and attribute selectors with descendant and child combinators. Other
selectors and conditional rules, such as screen-width media queries, are ignored. Cascade precedence
is importance, then inline styles, then specificity, then source order.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from spendlens.llm.html_tree import Document, Element

# (property, value, important), where the last item is empty unless marked !important.
Declaration = tuple[str, str, str]

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_CSS_CHUNK = re.compile(r"([^{}]*)([{}]|\Z)")
_SCREEN_MEDIA_QUERY = re.compile(r"@media\s+(only\s+)?(all|screen)", re.IGNORECASE)
_SELECTOR_PART = re.compile(
    r"""(\s*+>\s*+|\s++)|([.#]?[\w-]++|\*)|\[([\w-]++)(?:=("[^"]*+"|'[^']*+'|[\w-]++))?\]"""
)
_SELECTOR = re.compile(f"(?:{_SELECTOR_PART.pattern})++")


@dataclass(frozen=True, eq=False)
class _Step:
    """A compound selector, linked to the preceding step that a parent or ancestor must match."""

    traits: frozenset[str]
    before: "_Step | None"
    is_child: bool


class Styles:
    """Style resolver for one page. Selectors are matched in a single top-down traversal."""

    def __init__(self, document: Document):
        self._steps: dict[str, list[_Step]] = defaultdict(list)
        self._rules: dict[_Step, tuple[tuple[int, ...], list[Declaration]]] = {}
        self._matched: dict[Element, list[Declaration]] = {}
        for sheet in document.style_sheets:
            for selector, declarations in _rules(sheet):
                self._add(selector, declarations)
        if self._rules:
            self._match(document.root)

    def of(self, element: Element) -> dict[str, str]:
        declarations = self._matched.get(element, [])
        if "style" in element.attributes:
            declarations = declarations + _DECLARATION.findall(
                element.attributes["style"].lower()
            )
        if not declarations:
            return {}
        return {
            name: value
            for name, value, _ in sorted(declarations, key=lambda d: bool(d[2]))
        }

    def _add(self, selector: str, declarations: list[Declaration]) -> None:
        compounds: list[tuple[bool, set[str]]] = [(False, set())]
        for combinator, name, attribute, value in _SELECTOR_PART.findall(selector):
            if combinator:
                compounds.append((">" in combinator, set()))
            elif name:
                compounds[-1][1].add(name if name[0] in ".#" else name.lower())
            else:
                compounds[-1][1].add(
                    f"[{attribute.lower()}" + (value and "=" + value.strip("\"'"))
                )
        if not all(keys for _, keys in compounds):
            return
        step = None
        for is_child, keys in compounds:
            step = _Step(frozenset(keys), step, is_child)
            self._steps[min(keys)].append(step)
        prefixes = [key[0] for _, keys in compounds for key in keys - {"*"}]
        num_ids, num_classes = prefixes.count("#"), prefixes.count(
            "."
        ) + prefixes.count("[")
        self._rules[step] = (
            num_ids,
            num_classes,
            len(prefixes),
            len(self._rules),
        ), declarations

    def _match(self, root: Element) -> None:
        stack = [(root, frozenset(), frozenset())]
        while stack:
            element, parent_steps, ancestor_steps = stack.pop()
            keys = _get_selector_keys(element)
            matched = frozenset(
                step
                for key in keys
                for step in self._steps.get(key, ())
                if step.traits <= keys
                if not step.before
                or step.before in (parent_steps if step.is_child else ancestor_steps)
            )
            rules = sorted(self._rules[step] for step in matched if step in self._rules)
            self._matched[element] = [
                decl for _, declarations in rules for decl in declarations
            ]
            path_steps = (
                ancestor_steps
                if matched <= ancestor_steps
                else ancestor_steps | matched
            )
            stack += [
                (c, matched, path_steps)
                for c in element.children
                if isinstance(c, Element)
            ]


def _rules(sheet: str) -> Iterator[tuple[str, list[Declaration]]]:
    preludes: list[str] = []
    condition_depth = 0
    for text, brace in _CSS_CHUNK.findall(_COMMENT.sub("", sheet)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
            condition_depth += not _SCREEN_MEDIA_QUERY.fullmatch(preludes[-1])
        elif preludes:
            prelude, declarations = preludes.pop(), _DECLARATION.findall(text.lower())
            condition_depth -= not _SCREEN_MEDIA_QUERY.fullmatch(prelude)
            if declarations and not condition_depth:
                # The commas inside a function such as :not(a, b, c) do not separate selectors.
                selectors = map(str.strip, re.sub(r"\([^)]*", "(", prelude).split(","))
                yield from (
                    (sel, declarations) for sel in selectors if _SELECTOR.fullmatch(sel)
                )


def _get_selector_keys(element: Element) -> set[str]:
    attributes = element.attributes
    return {
        "*",
        element.tag,
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
        *(f"[{name}" for name in attributes),
        *(f"[{name}={value}" for name, value in attributes.items()),
    }
