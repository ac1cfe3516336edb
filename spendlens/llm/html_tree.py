"""Parse HTML into an element tree, inferring omitted optional tags as browsers do."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element categories from the parsing and rendering sections of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
    )
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}

# Scope boundaries: a tag cannot close an element outside the nearest of these.
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
# Start tag -> (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "a": ({"a"}, _SCOPE_TAGS),
}
# Represented by the root element. Head content is never displayed, wherever it appears.
_DOCUMENT_TAGS = {"html", "head", "body"}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class Document:
    """A parsed page with its ``root`` element and raw ``style_sheets``. Accepts any string."""

    def __init__(self, html: str):
        self.root = Element("body")
        self.style_sheets: list[str] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        html = re.sub(r"\r\n?", "\n", html.removeprefix("\ufeff")).replace("\0", "")
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, raw_attributes = match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                self._add_raw_text(
                    tag, raw_attributes, html[position : end_match.start()]
                )
                position = end_match.end()
            elif tag == "body":
                for name, value in _parse_attributes(raw_attributes).items():
                    self.root.attributes.setdefault(name, value)
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in TABLE_PART_TAGS:
            if not self._nearest({"table"}):
                return
            self._enter_table_part(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        element = Element(tag, _parse_attributes(raw_attributes))
        in_foreign_content = tag in ("svg", "math") or self._nearest({"svg", "math"})
        if tag in VOID_TAGS or in_foreign_content and raw_attributes.endswith("/"):
            self._open[-1].children.append(element)
        else:
            self._push(element)

    def _enter_table_part(self, tag: str) -> None:
        """Close all elements inside the required parent of ``tag``, creating it if omitted."""
        parent_tags = (
            {"tr"} if tag in CELL_TAGS else ROW_GROUP_TAGS if tag == "tr" else {"table"}
        )
        depth = self._nearest(parent_tags)
        if depth >= self._nearest({"table"}):
            self._pop_to(depth + 1)
        else:
            implied_tag = "tr" if tag in CELL_TAGS else "tbody"
            self._enter_table_part(implied_tag)
            self._push(Element(implied_tag))

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag != "body":
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self._start("br", "")
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        elif (
            not self._close(
                {tag}, _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
            )
            and tag == "p"
        ):
            self._open[-1].children.append(Element("p"))

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        """Close the innermost element in ``tags`` unless one of ``boundary_tags`` is open in it.

        If an inline element closes inside a block, the block stays open and its existing content
        is wrapped in a copy of the inline element.
        """
        depth = self._nearest(tags)
        if not depth or depth < self._nearest(boundary_tags):
            return False
        tag = self._open[depth].tag
        block_depth = self._nearest(BLOCK_TAGS)
        if (
            tag in BLOCK_TAGS
            or tag in _SCOPE_TAGS
            or tag in TABLE_PART_TAGS
            or block_depth < depth
        ):
            self._pop_to(depth)
        else:
            inline = self._open[depth]
            block = self._open[block_depth - 1].children.pop()
            block.children = [Element(inline.tag, inline.attributes, block.children)]
            self._pop_to(depth)
            self._push(block)
        return True

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_unescape(text))

    def _add_raw_text(self, tag: str, raw_attributes: str, text: str) -> None:
        element = Element(
            tag,
            _parse_attributes(raw_attributes),
            [text if tag == "xmp" else _unescape(text)],
        )
        self._open[-1].children.append(element)
        if tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.style_sheets.append(text)


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes, lowercasing names and keeping the first value of any duplicate."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes)) if raw_attributes else ()
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}


def _unescape(text: str) -> str:
    # Replace oversized numeric character references, which could exceed the ``int`` digit limit.
    return unescape(
        re.sub(r"&#[0-9]{100,};?", "\ufffd", text) if "&#" in text else text
    )
