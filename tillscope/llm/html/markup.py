"""A lenient, linear-time HTML parser that produces elements and text runs.

Unclosed elements are closed following browser behavior in common cases, and unmatched end tags are
ignored. Parsing is iterative, so there is no limit on nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:{_ATTRIBUTES}(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits; eight suffice to validate a code point.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("""
article aside body center details dialog div fieldset footer form header main menu nav section td
""".split())
BLOCKS = HEADINGS | CONTAINERS | frozenset("""
address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary table tbody
tfoot th thead tr ul
""".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i s small span strong sub sup u".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_ANY_BLOCK = "any block"
# A start tag implicitly closes an open element in the first set, unless a scope boundary from the
# second set lies between them.
_CELL = ({"td", "th"}, {"table"})
_TERM = ({"dd", "dt"}, {"dl"})
_IMPLIED_ENDS = {
    "a": ({"a"}, {_ANY_BLOCK}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "tr": ({"tr"}, {"table"}),
    "td": _CELL,
    "th": _CELL,
    "dd": _TERM,
    "dt": _TERM,
}


@dataclass(slots=True)
class Element:
    """An HTML element whose text is ``runs[first_run:end_run]`` of its page.

    ``own_characters`` counts direct text only. The other counts include descendants.
    """

    tag: str
    attributes: str
    parent: int
    first_run: int
    end_run: int = 0
    own_characters: int = 0
    characters: int = 0
    linked_characters: int = 0
    links: int = 0
    has_headline: bool = False
    has_main: bool = False

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes.lower()


class Page:
    """A parsed page with text ``runs`` and ``elements`` in document order, starting at the body.

    Scripts, styles and comments are skipped. A space is inserted at each block boundary.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", "", -1, 0)]
        self.runs = []
        self._open, self._depths = [0], defaultdict(list)
        parts = _MARKUP.split(_LONG_REFERENCE.sub(r"&#\1", html))
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for is_end, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if is_end:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._close_from(1)
        self.elements[0].end_run = len(self.runs)
        self.elements[0].characters += self.elements[0].own_characters

    def _add_text(self, text: str) -> None:
        self.runs.append(unescape(text))
        self.elements[self._open[-1]].own_characters += len(self.runs[-1].strip())

    def _depth_of(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or zero if none."""
        max_depth = 0
        for tag in tags:
            if (depths := self._depths[tag]) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self.elements[self._open.pop()]
            self._depths[element.tag].pop()
            element.end_run = len(self.runs)
            if element.tag in BLOCKS:
                self._depths[_ANY_BLOCK].pop()
                self.runs.append(" ")
            element.characters += element.own_characters
            if element.is_link:
                element.linked_characters, element.links = element.characters, 1
            parent = self.elements[element.parent]
            parent.characters += element.characters
            parent.linked_characters += element.linked_characters
            parent.links += element.links
            parent.has_headline |= element.has_headline or element.tag == "h1"
            parent.has_main |= element.has_main or element.tag == "main"

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_ENDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
            if (depth := self._depth_of(tags_to_close)) and depth > self._depth_of(
                scope_tags
            ):
                self._close_from(depth)
        if tag in BLOCKS and self._depths["p"]:
            self._close_from(self._depths["p"][-1])
        if tag in BLOCKS or tag == "br":
            self.runs.append(" ")
        if tag in _VOID_TAGS or tag in ("svg", "math") and attributes.endswith("/"):
            return
        self._depths[tag].append(len(self._open))
        if tag in BLOCKS:
            self._depths[_ANY_BLOCK].append(len(self._open))
        self.elements.append(Element(tag, attributes, self._open[-1], len(self.runs)))
        self._open.append(len(self.elements) - 1)

    def _end(self, tag: str) -> None:
        depth = self._depth_of(HEADINGS if tag in HEADINGS else [tag])
        # An inline end tag does not close block elements opened inside it.
        if depth and (
            tag not in _FORMATTING_TAGS or depth > self._depth_of([_ANY_BLOCK])
        ):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self.runs.append(" ")
