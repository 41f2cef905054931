"""A lenient, linear-time HTML parser that produces an element tree and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Standard HTML element categories: void elements (no content), raw text elements (content is not markup) and
# block-level elements (which start and end a line of text).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
    tr ul""".split()
)

# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADING_TAGS, tuple(sorted(HEADING_TAGS))),
}

# The parser skips these tags, so text belongs to the page even if they are misplaced or missing.
DOCUMENT_STRUCTURE_TAGS = frozenset(("html", "head", "body"))

MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

# Used to truncate long numeric references: int() rejects thousands of digits, and no code point has more than seven.
LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A tree node. ``parent`` and ``block`` (the nearest block, itself or an ancestor) index into ``Page.elements``."""

    tag: str
    attributes: str
    parent: int
    block: int


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, starting with a synthetic root. Each entry of ``blocks`` is a list of
    (element index, text) fragments.
    """

    def __init__(self, html: str):
        self.elements = [Element("html", "", 0, 0)]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        self._current = 0
        self._open = Counter()
        offset = 0
        while match := MARKUP.search(html, offset):
            self._text(html[offset : match.start()])
            offset = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in DOCUMENT_STRUCTURE_TAGS:
                continue
            if self.blocks[-1] and (tag in BLOCK_TAGS or tag == "br"):
                self.blocks.append([])
            if is_end_tag:
                self._close(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                offset = RAW_TEXT_END_PATTERNS[tag].search(html, offset).start()
        self._text(html[offset:])

    def _text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(LONG_NUMERIC_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.blocks[-1].append((self._current, decoded))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            while (
                block_tag := self.elements[self.elements[self._current].block].tag
            ) in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        elif tag == "a":
            self._close("a")
        is_self_closing = tag not in BLOCK_TAGS and (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        )
        if tag not in VOID_TAGS and not is_self_closing:
            index, parent = len(self.elements), self._current
            block = index if tag in BLOCK_TAGS else self.elements[parent].block
            self.elements.append(Element(tag, attributes, parent, block))
            self._current = index
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the nearest open ``tag`` and its descendants. An inline end tag closes no block other than ``<p>``."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self.elements[self._current]
            if (
                element.tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and element.tag != "p"
            ):
                return
            closed_tag, self._current = element.tag, element.parent
            self._open[closed_tag] -= 1
