"""Segment an HTML page into text blocks and the elements that enclose them."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from html.parser import HTMLParser
from itertools import accumulate

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that hold code, controls or fallback content rather than body text.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Maps a start tag to the open elements it implicitly closes. `<p>` is handled separately.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Block:
    """A text block. `depth` counts the block-level ancestors shared with the previous block."""

    text: str
    link_share: float
    tag: str
    depth: int


@dataclass(eq=False)
class Element:
    """An HTML element that fully encloses the blocks in the index range `[first, stop)`."""

    tag: str
    attributes: dict[str, str]
    first: int
    stop: int = 0


@dataclass
class Page:
    """The blocks and elements of a parsed page, both in document order."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    def nesting(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of the given elements enclose each block."""
        deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.stop] -= 1
        return list(accumulate(deltas[:-1]))

    def only(self, mask: list[bool]) -> "Page":
        """Return a page with the blocks selected by `mask`, dropping any elements left empty."""
        blocks, depths = [], []
        for block, is_selected in zip(self.blocks, mask):
            depths.append(block.depth)
            if is_selected:
                blocks.append(
                    Block(block.text, block.link_share, block.tag, min(depths))
                )
                depths = []
        index_map = [0, *accumulate(mask)]
        reindexed = (
            replace(e, first=index_map[e.first], stop=index_map[e.stop])
            for e in self.elements
        )
        return Page(
            blocks, [element for element in reindexed if element.first < element.stop]
        )


def _is_non_content(element: Element) -> bool:
    attributes = element.attributes
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    hidden = hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    return element.tag in NON_CONTENT_TAGS or (
        hidden and element.tag not in ("html", "body")
    )


class _Segmenter(HTMLParser):
    """Parser that builds a `Page`, closing unclosed elements as a browser would."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._open: list[Element] = []
        self._open_tags = Counter()
        self._open_blocks: list[str] = []
        self._silenced_by: Element | None = None
        self._link: Element | None = None
        self._parts: list[str] = []
        self._link_chars = 0
        self._closed_since_text: list[Element] = []
        self._after_break = False
        self._least_depth = 0

    def _end_block(self) -> None:
        if self._parts:
            words = "".join(self._parts).split()
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            tag = self._open_blocks[-1] if self._open_blocks else "body"
            self.page.blocks.append(Block(text, link_density, tag, self._least_depth))
            self._parts, self._link_chars, self._least_depth = (
                [],
                0,
                len(self._open_blocks),
            )
            while self._closed_since_text:
                self._closed_since_text.pop().stop = len(self.page.blocks)

    def _close_innermost(self) -> str:
        element = self._open.pop()
        if element.tag in BLOCK_TAGS:
            if self._silenced_by in (None, element):
                self._end_block()
            self._open_blocks.pop()
            self._least_depth = min(self._least_depth, len(self._open_blocks))
        element.stop = len(self.page.blocks)
        if self._parts:
            # The element also encloses the pending block, unless more text follows in that block.
            self._closed_since_text.append(element)
        self._open_tags[element.tag] -= 1
        if element is self._silenced_by:
            self._silenced_by = None
        if element is self._link:
            self._link = None
        return element.tag

    def handle_starttag(self, tag, attrs):
        if tag == "br" and not self._silenced_by:
            # Treat one `<br>` as whitespace. Many pages use two in a row as a paragraph break.
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag in BLOCK_TAGS:
            tags_to_close = {"p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())}
            while (
                self._open_blocks
                and self._open_blocks[-1] in tags_to_close
                and not self._in_fallback()
            ):
                self.handle_endtag(self._open_blocks[-1])
            if not self._silenced_by:
                self._end_block()
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag, attributes, len(self.page.blocks) + bool(self._parts))
        self.page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(tag)
        if not self._silenced_by and _is_non_content(element):
            self._silenced_by = element
        if tag == "a" and "href" in attributes:
            self._link = element

    def _in_fallback(self) -> bool:
        return (
            self._silenced_by is not None and self._silenced_by.tag in NON_CONTENT_TAGS
        )

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in BLOCK_TAGS and not self._silenced_by:
            self._end_block()

    def handle_data(self, data):
        if self._silenced_by or not data:
            return
        if not data.isspace():
            self._after_break = False
            self._closed_since_text.clear()
            if self._link:
                self._link_chars += sum(map(len, data.split()))
        elif not self._parts:
            return
        self._parts.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self):
        # Browsers drop an unterminated tag or comment. The base class would keep it as text and
        # rescan the rest of the page for each `<` in it, which takes quadratic time.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._open:
            self._close_innermost()


def split_page(html: str) -> Page:
    """Split possibly malformed HTML at block-level tags, decoding character references."""
    segmenter = _Segmenter()
    # Truncate decimal character references: `int()` rejects thousands of digits, and no valid code
    # point has more than seven.
    segmenter.feed(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.removeprefix("\ufeff"))
    )
    segmenter.close()
    page = segmenter.page
    return Page(
        page.blocks,
        [element for element in page.elements if element.first < element.stop],
    )
