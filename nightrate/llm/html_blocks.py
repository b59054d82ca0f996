"""Segment a web page into blocks of visible text, each with its position in the DOM tree."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

from nightrate.llm.page_parts import extract_attribute_keywords

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to any open paragraph.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """A block-level element. Elements are indexed in document order, so a parent precedes its children."""

    tag: str
    css_class: str | None
    names: frozenset[str]
    parent: int
    depth: int


@dataclass(slots=True)
class Block:
    """A run of text uninterrupted by block-level tags.

    `names` holds the attribute keywords of the inline elements that enclose the entire text. `steps` is the tree
    distance to the previous block.
    """

    text: str
    element: int
    link_share: float
    names: frozenset[str]
    steps: int


@dataclass(slots=True)
class Page:
    """A parsed page. Element 0 is the document root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("", None, frozenset(), 0, 0)]
    )
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: int
    block_level: int
    unseen: bool = False
    in_link: bool = False
    names: frozenset[str] = frozenset()


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, tolerating malformed markup.

    Unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """
    parser = _PageParser()
    # The standard library parser fails on overlong character references and on "<![". Browsers treat the former as
    # U+FFFD and the latter as a comment.
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html).replace("<![", "<! ["))
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_OpenTag("", 0, 0)]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._parts: list[tuple[str, _OpenTag]] = []
        # Index of the first element each open anchor could contain, and the exclusive end index of each closed link.
        self._link_starts: list[int | None] = []
        self._link_ends: dict[int, int] = {}
        self._after_break = False
        self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._break_line(ends_block=tag == "hr" or self._after_break)
            return
        attributes = dict(attrs)
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_block and not (
            self._open[-1].unseen and any(self._levels[name] for name in NON_TEXT_TAGS)
        ):
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                current := self._open[self._open[-1].block_level]
            ).tag == "p" or current.tag in tags_to_close:
                self._close_from(current.block_level)
        parent, level = self._open[-1], len(self._open)
        hidden = (
            parent.unseen
            or tag in NON_TEXT_TAGS
            or (tag not in ("html", "body") and _is_hidden(attributes))
        )
        if is_block and not hidden:
            elements = self.page.elements
            depth = self.page.elements[parent.element].depth + 1
            self._open.append(_OpenTag(tag, len(elements), level))
            elements.append(
                Element(
                    tag,
                    attributes.get("class"),
                    extract_attribute_keywords(attributes),
                    parent.element,
                    depth,
                )
            )
        else:
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            keywords = parent.names | extract_attribute_keywords(attributes)
            block_level = level if is_block else parent.block_level
            self._open.append(
                _OpenTag(tag, parent.element, block_level, hidden, in_link, keywords)
            )
        self._levels[tag].append(level)
        if tag == "a":
            self._link_starts.append(
                len(self.page.elements) if "href" in attributes else None
            )

    def handle_endtag(self, tag: str) -> None:
        if (
            tag == "a"
            and self._link_starts
            and (start := self._link_starts.pop())
            and start < len(self.page.elements)
        ):
            self._link_ends[start] = len(self.page.elements)
        levels = self._levels[tag]
        if levels and (
            tag not in INLINE_TAGS or levels[-1] > self._open[-1].block_level
        ):
            self._close_from(levels[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))
            self._after_break = self._after_break and data.isspace()
        elif self._open[-1].tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def close(self) -> None:
        # Flush the remaining input as text, unless it is an unterminated tag or comment.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._close_from(1)
        self._end_block()
        if self._link_ends:
            self._mark_linked_blocks()

    def _mark_linked_blocks(self) -> None:
        """Mark blocks inside closed links as link text. Unclosed links are skipped, as they could span the article."""
        link_ends = list(
            accumulate(
                (self._link_ends.get(i, 0) for i in range(len(self.page.elements))), max
            )
        )
        for block in self.page.blocks:
            if block.element < link_ends[block.element]:
                block.link_share = 1.0

    def _break_line(self, ends_block: bool) -> None:
        if self._open[-1].unseen:
            return
        self.handle_data(" ")
        self._after_break = True
        if ends_block:
            self._end_block()

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            closed = self._open.pop()
            self._levels[closed.tag].pop()
            if closed.element != self._open[-1].element:
                self._end_block()
                self._least_depth = min(
                    self._least_depth, self.page.elements[closed.element].depth - 1
                )

    def _end_block(self) -> None:
        if not self._parts:
            return
        parts, self._parts, self._after_break = self._parts, [], False
        non_blank = [
            (length, tag) for data, tag in parts if (length := len(data.strip()))
        ]
        if not non_blank:
            return
        element = non_blank[0][1].element
        depth = self.page.elements[element].depth
        block = Block(
            text=" ".join("".join(data for data, _ in parts).split()),
            element=element,
            link_share=sum(length for length, tag in non_blank if tag.in_link)
            / sum(length for length, _ in non_blank),
            names=frozenset.intersection(*(tag.names for _, tag in non_blank)),
            steps=self._last_depth + depth - 2 * self._least_depth,
        )
        self.page.blocks.append(block)
        self._last_depth = self._least_depth = depth


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool((style := attributes.get("style")) and _HIDING_STYLE.search(style))
