"""Feature extraction for classifying web page blocks as article text or boilerplate."""

import math
import re
from collections.abc import Iterable
from typing import NamedTuple

from nightrate.llm.html_blocks import HEADINGS, Block, Element, Page
from nightrate.llm.page_parts import (
    BOILERPLATE_HEADING,
    CONTENT_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADER_WORDS,
)

_PAGE_TAGS = ("", "html", "body")
_NOTICE = re.compile(
    r"©|uses? cookies|privacy policy|terms of (use|service)|our newsletter|^advertisement\W*$",
    re.IGNORECASE,
)
_NOTICE_CHARS = 200
_SENTENCE_CHARS, _LONG_CHARS = 60, 400
_WRAPPED_BLOCKS = 3
_NAMED_BONUS, _HEADLINE_BONUS = 2.0, 4.0


class BlockFeatures(NamedTuple):
    """A block's features, each in [0, 1]. The *body* is the element that contains the page's main text."""

    constant: float
    length: float
    link_share: float
    named_content: float
    named_furniture: float
    in_body: float
    beside_article: float
    headline: float
    notice: float


class PageLayout:
    """Derives block features from a page's DOM tree, in time linear in the page size."""

    def __init__(self, page: Page) -> None:
        self.elements = page.elements
        self.blocks = page.blocks
        self.title = page.title
        self.n_blocks = self._totals((block.element, 1) for block in self.blocks)
        self.n_unlinked = self._totals(
            (block.element, block.link_share < 0.5) for block in self.blocks
        )
        self.holders = self._holders()
        self.content, self.furniture = self._named_parts()
        self.usable = [
            block for block in self.blocks if not self.furniture[block.element]
        ]
        self.held_prose = self._held(self.usable)

    def features(self) -> list[BlockFeatures]:
        """Compute the features of every block."""
        headlines = self._headlines()
        body = self._find_body(headlines)
        in_body = self._with_sections(body, headlines)
        preceding_headline = max((idx for idx in headlines if idx < body), default=None)
        headline = next((idx for idx in headlines if in_body[idx]), preceding_headline)
        return [
            BlockFeatures(
                constant=1.0,
                length=math.sqrt(min(len(block.text) / _LONG_CHARS, 1)),
                link_share=block.link_share**2,
                named_content=self.content[block.element],
                named_furniture=self.furniture[block.element]
                or not BOILERPLATE_WORDS.isdisjoint(block.names),
                in_body=in_body[block.element],
                beside_article=self.content[body] and not in_body[block.element],
                headline=block.element == headline,
                notice=(block.link_share > 0 or not self.content[block.element])
                and _is_notice(block.text),
            )
            for block in self.blocks
        ]

    def _totals(self, values: Iterable[tuple[int, float]]) -> list[float]:
        """Sum (element index, value) pairs over each element and its descendants."""
        totals = [0.0] * len(self.elements)
        for idx, value in values:
            totals[idx] += value
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals

    def _holders(self) -> list[int]:
        """Return each element's *container*: its nearest ancestor-or-self with multiple blocks or a content tag."""
        n_blocks, containers = self.n_blocks, [0]
        for idx, element in enumerate(self.elements[1:], 1):
            containers.append(
                idx
                if n_blocks[idx] > 1 or element.tag in CONTENT_TAGS
                else containers[element.parent]
            )
        return containers

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each non-root element's flag to its descendants."""
        inherited = [False]
        for element, flag in zip(self.elements[1:], flags[1:], strict=True):
            inherited.append(flag or inherited[element.parent])
        return inherited

    def _held(self, blocks: Iterable[Block]) -> list[float]:
        """Sum the non-link text length of the given blocks by container element."""
        text_lengths = [0.0] * len(self.elements)
        for block in blocks:
            text_lengths[self.holders[block.element]] += _non_link_length(block)
        return text_lengths

    def _captioned(self) -> set[int]:
        """Find containers that start with a boilerplate caption like `5 comments`. Large ones require a heading."""
        captioned, max_seen_idx = set(), 0
        for block in self.blocks:
            container = self.holders[block.element]
            can_be_caption = (
                self.elements[block.element].tag in HEADINGS
                or self.n_blocks[container] <= _WRAPPED_BLOCKS
            )
            if (
                container > max_seen_idx
                and can_be_caption
                and BOILERPLATE_HEADING.fullmatch(block.text)
            ):
                captioned.add(container)
            max_seen_idx = max(max_seen_idx, block.element)
        return {
            container
            for container in captioned
            if not _is_content(self.elements[container])
        }

    def _named_parts(self) -> tuple[list[bool], list[bool]]:
        """Return per-element content and boilerplate flags, based on the markup of the element and its ancestors.

        Names like `content-sidebar` do not flag a *wrapper*: an element containing a headline and most of the text
        that is not obvious boilerplate. Headers are boilerplate, except for the headings in an article's own header.
        """
        elements = self.elements
        captioned = self._captioned()
        n_main_tags = self._totals(
            (idx, element.tag in ("h1", "main")) for idx, element in enumerate(elements)
        )
        flagged = [
            _is_boilerplate(element) or (i in captioned and not n_main_tags[i])
            for i, element in enumerate(elements)
        ]
        is_inner = [element.tag not in _PAGE_TAGS for element in elements]
        obvious_boilerplate = self._inherited(
            [
                is_inner[i] and flagged[i] and not n_main_tags[i]
                for i in range(len(elements))
            ]
        )
        candidates = [
            block for block in self.blocks if not obvious_boilerplate[block.element]
        ]
        subtree_chars = self._totals(
            (block.element, _non_link_length(block)) for block in candidates
        )
        container_chars = self._held(candidates)
        min_blocks = min(_WRAPPED_BLOCKS, self.n_unlinked[0])
        content = self._inherited(list(map(_is_content, elements)))
        headers, boilerplate = [], []
        for idx, element in enumerate(elements):
            is_wrapper = (
                n_main_tags[idx]
                and subtree_chars[idx] > subtree_chars[0] / 2
                and self.n_unlinked[idx] >= min_blocks
            )
            can_be_boilerplate = is_inner[idx] and not is_wrapper
            parent_has_main_text = (
                is_inner[element.parent]
                and container_chars[element.parent] > subtree_chars[0] / 2
            )
            in_article = content[idx] or (
                parent_has_main_text and n_main_tags[idx] == n_main_tags[element.parent]
            )
            headers.append(can_be_boilerplate and _is_header(element))
            boilerplate.append(
                (can_be_boilerplate and flagged[idx])
                or (headers[-1] and not in_article)
            )
        element_flags = zip(
            elements,
            self._inherited(boilerplate),
            self._inherited(headers),
            strict=True,
        )
        return content, [
            in_boilerplate or (in_header and element.tag not in HEADINGS)
            for element, in_boilerplate, in_header in element_flags
        ]

    def _headlines(self) -> list[int]:
        """Return the indices of `h1` headings and of any heading that matches at least half of the page title."""
        headings = [
            block
            for block in self.usable
            if self.elements[block.element].tag in HEADINGS
        ]
        title_matches = [
            block
            for block in headings
            if 2 * len(block.text) >= len(self.title) and block.text in self.title
        ]
        h1_blocks = [
            block for block in headings if self.elements[block.element].tag == "h1"
        ]
        return sorted({block.element for block in (*h1_blocks, *title_matches)})

    def _find_body(self, headlines: list[int]) -> int:
        """Pick the body by text length, boosted by content markup and headlines, and expand it to the whole article."""
        headline_containers = self._led_by(set(headlines))
        scores = [
            n_chars * (_HEADLINE_BONUS if idx in headline_containers else 1)
            for idx, n_chars in enumerate(self.held_prose)
        ]
        for idx, n_chars in enumerate(self.held_prose[1:], 1):
            scores[self._around(idx)] += n_chars / 2
        scores = [
            score * (_NAMED_BONUS if is_content else 1)
            for score, is_content in zip(scores, self.content, strict=True)
        ]
        titled_articles = list(filter(None, map(self._article_around, headlines)))
        body = max(
            titled_articles or reversed(range(len(scores))), key=scores.__getitem__
        )
        # Paragraphs with missing closing tags are parsed as nested elements.
        text_elements = {block.element for block in self.usable}
        while (
            body
            and (parent := self.elements[body].parent) in text_elements
            and self._are_alike(parent, body)
        ):
            body = parent
        return self._article_around(body) or body

    def _led_by(self, headlines: set[int]) -> set[int]:
        """Return the containers of each headline and of the first sentence-length block after it."""
        containers, after_headline = set(), False
        for block in self.usable:
            is_headline = block.element in headlines
            if is_headline or (
                after_headline and _non_link_length(block) >= _SENTENCE_CHARS
            ):
                containers.add(self.holders[block.element])
                after_headline = is_headline
        return containers

    def _with_sections(self, body: int, headlines: list[int]) -> list[bool]:
        """Flag the elements inside the body or inside another section of the same article.

        A section is a sibling with the same tag and class, provided these are distinctive or both elements contain
        text under a shared headline. Siblings that consist mostly of links are treated as sidebars and excluded.
        """
        body_element = self.elements[body]
        is_distinctive = bool(body_element.css_class) or body_element.tag == "section"
        shares_headline = any(
            self.holders[idx] == body_element.parent for idx in headlines
        )
        in_body = [body == 0]
        for idx, element in enumerate(self.elements[1:], 1):
            is_sibling = element.parent == body_element.parent and self._are_alike(
                idx, body
            )
            is_section = is_distinctive or (
                shares_headline and self.held_prose[idx] >= _SENTENCE_CHARS
            )
            is_mostly_text = 2 * self.n_unlinked[idx] >= self.n_blocks[idx]
            in_body.append(
                in_body[element.parent]
                or idx == body
                or (is_sibling and is_section and is_mostly_text)
            )
        return in_body

    def _around(self, container: int) -> int:
        return self.holders[self.elements[container].parent]

    def _article_around(self, idx: int) -> int:
        """Return the index of the nearest `article` ancestor-or-self, or 0 if there is none."""
        while idx and self.elements[idx].tag != "article":
            idx = self.elements[idx].parent
        return idx

    def _are_alike(self, first_idx: int, second_idx: int) -> bool:
        first = self.elements[first_idx]
        second = self.elements[second_idx]
        return first.tag == second.tag and first.css_class == second.css_class


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_content(element: Element) -> bool:
    has_content_name = element.tag not in _PAGE_TAGS and not CONTENT_WORDS.isdisjoint(
        element.names
    )
    return has_content_name or element.tag in CONTENT_TAGS


def _is_boilerplate(element: Element) -> bool:
    return element.tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
        element.names
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or not HEADER_WORDS.isdisjoint(element.names)


def _is_notice(text: str) -> bool:
    return len(text) <= _NOTICE_CHARS and _NOTICE.search(text) is not None
