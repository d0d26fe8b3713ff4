"""Extract the text lines of an HTML page and rate how likely each is to be article content.

Only unambiguous boilerplate is dropped here: hidden elements, landmarks such as ``nav``, and elements
whose class or id clearly indicates boilerplate. Even that is kept if it contains the article. Weaker
signals only lower a line's ``ContentConfidence``, deferring the decision to the cross-page comparison.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements and ARIA roles, grouped by how they affect text extraction.
PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th".split())
LANDMARK_TAGS = set("nav menu footer aside dialog".split())
LANDMARK_ROLES = set(
    "banner navigation complementary contentinfo search dialog alertdialog".split()
)
UNSEEN_TAGS = set(
    "title script style noscript template svg iframe button select textarea label".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
LAYOUT_TAGS = set(
    """html body main article header form div section ul ol dl table tr caption figure figcaption
    address details summary fieldset hr""".split()
)
BLOCK_TAGS = PROSE_TAGS | LANDMARK_TAGS | LAYOUT_TAGS

# Class and id tokens that indicate boilerplate, and neutral tokens that only describe position or layout.
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs
    sidebar footer masthead cookie cookies consent notice popup newsletter subscribe share social related
    comment comments""".split()
)
NEUTRAL_WORDS = set(
    """site main primary global top bottom left right area bar block box buttons container icons item links
    list posts reader section slot user widget wrapper""".split()
)

_SENTENCE_CHARS = 60


class ContentConfidence(IntEnum):
    """Confidence that a line is content. Higher levels need more evidence to be classed as template text."""

    PLAIN = 0
    PARAGRAPH = 1
    # Prose inside an explicitly marked-up article; never removed.
    CERTAIN = 2


class Line(NamedTuple):
    text: str
    standing: int


class _BoilerplateSignal(IntEnum):
    """How strongly an element's own markup indicates boilerplate."""

    NONE = 0
    HINT = 1
    CLEAR = 2
    LANDMARK = 3


@dataclass(eq=False, slots=True)
class _Element:
    """A parsed HTML element. ``block``, ``unseen`` and the ``in_*`` fields also reflect its ancestors."""

    tag: str = ""
    parent: _Element | None = None
    sign: _BoilerplateSignal = _BoilerplateSignal.NONE
    block: str = ""
    unseen: bool = False
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False
    in_sign: _BoilerplateSignal = _BoilerplateSignal.NONE
    chars: int = 0
    holds_article: bool = False

    def child(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        role = attrs.get("role")
        is_page_header = tag == "header" and not (self.in_main or self.in_article)
        if tag in LANDMARK_TAGS or role in LANDMARK_ROLES or is_page_header:
            signal = _BoilerplateSignal.LANDMARK
        elif tag == "form" or tag == "article" and self.in_article:
            signal = _BoilerplateSignal.CLEAR
        elif attrs and tag not in ("html", "body"):
            signal = _classify_names(
                f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
            )
        else:
            signal = _BoilerplateSignal.NONE
        return _Element(
            tag,
            self,
            signal,
            block=tag if tag in BLOCK_TAGS else self.block,
            unseen=self.unseen or tag in UNSEEN_TAGS or "hidden" in attrs,
            in_main=self.in_main or "main" in (tag, role),
            in_article=self.in_article or tag == "article",
            in_link=self.in_link or tag == "a" and "href" in attrs,
            holds_article=tag in ("article", "h1"),
        )

    def clear_ancestors(self) -> None:
        """Reset the boilerplate signal of this element and its ancestors, since they contain the article."""
        element = self
        while element is not None:
            element.sign, element = _BoilerplateSignal.NONE, element.parent


# The text fragments of one block, each paired with its containing element.
_Block = list[tuple[_Element, str]]


class _CandidateLine(NamedTuple):
    text: str
    element: _Element
    doubtful: bool

    @property
    def is_paragraph(self) -> bool:
        is_sentence = self.element.block == "p" and self.text[-1] in ".!?"
        return (
            is_sentence
            or self.element.block == "h1"
            or len(self.text) >= _SENTENCE_CHARS
        )

    @property
    def prose_chars(self) -> int:
        return len(self.text) * (
            not self.doubtful and (self.is_paragraph or self.element.block == "p")
        )


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> _BoilerplateSignal:
    """Return the strongest boilerplate signal among the class and id ``names``.

    For example, 'ad-slot' is a clear signal, while 'related-work' and 'layout-sidebar' are only hints.
    """
    signals = [_BoilerplateSignal.NONE]
    for name in names.lower().split():
        if (words := set(re.findall("[a-z]+", name))) & BOILERPLATE_WORDS:
            signals.append(
                _BoilerplateSignal.HINT
                if words - BOILERPLATE_WORDS - NEUTRAL_WORDS
                else _BoilerplateSignal.CLEAR
            )
    return max(signals)


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, with HTML entities decoded and whitespace collapsed.

    If the page marks its main content, only the blocks inside it are returned. The same applies to
    articles, unless they look like teasers: no headline and less text than the prose outside them.
    Nested articles are treated as user comments.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    lines = parser.lines()
    lines = [line for line in lines if line.element.in_main] or lines
    article_lines = [line for line in lines if line.element.in_article]
    has_headline = any(line.element.block == "h1" for line in article_lines)
    outside_prose_chars = sum(
        line.prose_chars for line in lines if not line.element.in_article
    )
    is_article = (
        has_headline
        or sum(len(line.text) for line in article_lines) >= outside_prose_chars
    )
    if is_article := is_article and parser.shows_article(
        within_main=bool(lines) and lines[0].element.in_main
    ):
        lines = article_lines

    def score_line(line: _CandidateLine) -> int:
        is_marked_content = (
            is_article or line.element.in_main and not line.element.in_article
        )
        confidence = (
            ContentConfidence.CERTAIN
            if is_marked_content and line.element.block in PROSE_TAGS
            else line.is_paragraph
        )
        return max(confidence - line.doubtful, ContentConfidence.PLAIN)

    return [Line(line.text, int(score_line(line))) for line in lines]


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._root = self._current = _Element()
        self._elements: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[_Block] = [[]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            enclosing_tag = self._current.block
            if (
                enclosing_tag == "p"
                or enclosing_tag == tag
                and tag in PROSE_TAGS
                and tag != "blockquote"
            ):
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._current = self._current.child(tag, dict(attrs))
            self._elements.append(self._current)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._blocks[-1].append((self._current, data))
            self._current.chars += len(data.strip()) * (self._current.block != "form")

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on most such markup."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])

    def lines(self) -> list[_CandidateLine]:
        """Return the lines outside clear boilerplate, restoring the longest article if no prose remains."""
        self._spare_frames()
        lines = self._unfurnished()
        if self.shows_article() or any(line.prose_chars for line in lines):
            return lines
        dropped_articles = [
            element
            for element in self._elements
            if element.tag == "article"
            and element.in_sign < _BoilerplateSignal.LANDMARK
        ]
        if not dropped_articles:
            return lines
        max(dropped_articles, key=lambda article: article.chars).clear_ancestors()
        return self._unfurnished()

    def shows_article(self, within_main: bool = False) -> bool:
        return any(
            element.tag == "article"
            and element.in_sign < _BoilerplateSignal.CLEAR
            and element.in_main >= within_main
            for element in self._elements
        )

    def _spare_frames(self) -> None:
        """Reset the signals on ancestors of the main content or article headline, and on page-wrapping forms."""
        self._elements = [element for element in self._elements if not element.unseen]
        for element in reversed(self._elements):
            element.parent.chars += element.chars
            element.parent.holds_article |= element.holds_article
        has_content_markup = any(
            element.in_main or element.in_article for element in self._elements
        )
        for element in self._elements:
            has_most_text = (
                not has_content_markup and 2 * element.chars > self._root.chars
            )
            is_page_wrapper = element.tag == "form" and (
                element.holds_article or has_most_text
            )
            is_nested_article = element.tag == element.parent.tag == "article"
            if (
                is_page_wrapper
                or is_nested_article
                and element.chars == element.parent.chars
            ):
                element.sign = _BoilerplateSignal.NONE
        main_elements = (element for element in self._elements if element.in_main)
        next(main_elements, self._root).clear_ancestors()
        self._inherit_signs()
        headlines = [
            node
            for node in self._elements
            if node.tag == "h1" and node.in_sign < _BoilerplateSignal.LANDMARK
        ]
        headline = min(headlines, key=lambda node: node.in_sign, default=self._root)
        if headline.in_article:
            headline.clear_ancestors()

    def _inherit_signs(self) -> None:
        for element in self._elements:
            element.in_sign = max(element.sign, element.parent.in_sign)

    def _unfurnished(self) -> list[_CandidateLine]:
        self._inherit_signs()
        lines = []
        for block in self._blocks:
            fragments = [
                (element, data)
                for element, data in block
                if element.in_sign < _BoilerplateSignal.CLEAR
            ]
            if text_elements := [
                element for element, data in fragments if data.strip()
            ]:
                maybe_boilerplate = all(
                    element.in_link or element.in_sign for element in text_elements
                )
                text = " ".join("".join(data for _, data in fragments).split())
                lines.append(_CandidateLine(text, text_elements[0], maybe_boilerplate))
        return lines
