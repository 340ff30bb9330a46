"""Parse HTML pages into trees of block elements and text runs."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np


class NodeRole(IntEnum):
    """The semantic role of a node, derived from its tag."""

    BOX, TEXT, PARAGRAPH, TITLE, HEADING, LIST, TABLE = range(7)
    MAIN, ARTICLE, HEADER, FORM, CLUTTER = range(7, 12)


# Standard HTML tags, grouped by semantic role.
_TAGS_BY_ROLE = {
    NodeRole.PARAGRAPH: "p pre blockquote figcaption",
    NodeRole.TITLE: "h1",
    NodeRole.HEADING: "h2 h3 h4 h5 h6",
    NodeRole.LIST: "ul ol li dl dt dd",
    NodeRole.TABLE: "table caption thead tbody tfoot tr td th",
    NodeRole.MAIN: "main",
    NodeRole.ARTICLE: "article",
    NodeRole.HEADER: "header",
    NodeRole.FORM: "form",
    NodeRole.CLUTTER: "nav aside footer menu dialog",
}
_ROLE_BY_TAG = {
    tag: role for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_CONTAINER_TAGS = set(
    "address body center details div fieldset figure hgroup html section summary".split()
)
_SKIPPED_TAGS = set(
    "annotation audio button canvas datalist iframe noscript object script select style svg "
    "template textarea title video".split()
)
# Sentinel block tag used inside a skipped element, so that nested tags affect nothing outside it.
_SEALED = "#sealed"
_PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = set(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Common keywords in class, id and role attributes, grouped by hint flag.
CONTENT, FRAME, INSERT, TALK = 1, 2, 4, 8
_KEYWORDS_BY_HINT = {
    CONTENT: "article body content entry main post prose story text",
    FRAME: "aside bottom breadcrumb complementary contentinfo crumb foot footer head header "
    "masthead menu nav navbar navigation pager pagination rail side sidebar toolbar top topbar",
    INSERT: "ad advert advertisement advertising alert banner consent cookie copyright cta "
    "disclaimer form gdpr legal login modal newsletter notice overlay popular popup promo "
    "recommended related search share sharing signup social sponsor sponsored subscribe teaser "
    "trending widget",
    TALK: "comment discussion feedback replies reply respond response thread",
}
_HINT_BY_KEYWORD = {
    word: hint for hint, words in _KEYWORDS_BY_HINT.items() for word in words.split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_WORD_CHAR = re.compile(r"\w")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """A block element or a text run. ``up`` is the node's index minus its parent's index."""

    up: int
    depth: int
    role: int
    cues: int = 0
    chars: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    block: int
    is_unread: bool
    is_link: bool


class Page(HTMLParser):
    """A parsed page, with ``nodes`` in document order and text runs in ``texts`` by node index.

    Inline tags only determine how much of a run is link text, and ``br`` ends a run. Missing end
    tags are inferred as in a browser, unmatched ones are ignored, and hidden content is skipped.
    Any other tag, such as a custom element or a formula, is inline within text and a block
    otherwise.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [Node(0, 0, NodeRole.BOX)]
        self.texts: dict[int, str] = {}
        self._open = [_OpenElement("", "", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        # Very long numeric character references can exceed Python's int conversion limit, and are
        # not valid code points anyway.
        self.feed(re.sub(r"&#[0-9]{100,};?", "�", html))
        self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_run()
            return
        is_block = self._opens_block(tag)
        while is_block and self._open[-1].block_tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self.handle_endtag(self._open[-1].block_tag)
        _, block_tag, block, is_skipped, is_link = self._open[-1]
        is_skipped = is_skipped or tag in _SKIPPED_TAGS or _is_hidden(attrs)
        if is_block:
            self._end_run()
            block_tag = tag
            block = self._add(
                _ROLE_BY_TAG.get(tag, NodeRole.BOX), _extract_hint_flags(attrs)
            )
        elif tag in _SKIPPED_TAGS:
            block_tag = _SEALED
        self._open.append(
            _OpenElement(tag, block_tag, block, is_skipped, is_link or tag == "a")
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            top = self._open[-1]
            if top.tag == top.block_tag:
                if tag in _INLINE_TAGS:
                    return
                self._end_run()
            self._n_open[self._open.pop().tag] -= 1
            if top.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._run.append(data)
            # Count separators between menu links, such as pipes and dots, as link text.
            is_link_text = self._open[-1].is_link or (
                self._link_chars and not _WORD_CHAR.search(data)
            )
            self._link_chars += len(data) if is_link_text else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as a browser does, since the base class may raise on it."""
        return self.parse_bogus_comment(i)

    def _opens_block(self, tag: str) -> bool:
        enclosing_tag = self._open[-1].block_tag
        if enclosing_tag == _SEALED or tag in _INLINE_TAGS or tag in _SKIPPED_TAGS:
            return False
        if tag in _ROLE_BY_TAG or tag in _CONTAINER_TAGS:
            return True
        return enclosing_tag not in _PROSE_TAGS and not any(map(str.strip, self._run))

    def _add(self, *fields: int) -> int:
        parent = self._open[-1].block
        self.nodes.append(
            Node(len(self.nodes) - parent, self.nodes[parent].depth + 1, *fields)
        )
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.texts[
                self._add(NodeRole.TEXT, 0, len(text), min(self._link_chars, len(text)))
            ] = text
        self._run, self._link_chars = [], 0


def _extract_hint_flags(attrs: list[tuple[str, str | None]]) -> int:
    attr_text = " ".join(
        value for name, value in attrs if value and name in _HINT_ATTRIBUTES
    )
    words = (word.lower() for word in _ATTRIBUTE_WORD.findall(attr_text))
    return sum(
        {
            _HINT_BY_KEYWORD.get(word)
            or _HINT_BY_KEYWORD.get(word.removesuffix("s"), 0)
            for word in words
        }
    )


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value or ""))
        for name, value in attrs
    )


@dataclass(frozen=True)
class Forest:
    """The nodes of several pages in columnar form, for vectorised feature computation."""

    parent: np.ndarray
    depth: np.ndarray
    role: np.ndarray
    cues: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray

    @classmethod
    def of(cls, pages: Iterable[Page]) -> "Forest":
        """Concatenate the nodes of all pages; each root is its own parent."""
        parent_offsets, *columns = np.array(
            [node for page in pages for node in page.nodes], np.int64
        ).T
        return cls(np.arange(len(parent_offsets)) - parent_offsets, *columns)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1])[1:]

    @cached_property
    def root(self) -> np.ndarray:
        """The root of each node's page."""
        return self.nearest(self.depth == 0)

    @cached_property
    def is_marked(self) -> np.ndarray:
        """Whether a node's own tag or attributes suggest that it is boilerplate."""
        return (self.role >= NodeRole.HEADER) | (self.cues > CONTENT)

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node and its descendants."""
        totals = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.arange(len(mask))
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors
