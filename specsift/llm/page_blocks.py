"""Parse HTML into text blocks and build feature vectors for the block labeller."""

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import suppress
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import numpy as np

# Page zones, inferred from the markup that encloses a block.
UNDECLARED, MAIN, MAIN_HEADER, FORM, BOILERPLATE = ZONES = range(5)

# HTML tag categories: block-level, void, non-text and boilerplate.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes <p>.
_CLOSED_BY = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt")} | {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in an element's class, id or role that indicate main content or boilerplate.
_MAIN_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion
    disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe teaser teasers toolbar topbar
    widget""".split()
)
# Class names such as "has-sidebar" or "comments-open" describe a layout or state, not the element.
_MODIFIER = re.compile(
    r"\b(?:has|is|no|with|tag|category)[-_]|[-_](?:open|closed|enabled)$|content[-_]sidebar"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_TAG_SLOTS, _NAME_SLOTS, _WORD_SLOTS = 64, 32, 64


class Block(NamedTuple):
    """The text nodes between two block boundaries, with the DOM path features of the longest one.

    ``tags`` and ``names`` are bitsets of the hashed tags and class names on that path. ``climb``
    and ``descent`` count the block-level elements closed and opened, respectively, since the
    previous block.
    """

    text: str
    tags: int
    names: int
    zone: int
    link_share: float
    climb: int
    descent: int
    page_declares_main: bool = False


def parse_blocks(html: str | None) -> list[Block]:
    """Parse HTML into blocks in document order, decoding entities and collapsing whitespace.

    Malformed markup and arbitrarily deep nesting are tolerated. ``<br>`` is treated as whitespace.
    """
    parser = _BlockParser()
    parser.feed((html or "").removeprefix("\ufeff"))
    parser.close()
    has_main_zone = any(block.zone == MAIN for block in parser.blocks)
    return [Block(*block[:-1], has_main_zone) for block in parser.blocks]


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature vector per block: DOM path, hashed bag of words and scalar features."""
    n_bytes = (_TAG_SLOTS + _NAME_SLOTS) // 8
    paths = (
        (block.tags << _NAME_SLOTS | block.names).to_bytes(n_bytes, "big")
        for block in blocks
    )
    path_bits = np.unpackbits(np.frombuffer(b"".join(paths), np.uint8)).reshape(
        len(blocks), -1
    )
    words = [block.text.encode().lower().split() for block in blocks]
    counts = np.array([len(block_words) for block_words in words])
    hashes = np.fromiter(map(zlib.crc32, chain(*words)), np.int64, counts.sum())
    slots = (
        np.repeat(np.arange(len(blocks)) * _WORD_SLOTS, counts) + hashes % _WORD_SLOTS
    )
    term_freqs = np.bincount(slots, minlength=len(blocks) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )
    scalars = [
        (
            math.log(min(count, 200)) / 3,
            block.link_share,
            block.text.endswith((".", "!", "?")),
            min(block.climb, 4) / 2,
            min(block.descent, 4) / 2,
            2 * block.page_declares_main,
            *(4 * (block.zone == zone) for zone in ZONES),
        )
        for block, count in zip(blocks, counts)
    ]
    return np.hstack(
        [path_bits / 4, term_freqs / (counts[:, None] + 2), scalars], dtype=np.float32
    )


class _Element(NamedTuple):
    """An open element and its inherited state. ``block`` is the nearest block element's depth."""

    tag: str = ""
    tags: int = 0
    names: int = 0
    zone: int = UNDECLARED
    block: int = 0
    is_link: bool = False
    is_silent: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths = defaultdict(list)
        self._leaves: list[tuple[str, _Element]] = []
        self._climb = self._descent = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and self._is_closed_by(tag):
            self._close_from(self._open[-1].block)
        if is_block and not self._open[-1].is_silent:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent, (words, is_hidden) = self._open[-1], _parse_attributes(dict(attrs))
        self._descent += is_block
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(
                tag,
                parent.tags | _hash_to_bitset([tag], _TAG_SLOTS),
                parent.names | _hash_to_bitset(words, _NAME_SLOTS),
                _classify_zone(parent.zone, tag, words),
                len(self._open) if is_block else parent.block,
                parent.is_link or tag == "a",
                parent.is_silent or is_hidden or tag in _IGNORED_TAGS,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if not depths:
            if tag == "p" and not self._open[-1].is_silent:
                self._end_block()
            return
        # An inline element's end tag does not close blocks that were opened inside it.
        closes_blocks = tag in _BLOCK_TAGS or self._open[depths[-1]].is_silent
        if closes_blocks or depths[-1] > self._open[-1].block:
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._leaves.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Some Python versions raise on an unknown "<![", which browsers parse as a comment.
        with suppress(AssertionError):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _is_closed_by(self, tag: str) -> bool:
        """Return whether a start tag implicitly closes the current block."""
        innermost = self._open[-1]
        block = self._open[self._open[-1].block]
        is_in_scope = innermost.is_silent == block.is_silent
        return is_in_scope and block.tag in ("p", *_CLOSED_BY.get(tag, ()))

    def _close_from(self, depth: int) -> None:
        if depth <= self._open[-1].block and not self._open[depth].is_silent:
            self._end_block()
        while len(self._open) > depth:
            closed = self._open.pop()
            self._depths[closed.tag].pop()
            if closed.block == len(self._open):
                self._climb += not self._descent
                self._descent = max(self._descent - 1, 0)

    def _end_block(self) -> None:
        text_nodes, self._leaves = self._leaves, []
        if text := " ".join("".join(data for data, _ in text_nodes).split()):
            _, path = max(text_nodes, key=lambda node: len(node[0].strip()))
            link_chars = sum(
                len(data.strip()) for data, element in text_nodes if element.is_link
            )
            link_density = min(link_chars / len(text), 1.0)
            steps = (self._climb, self._descent)
            self.blocks.append(
                Block(text, path.tags, path.names, path.zone, link_density, *steps)
            )
            self._climb = self._descent = 0


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[set[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    if not attributes:
        return set(), False
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    non_modifiers = (name for name in names.split() if not _MODIFIER.search(name))
    return {
        word.lower() for name in non_modifiers for word in _NAME_WORD.findall(name)
    }, is_hidden


def _classify_zone(parent_zone: int, tag: str, words: set[str]) -> int:
    if tag == "main" or (tag == "h1" and parent_zone == MAIN_HEADER):
        return MAIN
    # Ignore boilerplate keywords on headings, whose ids just repeat the heading text.
    keywords = set() if re.match(r"h\d", tag) else _BOILERPLATE_WORDS & words
    if markers := (_BOILERPLATE_TAGS & {tag}) | keywords:
        return (
            MAIN_HEADER
            if markers == {"header"} and parent_zone == MAIN
            else BOILERPLATE
        )
    if parent_zone in (BOILERPLATE, MAIN_HEADER):
        return parent_zone
    if tag == "form":
        return FORM
    return (
        MAIN
        if tag == "article" or (words & _MAIN_WORDS and tag in _BLOCK_TAGS)
        else parent_zone
    )


def _hash_to_bitset(words: Iterable[str], n_slots: int) -> int:
    return sum({1 << zlib.crc32(word.encode()) % n_slots for word in words})
