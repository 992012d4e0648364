"""Synthetic training pages for the block labeller, built from corpus words and random layouts.

A crawl usually covers only a few markup conventions. These pages add labelled examples of the
others, including generic ``div`` elements that can only be classified from context.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from specsift.llm.page_blocks import Block, parse_blocks

# Sentinel prepended to the text of every article block and stripped after parsing.
_MARKER = "\ue000"
# Maps each page section to the semantic elements and class names that can identify it.
_SECTION_MARKUP = {
    "article": (["article", "main"], ["content", "post", "entry-content", "story"]),
    "header": (["header"], ["header", "masthead", "topbar"]),
    "menu": (["nav"], ["menu", "navbar", "breadcrumbs", "share"]),
    "notice": (["dialog"], ["cookie-notice", "banner", "ad", "promo", "sponsored"]),
    "form": (["form"], ["newsletter", "search", "login"]),
    "sidebar": (["aside"], ["sidebar", "related", "widget"]),
    "comments": (['section id="comments"'], ["comments", "replies"]),
    "footer": (["footer"], ["footer", "copyright"]),
}
_ABOVE_ARTICLE = ("notice", "header", "menu", "sidebar")
_BELOW_ARTICLE = ("comments", "form", "sidebar", "menu", "footer")


class SyntheticPageGenerator:
    """Generates pages with labelled blocks. Output is deterministic for the same words and seed."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [
            escape(word.strip(f".!?{_MARKER}")) or "a" for word in words
        ] or ["text"]
        self._random = Random(seed)

    def page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their labels (True for article content)."""
        choose = self._random.choice
        rand = self._random.random
        candour = choose([0.0, 0.7, 1.0, 1.0])
        section_prob = choose([0.0, 0.3, 0.6, 0.6, 0.9])
        before = [section for section in _ABOVE_ARTICLE if rand() < section_prob]
        after = [section for section in _BELOW_ARTICLE if rand() < section_prob]
        has_article = rand() < 0.93 or candour < 1 or not section_prob
        article = self._article(is_declared=rand() < 0.5) if has_article else ""
        above, below = (
            "".join(self._part(name, candour) for name in x) for x in (before, after)
        )
        blocks = parse_blocks(self._nest(above + article + below))
        clean_blocks = [
            block._replace(text=block.text.lstrip(_MARKER)) for block in blocks
        ]
        return clean_blocks, [block.text.startswith(_MARKER) for block in blocks]

    def _article(self, is_declared: bool) -> str:
        def make_block(tag: str, max_words: int) -> str:
            return f"<{tag}>{_MARKER}{self._phrase(max_words)}</{tag}>"

        def make_blocks(tag: str, max_words: int) -> str:
            return "".join(make_block(tag, max_words) for _ in self._some(4))

        def make_paragraph() -> str:
            return f"<{tag}>{_MARKER}{self._prose()}</{tag}>"

        choose = self._random.choice
        rand = self._random.random
        tag = choose(["p", "p", "p", "div"])
        boilerplate_sections = [
            "notice",
            "menu",
            "form",
            "sidebar",
            "comments",
            "footer",
        ]
        builders = (
            lambda: make_block(
                choose(["h2", "h3", "pre", "blockquote", "figcaption", "dd", tag]), 9
            ),
            lambda: f"<ul>{make_blocks('li', 12)}</ul>",
            lambda: f"<table><tr>{make_blocks('th', 2)}</tr><tr>{make_blocks('td', 4)}</tr></table>",
            lambda: f"<p>{_MARKER}{self._prose()} {self._link()} <em>{self._prose()}</em></p>",
            lambda: f"<p>{_MARKER}{self._link()}</p>",
            lambda: self._part(choose(boilerplate_sections), candour=1),
        )
        indices = self._some(choose([1, 5, 14]))
        body = "".join(
            choose(builders)() if rand() < 0.3 else make_paragraph() for _ in indices
        )
        if rand() < 0.15:
            return make_block("h1", 9) + self._wrap(
                "article", body, candour=is_declared
            )
        header = f"<header>{make_block('h1', 9)}<p>{self._phrase(9)}</p></header>"
        title = choose(
            ["", make_block("h1", 9), header if is_declared else make_block("h1", 9)]
        )
        return self._wrap("article", title + self._nest(body), candour=is_declared)

    def _part(self, section: str, candour: float) -> str:
        def make_links() -> str:
            if self._random.random() < 0.3:
                return " | ".join(self._link() for _ in self._some(6))
            return (
                f"<ul>{''.join(f'<li>{self._link()}</li>' for _ in self._some(5))}</ul>"
            )

        def make_comment() -> str:
            author = f"<p><b>{self._phrase(2)}</b> says:</p>"
            return f"<div>{author}<p>{self._prose()}</p><a>Reply</a></div>"

        builders = {
            "header": lambda: f"<h1>{self._link()}</h1><p>{self._phrase(6)}</p>",
            "menu": make_links,
            "notice": lambda: f"We use cookies. {self._phrase(8)} <a>Accept</a>",
            "form": lambda: f"<label>Subscribe {self._phrase(4)}</label><input>",
            "sidebar": lambda: f"<h3>{self._phrase(3)}</h3>{make_links()}",
            "comments": lambda: "<h3>Comments</h3>"
            + "".join(make_comment() for _ in self._some(3)),
            "footer": lambda: f"&copy; {self._phrase(5)} All rights reserved {make_links()}",
        }
        # Allow article-like text only when the markup is guaranteed to identify the section.
        is_prose = candour == 1 and self._random.random() < 0.4
        return self._wrap(
            section,
            f"<p>{self._prose()}</p>" if is_prose else builders[section](),
            candour,
        )

    def _wrap(self, section: str, content: str, candour: float) -> str:
        """Wrap a section in semantic markup with probability ``candour``, else generic markup."""
        elements, classes = _SECTION_MARKUP[section]
        if self._random.random() >= candour:
            plain_div = f'<div class="c{self._random.randrange(1000)}">{content}</div>'
            return self._random.choice(
                [plain_div, plain_div, f"<table><tr><td>{content}</table>"]
            )
        element = self._random.choice(
            [*elements, f'div class="{self._random.choice(classes)}"']
        )
        return f"<{element}>{content}</{element.split()[0]}>"

    def _nest(self, content: str) -> str:
        tag = self._random.choice(["", "", "div", "section"])
        return f"<{tag}>{content}</{tag}>" if tag else content

    def _some(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))

    def _phrase(self, max_words: int) -> str:
        return " ".join(self._random.choices(self._words, k=len(self._some(max_words))))

    def _prose(self) -> str:
        choose = self._random.choice
        return self._phrase(choose([6, 30, 90])) + choose([".", ".", ".", ""])

    def _link(self) -> str:
        return f"<a>{self._phrase(4)}</a>"
