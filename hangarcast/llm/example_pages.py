"""Synthetic labelled pages in common layouts, to supplement crawl data for text extraction.

The text is random. Pages vary in the features the model relies on: which sections are present,
where they appear, and whether they are identified by a semantic tag, a class or no markup at all.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from hangarcast.llm.example_notes import random_pseudoword
from hangarcast.runtime import create_literal_table

DEFAULT_PAGE_COUNT = 350

# Start tags that identify each type of page section.
SECTION_MARKUP = {
    "menu": ("nav", 'div class="menu"', 'div role="navigation"'),
    "header": ("header", 'div id="header"', 'div class="masthead"'),
    "footer": ("footer", 'div class="site-footer"'),
    "sidebar": ("aside", 'div class="sidebar"', 'section class="related-content"'),
    "notice": ('div class="cookie-notice"', "dialog", 'div class="banner"'),
    "advert": ('div class="ad"', "aside", 'section class="sponsored"'),
    "form": ("form", 'div class="newsletter"'),
    "comments": ('section id="comments"', 'div class="post-comments"'),
    "article": (
        "article",
        "article",
        "main",
        'div class="post-content"',
        'div id="story"',
        "div",
    ),
    "wrapper": ("div", 'div class="row"', 'div id="content"', "section", "main", "td"),
}
# Sections that may also appear as a plain div, without identifying markup.
RECOGNIZABLE_SECTIONS = ("menu", "footer", "notice", "header")


def generate_example_pages(
    spark: SparkSession, count: int = DEFAULT_PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate ``html`` and article ``text`` training rows for ``main_text.fit_extractor``."""
    random = Random(seed)
    pages = [_PageGenerator(random).row() for _ in range(count)]
    return create_literal_table(spark, pages, "html string, text string")


class _PageGenerator:
    """Generator for one random page. ``lines`` accumulates the article's text blocks."""

    def __init__(self, random: Random):
        self.random = random
        self.lines: list[str] = []

    def row(self) -> tuple[str, str]:
        """Generate the page HTML and its ground-truth article text."""
        has_title = self.random.random() < 0.8
        start_tag = self.random.choice(SECTION_MARKUP["article"])
        html = (
            _render_element(start_tag, self._article(has_title, start_tag))
            if self.random.random() < 0.95
            else ""
        )
        for sections_before, sections_after in (
            (("menu", "advert"), ("comments", "sidebar", "form")),
            (
                ("header", "menu", "notice", "sidebar"),
                ("advert", "notice", "menu", "footer"),
            ),
        ):
            html = (
                self._parts(sections_before, 0.35)
                + html
                + self._parts(sections_after, 0.35)
            )
            wrappers = [
                *SECTION_MARKUP["wrapper"],
                *['div class="has-sidebar"', "form"] * has_title,
            ]
            if self.random.random() < 0.4:
                html = _render_element(self.random.choice(wrappers), html)
        return f"<html><body>{html}</body></html>", "\n".join(self.lines)

    def _article(self, has_title: bool, start_tag: str) -> str:
        html = self._content("h1", self._words(1, 9)) if has_title else ""
        if has_title and start_tag == "article" and self.random.random() < 0.3:
            html = _render_element("header", html)
        has_semantic_tag = not start_tag.startswith("div")
        lead_text = self._prose(25 if start_tag == "div" else 1)
        lead_text = (
            self._words(1, 3)
            if has_semantic_tag and self.random.random() < 0.3
            else lead_text
        )
        html += self._content(self.random.choice(["p", "p", "span"]), lead_text)
        for _ in range(self.random.choice([0, 1, 2, 4, 6, 12])):
            html += self._block()
            html += self._parts(
                ("advert", "sidebar", "form", "menu"), 0.03, marked=True
            )
        return html + self._parts(("footer", "comments"), 0.12, marked=True)

    def _block(self) -> str:
        block_tag = self.random.choice(
            [*"pppppp", "h2", "ul", "table", "blockquote", "div", "section"]
        )
        if block_tag in ("ul", "table"):
            item_tags = ["li" if block_tag == "ul" else "td"] * self.random.randint(
                2, 4
            )
            return _render_element(
                block_tag,
                "".join(self._content(tag, self._words(1, 9)) for tag in item_tags),
            )
        if block_tag == "section":
            return _render_element(
                self.random.choice(["section", "div"]), self._block() + self._block()
            )
        unpunctuated = block_tag == "h2" or self.random.random() < 0.2
        return self._content(
            block_tag, self._words(1, 7) if unpunctuated else self._prose(1)
        )

    def _content(self, tag: str, text: str) -> str:
        text = f"Copyright {text}" if self.random.random() < 0.02 else text
        self.lines.append(text)
        first_word, space, rest = text.partition(" ")
        has_link = self.random.random() < 0.2
        return _render_element(
            tag,
            (
                _render_element('a href="/"', first_word) + space + rest
                if has_link
                else text
            ),
        )

    def _parts(
        self, sections: tuple[str, ...], probability: float, marked: bool = False
    ) -> str:
        html = ""
        for section in (
            section for section in sections if self.random.random() < probability
        ):
            start_tags = [
                *SECTION_MARKUP[section],
                *["div"] * (section in RECOGNIZABLE_SECTIONS and not marked),
            ]
            html += _render_element(
                self.random.choice(start_tags), self._inside(section)
            )
        return html

    def _inside(self, section: str) -> str:
        choice = self.random.choice
        links = [
            _render_element('a href="/"', self._words(1, 4))
            for _ in range(choice([2, 3, 5]))
        ]
        menu = choice(
            [
                " | ".join(links),
                _render_element(
                    "ul", "".join(_render_element("li", link) for link in links)
                ),
            ]
        )
        heading = _render_element("h3", self._words(1, 3))
        paragraph = _render_element("p", self._prose(1))
        if section == "comments":
            comment_tag = choice(["div", "article", "li", 'div class="comment-body"'])
            replies = [
                _render_element("p", self._prose(1)) for _ in range(choice([1, 3, 12]))
            ]
            return heading + "".join(
                _render_element(comment_tag, reply) for reply in replies
            )
        site_name = self._words(1, 4)
        variants = {
            "menu": [menu],
            "header": [
                _render_element(choice(["h1", "div", "p"]), site_name) + menu,
                site_name,
            ],
            "footer": [f"© {self._prose(1)}", f"{menu}<p>© {self._words(2, 6)}</p>"],
            "sidebar": [heading + menu, heading + paragraph, paragraph],
            "notice": [
                f"{self._words(3, 12)} cookies.",
                f"<p>{self._words(3, 20)} cookies.</p>",
            ],
            "advert": [self._prose(1), paragraph, links[0]],
            "form": [f"{paragraph}<label>{self._words(1, 3)}</label><input>"],
        }
        return choice(variants[section])

    def _prose(self, min_words: int) -> str:
        return f"{self._words(min_words, min_words + self.random.choice([3, 25, 70]))}."

    def _words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(
            random_pseudoword(self.random) for _ in range(count)
        ).capitalize()


def _render_element(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
