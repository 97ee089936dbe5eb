"""Lenient HTML parser that builds a tree of block elements with text leaves from any input."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit text blocks and become tree nodes.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
# Elements whose content is excluded from the page text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS | {"p"}),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in SKIPPED_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass
class DomTree:
    """Nodes in document order, root first. ``names`` holds each element's class, id and role."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])


def parse(html: str) -> DomTree:
    """Parse HTML into a tree, closing unclosed elements and ignoring unmatched end tags.

    Leaf text has character references decoded and whitespace collapsed; ``linked`` counts the
    characters inside links. Scripts, styles, comments and hidden elements are skipped.
    """
    builder, pos = _TreeBuilder(), 0
    unclosed_tags: set[str] = set()
    while markup_match := _MARKUP.search(html, pos):
        if markup_match.start() > pos:
            builder.text(html[pos : markup_match.start()])
        pos = markup_match.end()
        closing_slash, tag, attributes = markup_match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _END_TAGS[tag].search(html, pos):
                pos = end_match.end()
            elif tag in ("script", "style"):
                pos = len(html)
            else:
                unclosed_tags.add(tag)
    builder.text(html[pos:])
    builder.end_block()
    return builder.tree


class _TreeBuilder:
    """Parser state: a text buffer and a stack of open tags with node indices (None if hidden)."""

    def __init__(self) -> None:
        self.tree = DomTree()
        self.open: list[tuple[str, int | None]] = [("body", 0)]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.in_link, self.linked = False, 0

    def text(self, raw_text: str) -> None:
        if self.open[-1][1] is not None:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.parts.append(decoded)
            self.linked += len(decoded) if self.in_link else 0

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): v.strip("\"'")
            for name, v in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag in VOID_TAGS:
            if tag == "br":
                self.text(" ")
            elif tag == "hr":
                self.end_block()
            return
        is_hidden = (
            bool(attributes) and tag not in ("html", "body") and _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            self.end_block()
            while self.open[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        if is_hidden or self.open[-1][1] is None:
            self._open(tag, None)
        elif tag in BLOCK_TAGS:
            names = " ".join(
                attributes[key] for key in ("class", "id", "role") if key in attributes
            )
            self._open(tag, self._add(self.open[-1][1], tag, names, "", 0))
        elif tag == "a":
            self.in_link = "href" in attributes

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in ("li", "nav", "p"):
            self.in_link = False
        if self.open_tags[tag]:
            while self._close() != tag:
                pass

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                parent = next(
                    node for _, node in reversed(self.open) if node is not None
                )
                self._add(parent, TEXT, "", text, min(self.linked, len(text)))
            self.parts, self.linked = [], 0

    def _open(self, tag: str, node: int | None) -> None:
        self.open.append((tag, node))
        self.open_tags[tag] += 1

    def _close(self) -> str:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        return tag

    def _add(
        self, parent: int, tag: str, names: str, text: str, link_chars: int
    ) -> int:
        tree = self.tree
        tree.parents.append(parent)
        tree.depths.append(tree.depths[parent] + 1)
        tree.tags.append(tag)
        tree.names.append(names)
        tree.texts.append(text)
        tree.linked.append(link_chars)
        return len(tree.tags) - 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _INVISIBLE_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style)
    )
