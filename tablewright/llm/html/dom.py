"""A single-pass parser that extracts a page's block structure and tolerates malformed HTML."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from tablewright.llm.html.cues import is_ad_element, is_hidden_element

ROOT, TEXT = "#root", "#text"

# Tags grouped by how they are rendered. All other elements are inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
LINE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 li p pre".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
RAW_TAGS = "script|style|title|textarea|noscript|iframe"
# Void elements, and other tags whose boundaries do not matter here.
SKIPPED_TAGS = frozenset(
    """area base col embed img input link meta param source track wbr
    b body em font head html i option small strong tbody tfoot thead u""".split()
)
# Open blocks that each start tag implicitly closes. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Every alternative can also terminate at end of input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({RAW_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?/][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{20,};?")


class Node(NamedTuple):
    """A block element, or a ``TEXT`` leaf for a text run. Parents precede their children."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0


def parse_html(page: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the root.

    Scripts, styles, controls, hidden or empty elements and inline ads are dropped. Character
    references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space, and two
    in a row end a text run. A custom element is treated as a block unless it appears inline.
    """
    builder = _TreeBuilder()
    tokens = iter(_MARKUP.split(page))
    builder.add_text(next(tokens))
    for _, slash, tag, attributes, text in zip(*[tokens] * 5):
        if tag and (tag := tag.lower()) not in SKIPPED_TAGS:
            builder.close(tag) if slash else builder.open(tag, attributes)
        if text:
            builder.add_text(text)
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, ROOT)]
        # One entry per open element: (tag, nearest block index, in_link, is_hidden).
        self._stack = [(ROOT, 0, False, False)]
        self._open = Counter()
        self._run = []
        self._link_chars = 0
        self._after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._break_line(is_final=tag == "hr")
            return
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._block().tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        _, block, in_link, is_hidden = self._stack[-1]
        if tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/"):
            return
        is_hidden = is_hidden or tag in NON_TEXT_TAGS or is_hidden_element(attributes)
        if tag in BLOCK_TAGS or "-" in tag and not self._is_in_line():
            if not is_hidden:
                self.end_run()
            self.nodes.append(Node(block, self.nodes[block].depth + 1, tag, attributes))
            block = len(self.nodes) - 1
        else:
            is_hidden = is_hidden or is_ad_element(tag, attributes)
        is_link = tag == "a" and "href" in attributes.lower()
        self._stack.append((tag, block, in_link or is_link, is_hidden))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its descendants. Ignore unmatched end tags."""
        while self._open[tag]:
            open_tag, block, _, is_hidden = self._stack[-1]
            if block != self._stack[-2][1]:
                self._end_block(block, is_hidden)
            self._stack.pop()
            self._open[open_tag] -= 1
            if open_tag == tag:
                return

    def add_text(self, text: str) -> None:
        _, _, in_link, is_hidden = self._stack[-1]
        if not is_hidden and (self._run or not text.isspace()):
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._run.append(text)
            self._link_chars += len(text) if in_link else 0
            self._after_break = self._after_break and text.isspace()

    def end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._link_chars, len(text))
            block = self._stack[-1][1]
            self.nodes.append(
                Node(block, self.nodes[block].depth + 1, TEXT, "", text, link_chars)
            )
        self._run, self._link_chars, self._after_break = [], 0, False

    def _end_block(self, block: int, is_hidden: bool) -> None:
        if not is_hidden:
            self.end_run()
        if block == len(self.nodes) - 1:
            self.nodes.pop()

    def _break_line(self, is_final: bool) -> None:
        if is_final or self._after_break:
            self.end_run()
        else:
            self.add_text(" ")
            self._after_break = True

    def _is_in_line(self) -> bool:
        return any(self._run) or self._block().tag in LINE_TAGS

    def _block(self) -> Node:
        return self.nodes[self._stack[-1][1]]
