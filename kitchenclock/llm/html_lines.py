"""Parse HTML into lines of text with tag counts, using the standard library's HTML parser.

Pages are often minified, so lines follow the block boundaries a browser would render rather than source line breaks.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text blocks form part of an article, while containers can hold an entire article.
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    """address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary
    table tbody tfoot thead tr ul""".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, UI controls or fallback content.
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as has-sidebar describe an element's context or topic, not the element itself.
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*|\bcomments[-_](?:open|closed)\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits. Truncating to eight is safe: the code point is still out of range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Block:
    """A block-level element. ``names`` holds the keywords from its class, id and role attributes."""

    tag: str
    names: frozenset[str]
    parent: "Block | None"


class Line(NamedTuple):
    text: str
    block: Block
    n_tags: int
    n_links: int
    link_chars: int


class _OpenElement(NamedTuple):
    """An open element with its nearest block (itself or an ancestor) and that block's stack index."""

    tag: str
    block: Block
    block_depth: int
    is_mute: bool
    is_link: bool


def parse_html_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order. The first block is the document root."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_line()
    _mark_paragraphs(parser.lines, parser.blocks)
    return parser.lines, parser.blocks


def _mark_paragraphs(lines: list[Line], blocks: list[Block]) -> None:
    """Retag divs used as paragraphs: consecutive siblings with the same keywords, non-link text and no child blocks."""
    parents = {block.parent for block in blocks}
    text_blocks = [line.block for line in lines if line.link_chars < len(line.text)]
    leaf_divs = [
        block
        for block in dict.fromkeys(text_blocks)
        if block.tag == "div" and block not in parents
    ]
    for previous, current in pairwise(leaf_divs):
        if (previous.parent, previous.names) == (
            current.parent,
            current.names,
        ) and previous.parent.tag not in ("html", "body"):
            previous.tag = current.tag = "p"


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", frozenset(), None)]
        self._stack = [_OpenElement("", self.blocks[0], 0, False, False)]
        self._depths = defaultdict(list)
        self._texts: list[str] = []
        self._n_tags = self._n_links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS
        if (is_block or tag in ("br", "hr")) and not self._stack[-1].is_mute:
            self.end_line()
        self._n_tags += 1
        if tag in VOID_TAGS:
            return
        while is_block and (
            (top := self._stack[-1]).block.tag == "p"
            or top.block.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            if top.is_mute and not self._stack[top.block_depth].is_mute:
                break
            self._close(top.block_depth)

        attributes = {name: value or "" for name, value in attrs}
        keywords = _extract_attribute_keywords(attributes)
        _, block, block_depth, is_ignored, is_link = self._stack[-1]
        if is_block:
            block = Block(tag, keywords, block)
            block_depth = len(self._stack)
            self.blocks.append(block)
        elif tag == "a" and "href" in attributes:
            is_link = True
            self._n_links += 1
        is_ignored = (
            is_ignored
            or tag in IGNORED_TAGS
            or not is_block
            and not keywords.isdisjoint(AD_KEYWORDS)
        )
        if attributes and tag not in ("html", "body"):
            is_ignored = (
                is_ignored
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, block, block_depth, is_ignored, is_link))

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if not self._depths[tag]:
            if tag == "p":
                self.end_line()
            return
        depth = self._depths[tag][-1]
        is_block = self._stack[depth].block_depth == depth
        if is_block and not self._stack[depth].is_mute:
            self.end_line()
        # A misnested </b> must not close blocks that were opened after its <b>.
        if (
            is_block
            or depth > self._stack[-1].block_depth
            or self._stack[depth].is_mute
            or tag == "a"
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_mute:
            self._texts.append(data)
            if self._stack[-1].is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse <![...]> as a comment, as browsers do. The base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_line(self) -> None:
        """Flush the current line if it has text. Otherwise, carry its tag count over to the next line."""
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.lines.append(
                Line(
                    text,
                    self._stack[-1].block,
                    self._n_tags,
                    self._n_links,
                    self._link_chars,
                )
            )
            self._n_tags = 0
        self._texts.clear()
        self._n_links = self._link_chars = 0

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _extract_attribute_keywords(attributes: dict[str, str]) -> frozenset[str]:
    attr_text = " ".join(
        value for name, value in attributes.items() if name in ("class", "id", "role")
    )
    return frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_DESCRIPTIVE_NAME_PATTERN.sub("", attr_text)),
        )
        if attr_text
        else ()
    )
