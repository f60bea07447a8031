"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, "CETR", 2010).

Articles have a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are smoothed with a Gaussian kernel
so that a short line between long ones counts as content, and k-means (k=2) sets the threshold for content regions. The
regions are then expanded to their containing element to include short opening and closing paragraphs.

Ratios alone cannot distinguish an article from a long user comment or notice. Lines that are marked up as boilerplate,
or structured like a comment list, are therefore assigned a ratio of zero and excluded.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from kitchenclock.llm.batches import map_texts, to_list
from kitchenclock.llm.html_lines import (
    AD_KEYWORDS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Block,
    Line,
    parse_html_lines,
)

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = AD_KEYWORDS | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    related replies reply share sharing sidebar signup social subscribe toolbar topbar widget""".split()
)

# These markers also appear on page-level wrappers, which hold more than WHOLE_PAGE_SHARE of the non-link text.
LAYOUT_MARKERS = frozenset({"form", "sidebar"})
WHOLE_PAGE_SHARE = 0.9

# Gaussian kernel with a standard deviation of one line.
KERNEL_RADIUS = 3
KERNEL = np.exp(-0.5 * np.arange(-KERNEL_RADIUS, KERNEL_RADIUS + 1) ** 2)

# Consecutive link-dense lines with at least this many links count as a menu, even without menu markup.
MENU_MIN_LINKS = 3
MENU_LINK_DENSITY = 0.6

# A user comment is one of these elements containing a few lines, the first of which names the author.
COMMENT_TAGS = ("article", "div", "li")
COMMENT_LINES = 8
MAX_LABEL_CHARS = 50


def extract_main_text(html: Column | str) -> Column:
    """Extract the text blocks of a page's article in document order, joined by newlines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only pages
    yield an empty string. Markup may be malformed, truncated or arbitrarily nested.
    """
    return map_texts(
        lambda pages: pa.array(map(extract, to_list(pages)), pa.string()),
        html,
        "string",
    )


def extract(html: str) -> str:
    lines, blocks = parse_html_lines(html)
    boilerplate = _find_boilerplate_blocks(lines, blocks)
    landmark = _find_article_landmark(
        [line for line in lines if line.block not in boilerplate], blocks
    )
    eligible = _find_blocks_within({landmark}, blocks) - boilerplate
    non_comment_blocks = eligible - _find_blocks_within(
        _find_comment_blocks(lines, blocks), blocks
    )
    if landmark.tag != "article" and any(
        _count_non_link_chars(line)
        for line in lines
        if line.block in non_comment_blocks
    ):
        eligible = non_comment_blocks
    ratios = np.array(
        [
            (
                _count_non_link_chars(line) / max(line.n_tags, 1)
                if line.block in eligible
                else 0
            )
            for line in lines
        ]
    )
    if not ratios.any():
        return ""

    is_content = detect_content_regions(ratios)
    container = _find_content_container(
        list(compress(lines, is_content)), blocks, landmark
    )
    content_blocks = _find_blocks_within({container}, blocks) & eligible
    content_indices = [
        i
        for i, line in enumerate(lines)
        if line.block in content_blocks
        and (
            is_content[i]
            or container.tag == "article"
            or _belongs_to_container(line.block, container)
        )
    ]
    first = content_indices[0]
    last = content_indices[-1]
    has_title = lines[first].block.tag in ("h1", "h2")
    preceding = [
        line
        for line in lines[:first][-1 if has_title else 0 :]
        if line.block in eligible
    ]
    article_lines = _remove_menus(
        _find_lead_lines(preceding)
        + [line for line in lines[first : last + 1] if line.block in content_blocks]
    )
    return "\n".join(line.text for line in article_lines)


def detect_content_regions(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of the lines with text in the upper of two smoothed-ratio clusters. At least one line is selected.

    Log scaling prevents one very long paragraph from forming its own cluster. The lower cluster always includes a zero,
    so a page that is all content is not split.
    """

    def convolve(values: np.ndarray) -> np.ndarray:
        return np.convolve(values, KERNEL)[KERNEL_RADIUS:-KERNEL_RADIUS]

    smoothed = convolve(np.log1p(ratios)) / convolve(np.ones(len(ratios)))
    threshold = smoothed.max() / 2
    seen_thresholds = set()
    while threshold not in seen_thresholds:
        seen_thresholds.add(threshold)
        is_high = smoothed >= threshold
        threshold = (
            smoothed[is_high].mean() + np.append(smoothed[~is_high], 0).mean()
        ) / 2
    return (ratios > 0) & (smoothed >= min(threshold, smoothed[ratios > 0].max()))


def _find_boilerplate_blocks(
    lines: Sequence[Line], blocks: Sequence[Block]
) -> set[Block]:
    """Return the blocks marked as boilerplate by their own tag or keywords, or by those of an ancestor.

    Article wrappers and headings in the article's header are exempt.
    """
    char_counts = _sum_over_subtrees(
        blocks, ((line.block, len(line.text)) for line in lines)
    )
    non_link_chars = _sum_over_subtrees(
        blocks, ((line.block, _count_non_link_chars(line)) for line in lines)
    )
    with_main, with_title, with_article = (
        _find_blocks_containing_tags(tags, blocks)
        for tags in ({"main"}, {"h1"}, {"article", "h2"})
    )

    def wraps_article(block: Block, markers: frozenset[str]) -> bool:
        if block.tag in BOILERPLATE_TAGS and block.tag not in LAYOUT_MARKERS:
            return False
        if (
            block in with_main
            or block in with_title
            and 2 * char_counts[block] > char_counts[blocks[0]]
        ):
            return True
        return (
            markers <= LAYOUT_MARKERS
            and block in with_article
            and non_link_chars[block] > WHOLE_PAGE_SHARE * non_link_chars[blocks[0]]
        )

    boilerplate, article_headers = set(), set()
    for block in blocks[1:]:
        markers = block.names & BOILERPLATE_KEYWORDS | {block.tag} & BOILERPLATE_TAGS
        if block.parent in boilerplate:
            if not (block.tag in HEADING_TAGS and block.parent in article_headers):
                boilerplate.add(block)
            if not markers and block.parent in article_headers:
                article_headers.add(block)
        elif markers and block.tag not in ("html", "body", "main", "h1"):
            if not wraps_article(block, markers):
                boilerplate.add(block)
            if markers == {"header"} and block.parent.tag in ("article", "main"):
                article_headers.add(block)
    return boilerplate


def _find_comment_blocks(lines: Sequence[Line], blocks: Sequence[Block]) -> set[Block]:
    """Detect unmarked user comments: similar sibling blocks that start with a short label rather than prose."""
    line_counts = _sum_over_subtrees(blocks, ((line.block, 1) for line in lines))
    first_lines = {}
    for line in lines:
        block = line.block
        while block and block not in first_lines:
            first_lines[block], block = line, block.parent
    sibling_groups = defaultdict(list)
    for block, line in first_lines.items():
        is_prose = line.block.tag in (
            HEADING_TAGS if line.n_links or line.block.names else TEXT_BLOCK_TAGS
        )
        is_label = len(line.text) <= MAX_LABEL_CHARS and not is_prose
        if (
            is_label
            and block.tag in COMMENT_TAGS
            and 1 < line_counts[block] <= COMMENT_LINES
        ):
            sibling_groups[
                block.parent, block.tag, block.names, line.block.tag, line.block.names
            ].append(block)
    return {
        block
        for siblings in sibling_groups.values()
        if len(siblings) > 1
        for block in siblings
    }


def _find_article_landmark(lines: Sequence[Line], blocks: Sequence[Block]) -> Block:
    """Locate the article from the markup. Prefer the titled or only <article>, then the parent of an <h1> with
    several sibling paragraphs, then <main>, and fall back to the document root."""
    char_counts = _sum_over_subtrees(
        blocks, ((line.block, _count_non_link_chars(line)) for line in lines)
    )
    title_counts = _sum_over_subtrees(
        blocks, ((line.block, 1) for line in lines if line.block.tag == "h1")
    )
    articles = [
        block for block in blocks if block.tag == "article" and char_counts[block]
    ]
    titled_articles = [
        block
        for block in articles
        if title_counts[block] or not title_counts[blocks[0]]
    ]
    main_blocks = [
        block for block in blocks if block.tag == "main" and char_counts[block]
    ]
    paragraph_counts = Counter(
        line.block.parent for line in lines if line.block.tag == "p"
    )
    title_parents = [
        line.block.parent
        for line in lines
        if line.block.tag == "h1" and paragraph_counts[line.block.parent] > 2
    ]
    return next(
        (
            candidates[0]
            for candidates in (titled_articles, title_parents, main_blocks)
            if len(candidates) == 1
        ),
        blocks[0],
    )


def _find_content_container(
    content_lines: Sequence[Line], blocks: Sequence[Block], landmark: Block
) -> Block:
    """Return the innermost block with most of the content, or its ancestor if it is only part of a larger article."""
    char_counts = _sum_over_subtrees(
        blocks, ((line.block, _count_non_link_chars(line)) for line in content_lines)
    )
    paragraph_parents = {
        line.block.parent for line in content_lines if line.block.tag == "p"
    }
    sibling_counts = Counter(
        (block.parent, block.tag, block.names) for block in blocks if char_counts[block]
    )
    container = block = next(
        block
        for block in reversed(blocks)
        if 2 * char_counts[block] > char_counts[blocks[0]]
    )
    while block is not landmark:
        is_section = (
            block.tag == "section"
            or block.names
            and sibling_counts[block.parent, block.tag, block.names] > 1
        )
        is_fragment = (
            block.tag in TEXT_BLOCK_TAGS
            or is_section
            or block.parent in paragraph_parents
        )
        if block.parent.tag == "article" or block is container and is_fragment:
            container = block.parent
        block = block.parent
    return container


def _find_lead_lines(preceding: Sequence[Line]) -> list[Line]:
    """Return the last <h1> line before the content and the sibling text blocks that follow it."""
    start = max(
        (i for i, line in enumerate(preceding) if line.block.tag == "h1"),
        default=len(preceding),
    )
    siblings = (
        line
        for line in preceding[start:]
        if line.block.parent is preceding[start].block.parent
    )
    return [line for line in siblings if line.block.tag in TEXT_BLOCK_TAGS]


def _belongs_to_container(block: Block, container: Block) -> bool:
    """Check whether a block is the container or one of its text blocks. For <html> and <body>, only direct children count."""
    is_page = container.tag in ("html", "body")
    return (
        block is container
        or block.tag in TEXT_BLOCK_TAGS
        and (block.parent is container or not is_page)
    )


def _remove_menus(lines: Iterable[Line]) -> list[Line]:
    """Remove menus with their headings, and standalone links in divs. Paragraphs that are a single link are kept."""
    result = []
    for is_link_dense, group in groupby(
        lines, lambda line: line.link_chars > MENU_LINK_DENSITY * len(line.text)
    ):
        group = list(group)
        if not is_link_dense:
            result += group
        elif sum(line.n_links for line in group) < MENU_MIN_LINKS:
            result += (line for line in group if line.block.tag != "div")
        elif result and result[-1].block.tag in HEADING_TAGS - {"h1"}:
            result.pop()
    return result


def _count_non_link_chars(line: Line) -> int:
    return max(len(line.text) - line.link_chars, 0)


def _sum_over_subtrees(
    blocks: Sequence[Block], values: Iterable[tuple[Block, int]]
) -> dict[Block, int]:
    """Sum the values for each block, including those of its descendants."""
    totals = dict.fromkeys(blocks, 0)
    for block, value in values:
        totals[block] += value
    for block in reversed(blocks[1:]):
        totals[block.parent] += totals[block]
    return totals


def _find_blocks_containing_tags(tags: set[str], blocks: Sequence[Block]) -> set[Block]:
    """Return the blocks with one of the given tags, plus their ancestors."""
    matches = set()
    for block in reversed(blocks[1:]):
        if block.tag in tags or block in matches:
            matches.update((block, block.parent))
    return matches


def _find_blocks_within(roots: set[Block], blocks: Sequence[Block]) -> set[Block]:
    subtree_blocks = set(roots)
    for block in blocks:
        if block.parent in subtree_blocks:
            subtree_blocks.add(block)
    return subtree_blocks
