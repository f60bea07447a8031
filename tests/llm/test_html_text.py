"""Tests for main text extraction from HTML. All pages, including the malformed ones, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitchenclock.llm import queries
from kitchenclock.llm.html_text import (
    detect_content_regions,
    extract,
    extract_main_text,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_numbered_documents, generate_text, read_sample_rows

A = generate_text(1, 60)
B = generate_text(2, 90)
OTHER = generate_text(3, 25)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in generate_text(4, 8).split()
)
STORY = f"<h1>Title</h1><p>So.<p>{A}<p>Or.</p><p>{B}</p><p>End.</p>"
STORY_LINES = ["Title", "So.", A, "Or.", B, "End."]

PAGES = {
    "semantic": (
        f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><div id="cookieBar">{OTHER}</div><main><article>{STORY}
        <aside>{OTHER}</aside></article><section class="comments"><article><p>{generate_text(5, 900)}</article></section></main>
        <form><label>{OTHER}</label></form><footer>{OTHER}</footer>""",
        STORY_LINES,
    ),
    "nothing but div": (
        f"""<div><div>{OTHER}<a href="#">OK</a></div><div><ul>{LINKS}</ul></div><div><div>{STORY}</div>
        <div><ul>{LINKS}</ul><p>{OTHER}</p></div></div><div>{f"<div><b>Kim</b><p>{OTHER}</p></div>" * 2}</div>
        <div>&copy; 2024</div></div>""",
        STORY_LINES,
    ),
    "unnamed comments longer than the article": (
        f"<div><h1>Title</h1><p>{A}</div><div><h3>Talk</h3>{f'<div><div><a href=u>Kim</a></div><p>{B}</div>' * 5}",
        ["Title", A],
    ),
    "div for paragraphs": (
        f"<div><h1>Title</h1><div>So.</div><div>{B}</div><div><a href=ad>Buy</a></div><div>End.</div></div><div>Fin",
        ["Title", "So.", B, "End."],
    ),
    "title apart": (
        f"<div><h1>Title</h1><p>So.</div><ul>{LINKS}</ul><div><p>{A}<p>{B}</div>",
        ["Title", "So.", A, B],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td>Buy now<tr><td>Imprint</table>",
        STORY_LINES,
    ),
    "flat": (
        f"<body><ul>{LINKS}</ul>{STORY}<ul>{LINKS}</ul><div>Imprint</div>",
        STORY_LINES,
    ),
    "wrapped": (
        f'<form><div class="sidebar-left"><nav>{LINKS}</nav><div>{STORY}</div></div></form>',
        STORY_LINES,
    ),
    "form around a page without h1": (
        f"<form><nav>{LINKS}</nav><div><h2>T</h2><p>{A}<p>{B}</div></form>",
        ["T", A, B],
    ),
    "wrapper below the title": (
        f'<h1>Title</h1><div class="content-sidebar-wrap"><article><p>{A}<p>{B}</article><aside>Buy</aside></div>',
        ["Title", A, B],
    ),
    "wrapper shorter than the comments": (
        f'<div class="sidebar-right"><main>{STORY}</main></div><div id="comments"><p>{generate_text(5, 900)}</div>',
        STORY_LINES,
    ),
    "comments open": (
        f'<article class="post comments-open"><h2>T</h2><p>{A}<p>{B}</article>',
        ["T", A, B],
    ),
    "long sidebar": (
        f'<div><p>{A}</div><div class="sidebar"><h2>About</h2><p>{B}</div>',
        [A],
    ),
    "title deep in the header": (
        f"<article><header><hgroup><h1>Title</h1><p>By Kim</hgroup><nav><h2>Go</h2></nav></header><p>{A}</article>",
        ["Title", A],
    ),
    "header of main": (
        f"<header><h1>Site</h1></header><main><header><h1>T</h1></header><p>{A}</main>",
        ["T", A],
    ),
    "sections": (
        f"<div><section><h2>One</h2><p>{OTHER}</section><section><h2>Two</h2><p>{B}<ul><li>x<li>y</ul></section></div>",
        ["One", OTHER, "Two", B, "x", "y"],
    ),
    "furniture within": (
        f"""<article><header><h1>Title</h1><p>By Kim</p></header><p>{A}<span class="ad">Buy</span>
        <script>"</p>"</script><div class="advert">{OTHER}</div><p hidden>{OTHER}<p>{B}<ul>{LINKS}</ul>
        <button><div>Share</div></button></article>""",
        ["Title", A, B],
    ),
    "inline markup": (
        "<article><p> a<b>b</b>\n\t<a href=x>c</a>&nbsp;&lt;p&gt;&#233;&amp;amp;<!-- no --><br>d<p><a href=y>link</a>",
        ["ab c <p>é&amp;", "d", "link"],
    ),
    "only furniture": (
        f"<title>T</title><nav>{LINKS}</nav><footer>{OTHER}</footer>",
        [],
    ),
    "deeply nested": ("<div><b>" * 5000 + A, [A]),
    "broken": (
        f"<![odd[ x ]]></i></div><p>a &#{'9' * 5000};&#{'0' * 5000}65;",
        ["a \ufffdA"],
    ),
}


@pytest.mark.parametrize(("page", "lines"), PAGES.values(), ids=PAGES)
def test_extracts_full_article(page, lines):
    assert extract(page) == "\n".join(lines)


def test_smoothing_fills_short_gap_and_drops_isolated_line():
    ratios = np.array([0, 1, 0, 20, 0, 0, 0, 200, 300, 1, 250, 200, 0, 0, 2])
    assert np.flatnonzero(detect_content_regions(ratios)).tolist() == [7, 8, 9, 10, 11]


TAGS = (
    "p div li td tr b a h1 article main nav header form svg script section body".split()
)
FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{}/>", "<{} class=ad href hidden>")
]
FRAGMENTS += ["word ", OTHER, "<a href=x>"] * 9 + ["<", "&#", "<!", "<![", "<?"]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = extract("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_null_empty_and_plain_text_pages(spark):
    pages_df = make_numbered_documents(
        spark, [None, "", " ", "just  text", f"<p>{generate_text(6, 70_000)}"]
    )
    assert collect_rows(pages_df.select(extract_main_text("text"))) == [
        ("",),
        ("",),
        ("",),
        ("just text",),
        (generate_text(6, 70_000),),
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, large_sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        large_sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, large_sample_dir), expected)
