"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

from random import Random

import pytest

from stubmill.llm.html_text import extract_main_text, html_to_text
from tests.llm.corpus_data import documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan

ONE, TWO, REMARK = (generate_text(Random(seed), 60) for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{number}">Section {number} of this site</a></li>'
    for number in range(12)
)
BODY = (
    f"<h1>Title</h1><p>{ONE}</p><p>So.</p><p>Yes.</p><p>No.</p><p>{TWO}</p><p>End.</p>"
)
EXPECTED_TEXT = "\n\n".join(["Title", ONE, "So.", "Yes.", "No.", TWO, "End."])

LAYOUTS = {
    "nothing but boxes": f"<div>My site</div><div><ul>{LINKS}</ul></div><div>We use cookies.</div><div>{BODY}</div>"
    f"<div><ul>{LINKS}</ul></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Buy now</table>",
    "semantic": f"<header><h1>My site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{REMARK}</p></aside></main><footer>{REMARK}</footer>",
    "named boxes": f'<div id="siteHeader">{REMARK}</div><div class="post has-comments">{BODY}</div>'
    f'<div class="comment-list"><p>{REMARK * 9}</p></div>',
    "comment articles": f'<article>{BODY}</article><section id="comments"><article>{REMARK * 9}</article></section>',
    "unnamed comments": f"<article>{BODY}</article><div><p>{REMARK * 20}</p></div>",
    "furniture inside": "<article>"
    + BODY.replace(
        "<p>So.",
        f'<div class="ad"><p>{REMARK}</p></div><form>Sign up<input></form><p hidden>x<p>So.',
    )
    + f"<ul>{LINKS}</ul><footer>Filed under things</footer></article>",
    "links before the end": f"<article>{BODY}</article>".replace(
        "<p>End.", f"<ul>{LINKS}</ul><p>End."
    ),
    "advert before the end": f"<div>{BODY}</div>".replace(
        "<p>End.", '<div class="ad"><div>Buy</div></div><p>End.'
    ),
    "comments within": f"<article>{BODY}<article>{REMARK}</article></article>",
    "framed by a form": f'<form><div class="sidebar-layout"><nav>{LINKS}</nav><article>{BODY}</article></div></form>',
    "unclosed menu": f"<nav><ul>{LINKS}<article>{BODY}</article>",
    "teaser as article": f"<div>{BODY}</div><div><article>Read next</article></div>",
    "code": f'<head><title>T</title><style>p>a{{}}</style><script>var a="</p><p>{REMARK}";</script></head>'
    f"<!-- <p>{REMARK}</p> --><?xml x?>{BODY}<noscript>{REMARK}</noscript><script>never closed",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert html_to_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_extraction_continues_after_low_text_density_gap():
    page = f"<div><p>{ONE}</p></div><div><div><div>Advert</div></div></div><div><p>{TWO}</p></div>"
    assert html_to_text(page) == f"{ONE}\n\n{TWO}"


def test_keeps_paragraphs_in_separate_divs_next_to_much_longer_paragraph():
    blocks = [ONE, "So.", " ".join([TWO] * 20), ONE]
    assert html_to_text(
        "".join(f"<div>{block}</div>" for block in ["Home", *blocks, "Imprint"])
    ) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "around",
    ["<main>{}</main>", '<div role="main">{}</div>', '<div id="text">{}</div>', "{}"],
)
@pytest.mark.parametrize("box", ["section", "div"])
def test_keeps_short_sections_next_to_much_longer_section(around, box):
    blocks = [ONE, " ".join([TWO] * 20), REMARK]
    sections = "".join(f"<{box}><div><p>{block}</p></div></{box}>" for block in blocks)
    assert html_to_text(around.format(sections)) == "\n\n".join(blocks)


def test_keeps_short_block_outside_primary_container_only_within_main_element():
    long_text = " ".join([TWO] * 20)
    content_html = f'<div id="text"><div><p>{long_text}</p></div></div>'
    assert (
        html_to_text(f'{content_html}<div id="right"><div><p>{ONE}</p></div></div>')
        == long_text
    )
    assert (
        html_to_text(f"{content_html}<main><div><p>{ONE}</p></div></main>")
        == f"{long_text}\n\n{ONE}"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p>", "a b c"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F3AB; &am", "<b> &amp; é🎫 &am"),
        (
            "<P TITLE='a > b'>un<B>broken</B> <a href=x>link</a><P>next",
            "unbroken link\n\nnext",
        ),
        ("<p><b>one<br>two<br> <br/>three<p>1 < 2</div>", "one two\n\nthree\n\n1 < 2"),
        (
            '<p>said <span class="ad">BUY</span>so</p><ul><li>x<li>y</ul>',
            "said so\n\nx\n\ny",
        ),
        (
            '<h2 id="social-life">Social life</h2><p><a href="/x">Only a link</a></p>',
            "Social life\n\nOnly a link",
        ),
        ("plain text", "plain text"),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(markup, text):
    assert html_to_text(markup) == text


@pytest.mark.parametrize(
    "junk", ["<a ", "<div>", "</p>", "<!--", '<a b="', "<script ", "<b><p>", "&#1", "<"]
)
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    assert (
        html_to_text(f"<article><h1>Title</h1></article>{junk * 50_000}&#{'9' * 5000};")
        == "Title"
    )


def test_returns_one_row_per_edge_case_page(spark):
    schema = "page_id bigint, url string, html string"
    long_text = "\n\n".join([ONE] * 5000)
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<nav>{LINKS}</nav>"),
        *[(4, "u", "<p>🎫")] * 2,
    ]
    result_df = extract_main_text(
        documents(spark, [*pages, (5, "u", f"<p>{ONE}" * 5000)], schema)
    )
    empty_text_rows = [(1, None, "", 0), (2, "u", "", 0), (None, "u", "", 0)]
    assert_rows_equal(
        result_df,
        [
            *empty_text_rows,
            *[(4, "u", "🎫", 1)] * 2,
            (5, "u", long_text, len(long_text)),
        ],
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert extract_main_text(documents(spark, [], schema)).isEmpty()
