"""Test main text extraction across HTML layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import queries
from cohortloom.llm.html_text import (
    extract_main_text,
    html_to_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import frame, read_input_rows

FIRST_PARAGRAPH = (
    "The river rose overnight and reached the lower streets of the town by morning. "
    * 3
)
SECOND_PARAGRAPH = (
    "Volunteers filled sandbags until the water began to fall again in the evening. "
    * 3
)
EXPECTED_BLOCKS = [
    "Flood in town",
    FIRST_PARAGRAPH.strip(),
    "Short one.",
    "What next",
    SECOND_PARAGRAPH.strip(),
    "The end.",
]
TITLE = "<h1>Flood in town</h1>"
OPENING = f"<p>{FIRST_PARAGRAPH}</p><p>Short one.</p>"
CLOSING = f"<h2>What next</h2><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
ARTICLE_HTML = TITLE + OPENING + CLOSING
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6))
READER_COMMENT = (
    "I lived there for twenty years and have never seen anything like it, truly. " * 2
)
COOKIE_NOTICE = (
    "We use cookies to improve this site, and by staying here you agree to all of them."
)


def page(body: str) -> str:
    head = "<title>Site</title><style>p{}</style><script>var t='</p><p>no';</script>"
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}<footer>Filed under weather</footer></article>
        <section id="comments"><h2>Comments</h2>
        {f"<article><p>{READER_COMMENT}</p></article>" * 9}</section>
        </main><aside><p>{READER_COMMENT}</p></aside><footer>{COOKIE_NOTICE}</footer>""",
    "named": f"""<div class="cookie-notice"><p>{COOKIE_NOTICE}</p></div><div id="topMenu">{LINKS}</div>
        <div class="page with-sidebar"><div class="post">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>
        <div class="comment"><p>{READER_COMMENT}</p></div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div>
        <div>{f"<div><b>ann</b> <a href=#>reply</a><p>{READER_COMMENT}</p></div>" * 9}</div></div>
        <div><p>{COOKIE_NOTICE}</p></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td><a href=/x>Buy now</a>
        <tr><td colspan=3>All rights reserved</table>""",
    "flat": f"<div>Log in</div><ul>{LINKS}</ul>{ARTICLE_HTML}<ul>{LINKS}</ul><div>Imprint</div>",
    "interrupted": f"""<article>{TITLE}{OPENING}<div class="ad">{COOKIE_NOTICE}</div><ul>{LINKS}</ul>
        <form><label>Your address</label><input><button>Send</button></form>
        <p hidden>{COOKIE_NOTICE}</p><noscript><p>{COOKIE_NOTICE}</p></noscript>{CLOSING}</article>""",
    "inline adverts": f"""<article>{TITLE}<p>{FIRST_PARAGRAPH}<span class="inline-ad">Buy boots</span></p>
        <ins class="ad-slot">Advertisement</ins><p>Short <span class="side-note">one.</span></p>
        <p><a class="sponsored" href="/x">Cheap pumps</a></p>{CLOSING}</article>""",
    "sections": f"""<ul>{LINKS}</ul><div><div class="part">{TITLE}{OPENING}</div>
        <div class="part">{CLOSING}</div></div><div><a href=/>Home</a></div>""",
    "title apart": f"""<ul>{LINKS}</ul><div><div>{TITLE}</div><div>{OPENING}{CLOSING}</div>
        <div><div><p>{READER_COMMENT}</p></div></div></div>""",
    "article header": f"""<article><header>{TITLE}<span>Share</span></header>
        <div>{OPENING}{CLOSING}</div></article>""",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>",
    "unclosed": f"<ul>{LINKS.replace('</li>', '')}</ul><div>{ARTICLE_HTML.replace('</p>', '<b>')}",
    "nameless in main": f"""<main><div>{ARTICLE_HTML}</div><div><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></main>
        """,
    "flat with notices": f"""<div>{COOKIE_NOTICE}</div>{ARTICLE_HTML}<div><div><p>{READER_COMMENT}</p></div></div>
        <div>{COOKIE_NOTICE}</div>""",
    "blocks as paragraphs": f"""<div><div>{COOKIE_NOTICE}</div></div><ul>{LINKS}</ul>
        <div>{ARTICLE_HTML.replace("p>", "div>")}</div><ul>{LINKS}</ul><div>{COOKIE_NOTICE}</div>""",
    "site title": f"<div><h1>The Daily</h1></div><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div>",
    "comments within": f"""<article>{ARTICLE_HTML}<div><h3>2 comments</h3><p>{READER_COMMENT}</p></div>
        <article><p>{READER_COMMENT}</p></article></article>""",
    "titled sections": f"<div>{TITLE}<section>{OPENING}</section><section>{CLOSING}</div>",
    "wrapped parts": f"<div>{TITLE}<div>{OPENING}</div><div>{CLOSING}</div></div><p>{COOKIE_NOTICE}",
    "teasers": f"""<article>{ARTICLE_HTML}</article>
        {f"<article><h3><a href=/>More</a></h3><p>{READER_COMMENT * 5}</p></article>" * 3}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert html_to_main_text(page(LAYOUTS[layout])).split("\n\n") == EXPECTED_BLOCKS


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    body = "<p> a&amp;lt;b\n\t&#233;&#x41; un<i>break</i>able<br>x <a href=/>y</a><!-- no --> </p>"
    assert html_to_main_text(body) == "a&lt;b éA unbreakable x y"


def test_list_items_blockquotes_and_table_cells_are_separate_blocks():
    body = f"<p>{FIRST_PARAGRAPH}<ul><li>a<li>b</ul><blockquote>c</blockquote><table><tr><td>d<td>e</table>"
    assert html_to_main_text(f"<div>{body}</div>").split("\n\n") == [
        FIRST_PARAGRAPH.strip(),
        *"abcde",
    ]


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 1, 0], float)
    smoothed = gaussian_smooth(ratios, 1.0)
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> </article> <li> <td> <h1> </h1> <a href=x> </a> <svg> "
HTML_FRAGMENTS += "<![ <!-- --> <script> </script> <nav> </nav> <header> <p/> </body> &#0; &# < > word ]]>"


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS.split(),
                "<div hidden>",
                "&#" + "9" * 5000,
                FIRST_PARAGRAPH,
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = html_to_main_text(" ".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_returns_one_row_per_edge_case_page(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 5000}</article>"
    expected_texts = {
        (1, None, None): "",
        (2, "u", ""): "",
        (None, "u", "plain 😀"): "plain 😀",
        (4, "u", page(f"<nav>{LINKS}</nav>")): "",
        (5, "u", "<div><b>" * 20_000 + "deep" + "</i></b>" * 20_000): "deep",
        (6, "u", long_page): "\n\n".join([FIRST_PARAGRAPH.strip()] * 5000),
    }
    pages = frame(
        spark, [*expected_texts] * 2, "page_id bigint, url string, html string"
    )
    expected_rows = [
        (*row[:2], text, len(text)) for row, text in expected_texts.items()
    ]
    assert collect_sorted_rows(extract_main_text(pages)) == sort_rows(expected_rows * 2)


def test_extracts_article_blocks_from_supplied_pages(spark, given_folder):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search(r"<article>(.*?)(</article>|$)", markup, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part)
            for part in re.split(r"</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_input_rows(given_folder, "pages", ["page_id", "html"])
    extracted_df = queries.page_main_text(spark, given_folder).select("page_id", "text")
    assert collect_sorted_rows(extracted_df) == sorted(
        (page_id, extract_article_text(markup)) for page_id, markup in pages
    )
