"""Tests for main-text extraction, using synthetic pages that include deliberately malformed HTML."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebox.llm import queries
from scorebox.llm.html_text import (
    dense_threshold,
    extract_text,
    extract_main_text,
    smooth,
)
from scorebox.operators.frames import from_rows
from scorebox.sources.dataset import read_table
from tests.compare import data_dir
from tests.llm.pages import MARKUP_STYLES, random_page
from tests.rows import rows

LONG_PARAGRAPH = "The pitch was dry and the ball turned early, so both captains asked their spinners to bowl long spells."
ARTICLE_HTML = f"<h1>Day one</h1><p>{LONG_PARAGRAPH}<p>Rain.<h2>After tea</h2><p>{LONG_PARAGRAPH} See <a href=/card>the card</a>.</p><p>End.</p>"
ARTICLE_TEXT = (
    f"Day one\n{LONG_PARAGRAPH}\nRain.\nAfter tea\n{LONG_PARAGRAPH} See the card.\nEnd."
)
MENU_HTML = "<ul>" + "<li><a href=/x>Fixtures and results</a>" * 5 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<title>t</title><header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{LONG_PARAGRAPH * 9}</footer>",
        f"<div>{MENU_HTML}</div><div><i>Sale</i> <b>now</b></div><div>{ARTICLE_HTML}</div><div><i>Made</i> by <u>us</u></div>",
        f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><a href=/u>Ann</a><p>{LONG_PARAGRAPH}</p></div>' * 4}</div></div>",
        f"<div>Site</div>{MENU_HTML}{ARTICLE_HTML.replace('</h1>', '</h1><div class=ad>Buy</div><div>')}</div>{MENU_HTML}<div>Us</div>",
        "<div>"
        + ARTICLE_HTML.replace("</h1>", "</h1><section>").replace(
            "<h2>", "</section><section><h2>"
        )
        + "</div>Us",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><b>Weather</b><br><i>fine</i></table>",
        f"<main><article>{ARTICLE_HTML}</article><section id=comments><article><p>{LONG_PARAGRAPH * 9}</p></article></section></main>",
        f"<main><article>{ARTICLE_HTML}</article><div>{f'<article><p>{LONG_PARAGRAPH * 3}</p></article>' * 4}</div></main>",
        f"<div class=cookie-notice><p>{LONG_PARAGRAPH * 3}</p></div><div>{ARTICLE_HTML}</div><div class=sideBar>{LONG_PARAGRAPH * 3}</div>",
        f"<body class=comments-open><form><div class='page has-sidebar'>{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>",
        f"<article>{ARTICLE_HTML}<div class=ad>{LONG_PARAGRAPH}</div><form><p>{LONG_PARAGRAPH}</p><button>Go</button></form>{MENU_HTML}</article>",
        f"<script>let p = '<p>{LONG_PARAGRAPH}</p>'</script><style>p {{}}</style><!-- {LONG_PARAGRAPH} --><p hidden>{LONG_PARAGRAPH}</p>{ARTICLE_HTML}",
        f"<div class=left-sidebar-layout>{ARTICLE_HTML}</div><div id=comments><p>{LONG_PARAGRAPH * 9}</p></div><div>Us</div>",
        f"<![odd[ x ]]></div></b><article>{ARTICLE_HTML}",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("marking", MARKUP_STYLES)
def test_extracts_articles_from_random_pages(marking):
    for page, expected in (random_page(seed, marking) for seed in range(300)):
        assert extract_main_text(page) == expected


@pytest.mark.parametrize(
    ("markup", "told"),
    [
        (
            f"<div>{f'<div><p>Step<p>{LONG_PARAGRAPH}</div>' * 2}</div><p>End.",
            ["Step", LONG_PARAGRAPH, "Step", LONG_PARAGRAPH, "End."],
        ),
        (
            f"<div>{f'<div><h2>Part</h2><p>{LONG_PARAGRAPH}</div>' * 2}</div>",
            ["Part", LONG_PARAGRAPH, "Part", LONG_PARAGRAPH],
        ),
        (f"<div>{LONG_PARAGRAPH}</div><p>End.", [LONG_PARAGRAPH, "End."]),
        (
            "<pre>runs += 4 <span class=code-comment># a boundary</span></pre>",
            ["runs += 4 # a boundary"],
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(markup, told):
    assert extract_main_text(
        f"{MENU_HTML}<div><h1>Day one</h1><p>{LONG_PARAGRAPH}</p>{markup}</div>"
    ).splitlines() == ["Day one", LONG_PARAGRAPH, *told]


def test_decodes_entities_and_normalizes_whitespace_within_blocks():
    page = "<article><header><h1> Fish &amp;\n\tchips </h1></header><p>un<b>bro</b>ken &#x1F3CF; &lt;b&gt;<br>next"
    assert extract_main_text(page) == "Fish & chips\nunbroken 🏏 <b>\nnext"


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    assert smooth(np.array([0, 0, 9.0, 0, 0]), 1).sum() == pytest.approx(9)
    assert dense_threshold(np.array([0.1, 5, 0.3, 4, 4.5])) == 4
    assert dense_threshold(np.array([4, 4.2, 4.1])) == 4


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <svg> </svg> <nav> <article> </html> <html> <br/> <p/> <!-- <![ < & "
            "&#0; &#99999999999; word </a> <a\nhref=x> <script> </script> <h1>".split(
                " "
            )
        ),
        max_size=30,
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_extract_text_handles_edge_cases(spark):
    deeply_nested_page = "<div>" * 5000 + f"<p>{LONG_PARAGRAPH}" * 3000
    pages = [
        None,
        "",
        "<nav>Home</nav>",
        "<p>é🏏",
        "<p>é🏏",
        deeply_nested_page,
        f"<p>&#{'1' * 5000};",
    ]
    records = [(n, page, "clash", None) for n, page in enumerate(pages)]
    df = from_rows(spark, records, "n int, html string, text string, url string")
    expected_texts = ["", "", "", "é🏏", "é🏏", "\n".join([LONG_PARAGRAPH] * 3000), "�"]
    assert rows(extract_text(df), "n", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected_texts)
    ]
    assert extract_text(df.limit(0)).isEmpty()


def test_extracts_articles_from_dataset_pages(spark):
    def extract_article_text(page: str | None) -> str:
        inner_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    dataset_dir = data_dir("odd", or_else="sf0.01")
    pages = rows(read_table(spark, dataset_dir, "pages"), "page_id", "html")
    expected = [(page_id, extract_article_text(page)) for page_id, page in pages]
    assert rows(queries.page_texts(spark, dataset_dir), "page_id", "text") == expected
