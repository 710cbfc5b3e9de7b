"""Tests for HTML main text extraction. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re
import time
from collections import Counter

import pytest

from clickwake.llm.html_text import select_content_paths, extract_main_text
from clickwake.llm.page_layout import Page
from clickwake.llm.queries import page_texts
from tests.llm.support import PAGE_COLUMNS, create_documents_df, prose, read_sample_rows
from tests.support import to_multiset

FIRST, SECOND, OTHER = (
    prose(random.Random(seed), num_words)
    for seed, num_words in ((1, 40), (2, 30), (3, 200))
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS_HTML = "".join(f'<li><a href="/{i}">Link {i}</a>' for i in range(4))
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    f'<div class="cookie-notice">{OTHER}</div><div id="a">{ARTICLE_HTML}</div><div id="sideBar2" role=complementary>{OTHER}',
    f"<main><article>{ARTICLE_HTML}</article><section id=comments><article><p>{OTHER}</article></section></main>",
    f"<article><header><h1>Title</h1><p>by us</header><p>{FIRST}<div class='ad'>Buy</div><p>{SECOND}<footer>x</footer>",
    f'<body class="has-sidebar"><form id="page"><div class="sidebar-layout"><main>{ARTICLE_HTML}</main><aside>{OTHER}',
    f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td class=footer>{OTHER}</table>",
    f'<div class="post"><h1>Title</h1><div class="body"><p>{FIRST}</p><p>{SECOND}</p></div><ul>{LINKS_HTML}</ul></div>',
    f"<div>Welcome</div><div><h1>Title</h1><section><p>{FIRST}</p></section><section>{SECOND}</section></div>",
    f"<title>x</title>Title<br>{FIRST}<br><br>{SECOND}<form><p>Name<input><button>Send</button></form>",
    f'<article>{ARTICLE_HTML}<script>a("</p>")</script><!-- <p>x --><style>p{{}}</style><p hidden>x<svg><text>x</text></svg>',
    f'<ARTICLE data-x="a>b"><H1>Ti<b>tle</H1><P>{FIRST}<span class="share">Share</span><P><a href=/x>{SECOND}</a>',
    f'<div class="row"><div class="col-8">{ARTICLE_HTML}</div><div class="col-4"><p>{OTHER[:400]}</p></div></div>',
    f"<div class=post><div class=post-header><h1>Title</h1>today</div><div class=p>{FIRST}</div><div class=p>{SECOND}",
]


def extract_single_page_text(markup: str) -> str:
    page = Page(markup)
    return page.text(page.best())


@pytest.mark.parametrize("markup", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(markup):
    assert extract_single_page_text(markup) == f"Title\n{FIRST}\n{SECOND}"


def test_decodes_entities_once_and_collapses_whitespace():
    markup = f"<p> a &amp;lt; b&nbsp;&#233;\n\t&#x1F600; 1 < 2 <i>x</i>y &#{'0' * 5000}65;</p><p> </p>"
    assert extract_single_page_text(markup) == "a &lt; b é 😀 1 < 2 xy A"


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "</div>",
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<p>x",
        "<td><li>",
        "&",
    ],
)
def test_parses_long_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    assert extract_single_page_text(f"<article>kept {unit * 50_000}").startswith("kept")
    assert time.process_time() - start_time < 5


def build_site_page(
    page_number: int, article_words: int, comment_words: int
) -> tuple[str, str]:
    """Return the HTML and article text of a page with an article followed by comments.

    The two can only be distinguished using other pages from the same host.
    """
    rng = random.Random(page_number)
    article = prose(rng, article_words)
    comments = prose(rng, comment_words)
    return (
        f'<div class="w"><div class="k item-{page_number}"><p>{article}</div><div class="z"><p>{comments}</div></div>',
        article,
    )


def test_host_content_paths_override_wrong_per_page_container(spark, either_plan):
    pages = (
        [build_site_page(i, 100, 10) for i in range(6)]
        + [build_site_page(6, 10, 300)] * 9
        + [build_site_page(7, 0, 0)]
    )
    pages += [(LAYOUTS[0], extract_single_page_text(LAYOUTS[0])), (None, ""), ("", "")]
    rows = [
        (i // 2, f"https://user@Site.example:80/{i}", *page)
        for i, page in enumerate(pages)
    ]
    misleading_html, article = pages[6]
    assert extract_single_page_text(misleading_html) != article
    rows += [
        (None, url, misleading_html, extract_single_page_text(misleading_html))
        for url in (None, "no url", "http://other.example/")
    ]
    pages_df = create_documents_df(spark, [row[:3] for row in rows], PAGE_COLUMNS)
    host_paths_df = select_content_paths(pages_df)
    assert host_paths_df.collect() == [("site.example", ["body>div.w>div.item-*.k"])]
    assert to_multiset(extract_main_text(pages_df, host_paths_df)) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_documents_df(spark, [], PAGE_COLUMNS)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page_id, url, markup in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = markup.split("<article>")[1].split("</article>")[0].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert to_multiset(page_texts(spark, sample_dir)) == expected
