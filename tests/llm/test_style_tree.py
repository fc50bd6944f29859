"""Tests for main-text extraction using the site style tree and semantic markup."""

import html
import re
from math import log

import pytest

from tableshift.llm.markup import OUTLINE_SCHEMA, parse_outline
from tableshift.llm.queries import page_texts, read_table
from tableshift.llm.style_tree import extract_main_text, build_site_style_tree
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import add_conflicting_columns, prose, read_sample_rows
from tests.support import to_multiset

MENU_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
LEGAL_NOTICE = (
    "All rights reserved. Nothing on this site may be copied without our written consent. "
    * 9
)

# Layouts with no semantic tags or class names; {n} and {extra} differ on every page.
NON_SEMANTIC_LAYOUTS = [
    "<div>{menu}</div><div><h1>{title}</h1><p>{a}</p><p>{b}</p></div><div><p>{legal}</p></div>",
    '<div class="q"><h1>Our site</h1>{menu}</div><div class="w"><h2>{title}</h2><div class="e">'
    '<p>{a}</p><p class="r">Like us everywhere</p><p>{b}</p></div><div class="t"><div class="y">'
    '<b>reader {n}</b><p>{extra}</p></div></div></div><p class="u">{legal}</p>',
    "<table><tr><td>{menu}<td><h1>{title}</h1><p>{a}<p>{b}<td><p>{legal}</table>",
    '<div id="k{n}"><h1>{title}</h1><div>{a}</div><div>{b}</div></div><div>{extra}</div>{legal}',
    "<ul><li>{menu}</ul><h1>{title}</h1><p>{a}</p><ul><li>{b}</ul><div>{legal}</div>",
    "<div>{menu}</div><div><h1>{title}</h1>{a}<br><br>{b}</div><div>{legal}</div>",
]
SEMANTIC_LAYOUTS = [
    "<header><h1>Our site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
    '</header><p>{a}</p><div class="inline-ad">{extra}</div><blockquote><p>{b}</p></blockquote>'
    '<footer>{extra}</footer></article><section id="comments"><article><p>{extra}{legal}</p>'
    "</article><form><label>Name</label></form></section></main><aside>{extra}</aside>",
    '<form><div class="page has-sidebar"><div class="cookieNotice">{legal}</div><div><section>'
    '<h1><a href="/{n}">{title}</a></h1><p>{a}</p></section><section><p>{b}</p></section></div>'
    '<div class="sidebar"><p>{extra}</p></div><p hidden>{extra}</p></div></form>',
]


def run_extract_main_text(spark, pages, **options) -> list[str]:
    pages_df = create_literal_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "page_id int, url string, html string",
    )
    return [
        row.text
        for row in sorted(
            extract_main_text(add_conflicting_columns(pages_df), **options).collect()
        )
    ]


def generate_sites(layouts: list[str], pages_per_site: int) -> tuple[list, list]:
    pages, articles = [], []
    for site, layout in enumerate(layouts):
        for n in range(pages_per_site):
            word_counts = {"title": 5, "a": 60, "b": 30, "extra": 25}
            parts = {
                name: " ".join(prose(n + 99 * word_count, word_count).split())
                for name, word_count in word_counts.items()
            }
            pages.append(
                (
                    f"http://{site}.test/{n}",
                    layout.format(n=n, menu=MENU_HTML, legal=LEGAL_NOTICE, **parts),
                )
            )
            articles.append("{title}\n{a}\n{b}".format(**parts))
    return pages, articles


def extract_declared_article(page: str) -> str:
    parts = re.split(
        r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
    )
    blocks = (
        " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, blocks))


def test_extracts_exact_article_text_from_sample(spark, sample):
    articles = {
        row["page_id"]: extract_declared_article(row["html"])
        for row in read_sample_rows(sample, "pages")
    }
    extracted_rows = page_texts(spark, sample).collect()
    assert {row.page_id: row.text for row in extracted_rows} == articles
    assert all(row.n_chars == len(row.text) for row in extracted_rows)
    tree_only_rows = extract_main_text(
        read_table(spark, sample, "pages"), trust_markup=False
    ).collect()
    assert sum(
        row.text == articles[row.page_id] for row in tree_only_rows
    ) > 0.98 * len(articles)


def test_template_detection_requires_multiple_pages_per_site(spark):
    pages, articles = generate_sites(NON_SEMANTIC_LAYOUTS, 6)
    *site_texts, standalone_text = run_extract_main_text(
        spark, [*pages, (None, pages[0][1])], trust_markup=False
    )
    assert site_texts == articles
    assert "All rights reserved" in standalone_text


@pytest.mark.parametrize("size", [1, 5])
def test_removes_semantic_boilerplate_even_if_it_varies_per_page(spark, size):
    pages, articles = generate_sites(SEMANTIC_LAYOUTS, size)
    assert run_extract_main_text(spark, pages) == articles


def test_node_importance_is_entropy_across_site_pages(spark):
    pages = [f"<h1>same</h1><div>{n}{'<p></p>' * (n % 2)}</div>" for n in range(4)]
    outlines_df = create_literal_df(
        spark,
        [(1, *parse_outline(page)) for page in pages],
        f"site int, {OUTLINE_SCHEMA}",
    )
    tree = {
        row.node: (row.content, row.presentation)
        for row in build_site_style_tree(outlines_df).collect()
    }
    _, h1_node, div_node = (node[0] for node in parse_outline(pages[0])[0])
    assert tree[h1_node] == pytest.approx((1 / 4, 0))
    assert tree[div_node] == pytest.approx((1, log(2) / log(4)))


def test_handles_malformed_and_very_long_pages(spark):
    long_text = " ".join(prose(0, 200_000).split())
    # Synthetic, deliberately malformed markup.
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>{LEGAL_NOTICE}</footer>": "",
        "bare\t text &amp; &#x41;&eacute; 1 < 2": "bare text & Aé 1 < 2",
        '<title>t</title><script>"</p>"</script>shown<a href="x': "shown",
        "<![odd]><p>wo<b>rd<br>next<p>end</i></div><!-- cut": "word\nnext\nend",
        '<p>in<span style="display: none"><span>x</span>y</span>side</p>': "inside",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    assert run_extract_main_text(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_preserves_text_for_duplicate_rows_and_null_keys(spark):
    page = f"<div>{MENU_HTML}</div><div><p>The only article.</p></div>"
    pages_df = create_literal_df(
        spark,
        [(None, "http://a.test", page)] * 9,
        "page_id int, url string, html string",
    )
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(
        [(None, "http://a.test", "The only article.")] * 9
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extract_main_text(spark, []) == []
