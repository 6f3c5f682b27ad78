"""Tests for sum-product inference and main text extraction on synthetic and sample pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from quartercast.llm import main_text, page_examples, queries
from quartercast.llm.frames import read_table, create_arrow_dataframe
from quartercast.llm.page_trees import Page
from tests.llm.support import generate_text, with_conflicting_columns

LINKS = '<a href="/">Home</a> <a href="/a">News</a> <a href="/b">About us</a>'
LINES = [
    "A headline",
    generate_text(1),
    "Yes.",
    "Next steps",
    "First item",
    generate_text(2),
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><ul><li>{}</ul><p>{}</p>".format(*LINES)
COMMENT = f"<div><b>Kim</b><p>{generate_text(3, 50)}</p></div>"
NOTICE = f'<div class="cookie-notice"><p>{generate_text(10, 20)}</p></div>'
ADVERT = f'<div class="ad">{generate_text(7, 15)}</div>'
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}"
    f'<section id="comments">{COMMENT * 3}</section></article></main>'
    f"<aside><p>{generate_text(4)}</p></aside><footer>{generate_text(5, 20)}</footer>",
    f'<div class="cookieBar">{generate_text(6, 25)}</div><div id="menu">{LINKS}</div>'
    f'<div class="post">{BODY}<div class="ad-slot">{generate_text(7, 15)}</div></div>'
    f'<div class="sidebar"><p>{generate_text(8)}</p></div>',
    f'<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{BODY}</div>'
    f'<div class="x4"><h3>Readers</h3>{COMMENT * 4}</div></div><div class="x5">© Site</div>',
    f"<table><tr><td>{LINKS}<td>{BODY}</table><form><p>{generate_text(9, 12)}<input></form>",
    BODY,
    f'{NOTICE}<div class="layout with-sidebar"><div>{BODY}</div><aside>{generate_text(4)}</aside></div>',
    f'{NOTICE}<div class="sidebar-right"><article>{BODY}</article><aside>{generate_text(4)}</aside></div>',
    f'{NOTICE}<form id="page"><nav>{LINKS}</nav><main>{BODY}</main></form>',
    f'<article>{BODY}</article><div class="related"><article><h1>More</h1><p>{generate_text(4, 12)}</div>',
    f"<nav>{LINKS}</nav><main><h1>{LINES[0]}</h1>"
    + ADVERT.join(f"<div><p>{line}</p></div>" for line in LINES[1:]),
    f'<article>{BODY}<ins class="advert">{generate_text(7, 15)}</ins><p class="signup">{generate_text(9, 12)}</p>'
    f'</article><span class="cookie-notice"><span>{generate_text(6, 25)}</span> {generate_text(10, 20)}</span>',
    f'<article>{BODY}<div aria-label="Advertisement"><p>{generate_text(7, 15)}</p></div>'
    f'<div itemprop="comment"><p>{generate_text(3)}</p></div></article>',
    f'<div role="banner">{generate_text(5, 8)}</div><div role="main">{BODY}</div>',
    f"<main><article>{BODY}</article><section>{f'<div><p>{generate_text(3)}</div>' * 2}</section></main>",
    f"<table><tr><td>{LINKS}<tr><td>{LINKS}<td>{BODY}<tr><td>© {generate_text(5, 18)}</table>",
    f"<nav>{LINKS}</nav><article>"
    + BODY.replace("<h2>", '<section id="social-impact"><h2 id="related-work">')
    + f'</section><section id="related-links"><h2>More</h2><p>{generate_text(4, 20)}</p></section>',
    f'{NOTICE}<div class="masthead"><h1>Site</h1></div><div class="top-news">{BODY}{ADVERT}</div>',
]


@pytest.fixture(scope="module")
def model(spark):
    return main_text.fit_content_model(page_examples.build_example_table(spark))


def test_sum_product_matches_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    unary = rng.normal(size=(7, 3))
    pairwise = rng.normal(size=(3, 3))
    levels = [np.array([1, 4, 6]), np.array([2, 3])]
    log_partition, marginals, expected_counts = main_text.sum_product(
        unary, pairwise, parent, levels
    )
    states = np.array(list(product(range(3), repeat=7)))
    children = np.concatenate(levels)
    edge_counts = np.eye(9)[3 * states[:, parent[children]] + states[:, children]].sum(
        axis=1
    )
    weights = np.exp(
        unary[range(7), states].sum(axis=1) + edge_counts @ pairwise.ravel()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    weights /= weights.sum()
    np.testing.assert_allclose(marginals, np.tensordot(weights, np.eye(3)[states], 1))
    np.testing.assert_allclose(expected_counts.ravel(), weights @ edge_counts)


# The markup is deliberately malformed.
@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a &amp;amp; b&#33;&nbsp;\n <i>c</i>d<br>e", ["a &amp; b! cd", "e"]),
        (
            '<script>s="</p><p>x"</script><!-- <p>y --><title>t</title><p>a</span></div>b',
            ["ab"],
        ),
        (
            '<p>a<span hidden>x</span>b<div style="display: none"><div>y</div>z</div>',
            ["ab"],
        ),
        ("<div><button>x</div>a<![what]><p hidden>x<p>b < c", ["a", "b < c"]),
        ("<h2>a</h3>b<svg><title>x</title><path/></svg><svg/>c", ["a", "bc"]),
        (
            '<p><i class="note ad">a</i> b<div>c <span class="share">d</span> e',
            ["a b", "c d e"],
        ),
        (
            "<p>a <math><mi>x</mi><mo>!</mo><annotation>y</annotation></math> b",
            ["a x! b"],
        ),
        ("<div><my-term>a</my-term> b <odd>c</odd><meta> d</div>", ["a b c d"]),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless reference"),
    ],
)
def test_parses_visible_blocks_from_malformed_markup(markup, blocks):
    assert list(Page(markup).blocks.values()) == blocks


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(model, layout):
    assert model.extract([LAYOUTS[layout]])[0].split("\n") == LINES


def test_extraction_quality_on_held_out_pages(model):
    pages, articles = zip(*page_examples.generate_example_pages(300, seed=1))
    extracted = model.extract(pages)
    pairs = [
        (set(a.split("\n")), set(b.split("\n"))) for a, b in zip(extracted, articles)
    ]
    assert sum(len(a & b) for a, b in pairs) > 0.92 * sum(len(a | b) for a, b in pairs)


def test_extracts_sample_articles_regardless_of_css_class(spark, model, data_dir):
    source_dir = str(data_dir / "sf0.01")
    pages_df = read_table(spark, source_dir, "pages")
    rows = (
        queries.page_texts(spark, source_dir)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(rows) == pages_df.count()
    for css_class in "top-news", "category-legal", "promo":
        modified_pages = [
            row.html.replace("<article>", f'<article class="{css_class}">')
            for row in rows
        ]
        assert model.extract(modified_pages) == [row.text for row in rows]
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_handles_edge_case_rows(spark, model):
    lines = [generate_text(seed) for seed in range(5000)]
    long_page = "<article>" + "".join(f"<p>{line}" for line in lines)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<div>" * 3000),
        *[(None, "u", long_page)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_arrow_dataframe(spark, rows, "page_id long, url string, html string")
    )
    result_rows = main_text.extract_main_text(
        pages_df.selectExpr("*", "0 AS text"), model
    ).collect()
    assert [row.text for row in result_rows] == ["", "", "", *["\n".join(lines)] * 2]
    assert main_text.extract_main_text(pages_df.limit(0), model).collect() == []


def test_untrained_model_extracts_no_text(spark):
    untrained_model = main_text.fit_content_model(
        page_examples.build_example_table(spark, 0)
    )
    assert untrained_model.extract([BODY]) == [""]
