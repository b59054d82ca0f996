"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.llm import queries
from nightrate.llm.block_classifier import PRIOR_WEIGHTS, fit_block_weights
from nightrate.llm.block_features import BlockFeatures
from nightrate.llm.main_text import extract_main_text, extract_page_text
from nightrate.llm.min_cut import min_cut_labels
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    edge_case_documents,
    generate_text,
    read_test_table,
    make_documents_df,
)


def make_sentence(seed, n_words):
    return " ".join(generate_text(seed, n_words).split())


HEADLINE = "A headline"
PARAGRAPHS = [
    make_sentence(1, 60),
    "Short.",
    make_sentence(2, 45),
    make_sentence(3, 30),
    "The end.",
]
PARTS = {
    "h1": f"<h1>{HEADLINE}</h1>",
    "text": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS),
    "start": "".join(f"<p>{paragraph}" for paragraph in PARAGRAPHS[:2]),
    "rest": "".join(f"<p>{paragraph}" for paragraph in PARAGRAPHS[2:]),
    "divs": "".join(f"<div>{paragraph}</div>" for paragraph in PARAGRAPHS),
    "unclosed": "".join(f"<div>{paragraph}" for paragraph in PARAGRAPHS),
    "wrapped": "".join(
        f"<div><div><p>{paragraph}</p></div></div>" for paragraph in PARAGRAPHS
    ),
    "breaks": "<br><br>".join(PARAGRAPHS),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">{make_sentence(n, 3)}</a>' for n in range(8))
    + "</ul>",
    "blurb": make_sentence(10, 25),
    "comments": "".join(
        f"<div><b>Reader {n}</b><p>{make_sentence(20 + n, 70)}</p></div>"
        for n in range(5)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><p>{blurb}</p></header><nav>{menu}</nav><main><article>{h1}{text}</article>"
    "<section id=comments>{comments}</section></main><aside><p>{blurb}</p></aside><footer>{blurb}</footer>",
    "named divs": "<div class=cookie-bar>{blurb}</div><div id=topMenu>{menu}</div><div class='page with-sidebar'>"
    "<div class=post>{h1}{text}</div><div class=sidebar><div class=content>{blurb}</div></div></div>",
    "nameless divs": "<div>{menu}</div><div><div>{h1}{divs}</div><div><h3>More</h3>{menu}<p>{blurb}</p></div></div>"
    "<div>{comments}</div><div>© Somebody</div>",
    "meaningless names": "<div class=x1><p>{blurb}</p></div><div class=x2>{menu}</div><div class=x3>{h1}{text}</div>"
    "<div class=x4>{comments}</div><div class=x5><p>{blurb}</p></div>",
    "table": "<table><tr><td>{menu}<td>{h1}{breaks}<td>{blurb}<tr><td>© Somebody</table>",
    "interrupted": "<article><header>{h1}<p>By someone</p></header>{start}<div class=ad>{blurb}</div>"
    "<form><p>{blurb}</p><button>Go</button></form>{rest}<footer>{blurb}</footer></article>",
    "sections": "{menu}<div>{h1}<section>{start}</section><section>{rest}</section></div><div>{menu}</div>",
    "parts": "{menu}<div>{h1}<div class=part>{start}</div><div>{menu}</div><div class=part>{rest}</div></div>",
    "wrapped paragraphs": "<div>{menu}</div><div>{h1}{wrapped}</div><div><p>{blurb}</p>{menu}</div>",
    "unclosed link": "<div><a href=/>Home<div>{menu}</div><div>{h1}{text}</div></div>",
    "teaser in a link": "<article>{h1}{text}<a href=/next><div><h3>Next</h3><p>{blurb}</p></div></a></article>",
    "page in a form": "<form><div class=nav>{menu}</div><div>{h1}{text}</div></form>",
    "articles as comments": "<article>{h1}{text}<div class=comments><article><p>{blurb}</article></div></article>",
    "hidden parts": "<div hidden><p>{blurb}</div><main>{h1}{text}<p style='display: none'>{blurb}</p>"
    "<script>let s = '<p>no</p>'</script><style>p {{}}</style><!-- <p>no</p> --><noscript>no</noscript></main>",
    "headline apart": "<div>{menu}</div><div>{h1}<div>{text}</div><div><h3>Readers</h3>{comments}</div></div>",
    "nameless sections": "<div>{h1}<div>{start}</div><div>{rest}</div><div>{comments}</div></div><div>{blurb}</div>",
    "headline by title": "<div><h1><a href=/>Site</a></h1>{menu}</div><div><h2>A headline</h2>{text}</div>"
    "<div>{comments}</div>",
    "unclosed divs": "<nav>{menu}</nav><div>{h1}{unclosed}",
    "flat": "{menu}{h1}{text}<p>© Somebody. All rights reserved.</p>{menu}",
    "topic classes": "<article class='post category-social tag-ads'>{h1}{text}</article><div>{comments}</div>",
    "state classes": "<div class='post has-comments no-sidebar'>{h1}{text}</div><div id=comments>{comments}</div>",
    "wrapper of a sidebar": "<div class=content-sidebar><div>{h1}{text}</div></div><div id=comments>{comments}</div>",
    "named headline": "<div>{menu}</div><div><h1 class=page-header>A headline</h1>{text}</div>",
    "own header": "<header><a href=/>Site</a>{menu}</header><div><header>{h1}</header>{text}</div>",
    "site header beside the text": "<div><div id=header><h1>Site</h1></div>{menu}{h1}{text}</div>",
    "long site header": "<header><h1>Site</h1><p>{blurb}<p>{blurb}<p>{blurb}</header><article>{h1}{text}</article>"
    "<div class=comments>{comments}</div>",
    "captioned comments": "<article>{h1}{text}<section><h3>5 Comments</h3>{comments}</section></article>",
    "captioned advert": "<article>{h1}{start}<div><small>Advertisement</small><p>{blurb}</p></div>{rest}</article>",
    "caption without a part": "<div>{h1}<div><p>Advertisement</p>{text}</div></div>",
    "labelled adverts": "<article>{h1}{start}</p><div aria-label=Advertisement>{blurb}</div>{rest}</p>"
    "<ins class=adsbygoogle>{blurb}</ins></article>",
    "equal boxes": "<div class=box>{menu}<p>{blurb}</div><div class=box>{h1}{text}</div>"
    "<div class=box><h2>Kommentare (5)</h2>{comments}</div>",
    "furniture in main": "<main><div role=search>Search this site</div>{h1}{text}"
    "<div>We use cookies to improve this site. <a href=/p>Privacy policy</a></div></main>",
    "teasers": "<main><article>{h1}{text}<div><h3>Share this:</h3>{menu}</div></article>"
    "<article><h3><a href=/a>Other</a></h3><p>{blurb}</article></main>",
    "unclosed advert": "<div class=ad>{blurb}<article>{h1}{text}</article><div id=comments>{comments}</div>",
}


@pytest.fixture(scope="module")
def fitted_weights(spark, small_dir):
    return fit_block_weights(queries.read_table(spark, small_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted_weights):
    page = f"<html><head><title>{HEADLINE} | Site</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
    assert (
        extract_page_text(page)
        == extract_page_text(page, fitted_weights)
        == "\n".join([HEADLINE, *PARAGRAPHS])
    )


def test_classifier_trained_on_semantic_html_generalizes_to_unlabelled_pages(spark):
    zero_weights = BlockFeatures(*[0.0] * len(PRIOR_WEIGHTS))
    unlabelled_page = LAYOUTS["nameless divs"].format(**PARTS)
    training_df = make_documents_df(
        spark, [LAYOUTS["semantic"].format(**PARTS), unlabelled_page, None]
    )
    weights = fit_block_weights(
        training_df, prior=zero_weights, prior_strength=0.001, key="doc_id", html="text"
    )
    assert (
        extract_page_text(unlabelled_page, zero_weights),
        extract_page_text(unlabelled_page, weights),
    ) == ("", "\n".join([HEADLINE, *PARAGRAPHS]))
    assert (
        fit_block_weights(edge_case_documents(spark), key="doc_id", html="text")
        == PRIOR_WEIGHTS
    )


def test_keeps_single_link_between_paragraphs_but_drops_link_list():
    link = '<p><a href="/source">the source</a></p>'
    page = "<div>{start}</p>{link}{rest}</p>{menu}</div>".format(link=link, **PARTS)
    assert extract_page_text(page).split("\n") == [
        *PARAGRAPHS[:2],
        "the source",
        *PARAGRAPHS[2:],
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F9A9; &amp;amp; &nbsp;c </p>",
            "a&b <p> é🦩 &amp; c",
        ),
        ("<p>un<b>bro<i>ken</b> wo</i>rd<br>line</p>", "unbroken word line"),
        ("<b><p>one</b> two</p></div></span><p title='a > b'>1 < 2", "one two\n1 < 2"),
        ("<p>text<![odd]><![CDATA[x]]><?pi?> more<a href='never closed", "text more"),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="overlong reference"),
        ("plain R&D", "plain R&D"),
        (
            "<nav><a href=/>Home</a></nav><div class=ad>Buy</div><article><h1></h1></article><footer>©</footer>",
            "",
        ),
        ("", ""),
    ],
)
def test_decodes_entities_and_handles_malformed_html(markup, text):
    assert extract_page_text(markup) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + "deep") == "deep"
    classes = map("".join, product("klmpqvwxyz", repeat=4))
    assert (
        extract_page_text("".join(f"<span class={name}>x" for name in classes))
        == "x" * 10_000
    )
    assert extract_page_text("<article>" + "<p>line" * 20_000) == "\n".join(
        ["line"] * 20_000
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <svg> </svg> <b> </b> <br> <!-- < &# ; x".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text(" ".join(fragments)).split("\n")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_cost_matches_brute_force(scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(scores, labels, strict=True)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert cost(min_cut_labels(scores, edges)) == min(
        map(cost, product((False, True), repeat=7))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = edge_case_documents(spark)
    rows = assert_preserves_edge_case_rows(
        extract_main_text(documents.withColumn("html", documents.text)), ["text"]
    )
    assert all(row.text == " ".join((row.html or "").split()) for row in rows)
    assert extract_main_text(make_documents_df(spark, []), html="text").collect() == []


def test_page_texts_match_article_content_on_sample_data(spark, sample_dir):
    expected = []
    for page in read_test_table(sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = "\n".join(
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", article)
            if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
