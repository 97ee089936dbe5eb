"""Test main text extraction against brute-force inference, held-out pages and malformed HTML."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm import dom, main_text, queries
from hangarcast.llm.example_pages import generate_example_pages
from tests.compare import assert_same_rows
from tests.llm.texts import generate_text, table

A, B, C = (f"{generate_text(40, seed).capitalize()}." for seed in "abc")
MENU = '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a>'
LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>
        <h1>Title</h1></header><p>{A}</p><aside>{C}</aside><h2>Part</h2><p>{B}</p><footer>Filed
        under things</footer></article><section id=comments>{f"<p>{C}</p>" * 300}</section></main>
        <form><label>Mail</label><input><button>Send</button></form><footer>{C}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="topNav">{MENU}</div><div
        class="cookie-bar">{C}</div><div class="entry"><h1>Title</h1><div>{A}</div><div
        class="ad-slot">{C}</div><h2>Part</h2><div>{B}</div></div><div class="sidebar"><p>{C}
        </div><ol class="comment-list"><li><p>{C}</ol></div>""",
    "bare": f"""<div>{MENU}</div><div><h1>Title</h1><p>{A}<h2>Part</h2><p>{B}</div>
        <div><ul><li><a href=a>One more story</a><li><a href=b>Another</a></ul></div>
        <div>&copy; 2020 Some site</div>""",
    "table": f"""<form><table><tr><td>{MENU}<td><h1>Title</h1><p>{A}<h2>Part</h2><p>{B}
        <tr><td class=footer>{C}</table></form>""",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    labelled_df = main_text.label_by_markup(
        queries.read_table(spark, corpus_dir, "pages")
    )
    return main_text.fit_extractor(generate_example_pages(spark).union(labelled_df))


@pytest.fixture
def extract(spark, model):
    def extract_texts(*pages):
        pages_df = table(
            spark, [(page, "mine") for page in pages], "html string, text string"
        )
        return [
            row.text for row in main_text.extract_main_text(pages_df, model).collect()
        ]

    return extract_texts


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f</div>g", ["a bc d", "e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;x &bogus; a < b",
            ["<p> &amp; éé x &bogus; a < b"],
        ),
        ("<title>t</title><script>'</p>'</SCRIPT >a<!-- <p>b -->c<style>d", ["ac"]),
        (
            '<p title="a > b">c<span hidden>d</span>e<div style="display: none"><p>f</div>',
            ["ce"],
        ),
        ("<svg/>a<svg><text>b</text></svg><button>c", ["ac"]),
        ("&#" + "9" * 5000 + ";<p unfinished", ["�"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for text in dom.parse(markup).texts if text] == blocks


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/"=& x', "<p", "<li>", "</ul>", "<b hidden>", "</body>"])
    )
)
def test_parses_arbitrary_input_into_valid_tree(fragments):
    tree = dom.parse("".join(fragments))
    assert all(parent < node for node, parent in enumerate(tree.parents))


def test_belief_propagation_matches_brute_force_marginals():
    batch = main_text.DomBatch(
        ["<div><p>One.</p><nav><a href=x>Two</a></nav>Three", "<p>Four"]
    )
    weights = np.random.default_rng(0).normal(size=(batch.features.shape[1], 4)) / 2
    potentials = batch.features @ weights
    nodes = np.arange(len(batch.parent))
    expected = np.zeros_like(potentials)
    for labels in map(np.array, product((0, 1), repeat=len(nodes))):
        pairs = 2 * np.where(batch.is_a("body"), 1, labels[batch.parent]) + labels
        expected[nodes, pairs] += np.exp(potentials[nodes, pairs].sum())
    actual = batch.pair_marginals(weights).reshape(-1, 4)
    assert np.allclose(actual, expected / expected.sum(1, keepdims=True))


def test_generalizes_to_unseen_layouts(extract):
    actual = dict(zip(LAYOUTS, extract(*LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, f"Title\n{A}\nPart\n{B}")


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages_df = generate_example_pages(spark, 300, seed=1).withColumnRenamed(
        "text", "truth"
    )
    assert (
        main_text.extract_main_text(pages_df, model).filter("text = truth").count()
        >= 0.97 * 300
    )


def test_extracts_articles_from_crawled_pages(spark, corpus_dir):
    def get_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = queries.read_table(spark, corpus_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, get_article(p.html), len(get_article(p.html))) for p in pages
    ]
    assert_same_rows(queries.page_articles(spark, corpus_dir), expected)


def test_handles_edge_cases(extract):
    long_page = f"<article>{f'<p>{A}' * 5000}</article>"
    nested_page = f"<nav>{MENU}</nav><article>{'<div>' * 3000}<p>{A}"
    actual = extract(
        None,
        "",
        f"<nav>{MENU}</nav>",
        "<article>x</article>",
        long_page,
        long_page,
        nested_page,
    )
    assert actual == ["", "", "", "x", *["\n".join([A] * 5000)] * 2, A]
    assert extract() == []


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        main_text.fit_extractor(
            table(spark, [("<p>a", None)], "html string, text string")
        )
