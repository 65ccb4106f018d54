"""Tests for HTML main-text extraction. All pages are synthetic."""

import itertools

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.html.dom import parse_html
from tablewright.llm.html.extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tablewright.llm.html.features import KINDS, Forest
from tablewright.llm.html.starter_pages import generate_synthetic_pages
from tablewright.llm.html.tree_model import STATES, TreeModel
from tablewright.llm.tables import PAGES
from tablewright.sources.data_folder import load_table
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.tables import table

TITLE = "Tides return to the old harbour"
FIRST_PARAGRAPH = "After nine dry years the water came back on Tuesday, and the boats lifted off the mud."
SECOND_PARAGRAPH = "Nobody had expected it."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/x">Contact</a></ul>'
BOILERPLATE_TEXT = "We think that you will also like this, and we say so at some length to look like prose."
COMMENT = f"<div class='k3'><div>Sam</div><p>{BOILERPLATE_TEXT}</p></div>"


@pytest.fixture(scope="module")
def model():
    return train_extractor()


def extract(spark, model, pages) -> list[str]:
    pages_df = with_conflicting_columns(
        table(spark, "n int, html string, text string", enumerate(pages))
    )
    return [
        row.text for row in extract_main_text(pages_df, model).orderBy("n").collect()
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a<b>b</b> <i>c\n\t d<p>e", ["ab c d", "e"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F3A7;&nbsp;&copy", ["<p> &amp; é🎧 ©"]),
        ('<script>"</p><p>"</script>a<!-- <p>b --><style>p{}</STYLE >c', ["ac"]),
        ('<p title="a>b">1 < 2<br>3<br> <br>4<hr>5', ["1 < 2 3", "4", "5"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div>e", ["a", "b", "c", "d", "e"]),
        (
            'a<span hidden><span>b</span>c</span><svg/>d<div style="display: none">e</div>',
            ["ad"],
        ),
        ("a<script>never closed", ["a"]),
        (
            '<p>a <span class="ad">b</span> <span class="lead">c</span><p HIDDEN>d',
            ["a c"],
        ),
        ("<x-card>a <x-icon>b</x-icon></x-card> <x-card>c</x-card>", ["a b", "c"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse_html(page) if node.text] == blocks


def test_message_passing_marginals_match_brute_force():
    forest = Forest([parse_html("<div><p>a</p>b</div>c")])
    rng = np.random.default_rng(0)
    nodes = np.arange(len(forest.parents))
    tree = TreeModel(
        rng.normal(size=(len(nodes), STATES)), rng.normal(size=(len(KINDS), 3, 3))
    )
    expected = np.zeros((len(nodes), STATES))
    for states in map(np.array, itertools.product(range(STATES), repeat=len(nodes))):
        edge_scores = tree.couplings[forest.roles, states[forest.parents], states][1:]
        expected[nodes, states] += np.exp(
            tree.weights[nodes, states].sum() + edge_scores.sum()
        )
    marginals, _ = tree.marginals(forest, np.eye(len(nodes)))
    assert marginals == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_extracts_article_from_handwritten_layouts(spark, model):
    pages = [
        f"<header><h1><a href='/'>Daily</a></h1>{MENU}</header><main><article>{ARTICLE}"
        f"<aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer></article>"
        f"<section id=comments><article><p>{BOILERPLATE_TEXT * 9}</p></article></section></main>",
        f"<div class=cookieBar>{BOILERPLATE_TEXT}</div><div class='page has-sidebar'><div class=post>"
        f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class=ad-slot><p>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}</div>"
        f"<div id=sidebar><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div></div><form><p>{BOILERPLATE_TEXT}<input></form>",
        f"<div class=k0>{MENU}</div><div class=k1>{ARTICLE}</div><div class=k2>{COMMENT * 5}</div>"
        f"<div class=k4>{BOILERPLATE_TEXT}</div>",
        f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>© Daily</table>",
        f"<nav>{MENU}</nav><article><header><h1>{TITLE}</h1></header><div><div>{FIRST_PARAGRAPH}</div>"
        f"<div>{SECOND_PARAGRAPH}</div></div><div>{MENU}</div></article>",
        f"<header><h1>Daily</h1></header><article>{ARTICLE.replace('h1', 'h2')}</article>",
        f"<div>{MENU}</div><div>{ARTICLE}</div><div><p>{BOILERPLATE_TEXT}</p></div>",
        f"<nav>{MENU}</nav>{ARTICLE}<footer>{BOILERPLATE_TEXT}</footer>",
        ARTICLE,
    ]
    assert extract(spark, model, pages) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ] * len(pages)


def test_removes_boilerplate_nested_in_article(spark, model):
    snippets = [
        f"<ins class=adsbygoogle>{BOILERPLATE_TEXT}</ins>",
        f"<div data-ad-slot=12><p>{BOILERPLATE_TEXT}</div>",
        f"<div><p>Advertisement<p>{BOILERPLATE_TEXT}</div>",
        f"<div aria-hidden=true><p>{BOILERPLATE_TEXT}</div>",
        f"<section aria-label=Comments><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</section>",
        f"<div><h3>Kommentare (2)</h3><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>",
        f"<comment-list><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</comment-list>",
        f"<article><p>{BOILERPLATE_TEXT}</article>" * 2,
    ]
    pages = [
        f"<nav>{MENU}</nav><article>{ARTICLE}{snippet}</article>"
        for snippet in snippets
    ]
    assert extract(spark, model, pages) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ] * len(pages)


def test_extracts_article_from_boilerplate_heavy_pages(spark, model):
    snippets = [
        COMMENT,
        MENU,
        f"<div>{MENU}</div>",
        f"<p class=comment>{BOILERPLATE_TEXT}",
        "<p></p>",
    ]
    pages = [f"<article>{ARTICLE}{snippet * 200}</article>" for snippet in snippets]
    assert extract(spark, model, pages) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ] * len(pages)


def test_keeps_content_with_boilerplate_keywords_in_topics_and_headings(spark, model):
    heading = "Comments from the council"
    body = f"<p>{FIRST_PARAGRAPH}<section><h2>{heading}</h2><p>{SECOND_PARAGRAPH}</section>"
    page = f"<article><h1>{TITLE}</h1><div class='entry tag-social category-legal'>{body}</div>"
    assert extract(spark, model, [page]) == [
        "\n\n".join([TITLE, FIRST_PARAGRAPH, heading, SECOND_PARAGRAPH])
    ]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages = generate_synthetic_pages(200, seed=1)
    actual = set(
        "\n\n".join(extract(spark, model, [page.html for page in pages])).split("\n\n")
    )
    expected = set("\n\n".join(page.text for page in pages).split("\n\n"))
    matched_chars, actual_chars, expected_chars = (
        sum(map(len, blocks)) for blocks in (actual & expected, actual, expected)
    )
    assert matched_chars / actual_chars > 0.97 and matched_chars / expected_chars > 0.97


def test_learns_custom_layout_from_labelled_pages(spark):
    data = [
        (f"<article>{ARTICLE}</article><aside>Note {n}.</aside>", f"Note {n}.")
        for n in "abc"
    ]
    labelled_df = table(
        spark, "html string, text string", [*data, (None, "x"), ("<p>x", None)]
    )
    custom_model = train_extractor(labelled_df, n_starter_pages=0)
    assert extract(spark, custom_model, [data[0][0].replace("Note a", "Other")]) == [
        "Other."
    ]


def test_handles_edge_case_pages(spark, model):
    long_page = (
        f"<article><h1>{TITLE}</h1><p>{LONG_TEXT}" + f"<p>{SECOND_PARAGRAPH}" * 20_000
    )
    adversarial_pages = [
        "<div>" * 5_000 + ARTICLE,
        "<a " * 50_000,
        "&#" + "9" * 5_000,
        "</p>" * 50_000,
    ]
    actual = extract(
        spark,
        model,
        [None, "", " ", "<p></p>", long_page, long_page, *adversarial_pages],
    )
    assert (
        actual[:6]
        == [""] * 4
        + ["\n\n".join([TITLE, LONG_TEXT, *[SECOND_PARAGRAPH] * 20_000])] * 2
    )
    assert extract(spark, model, []) == []


def test_page_main_texts_query_matches_markup_labels(spark, medium_dir):
    pages_df = load_table(spark, medium_dir, PAGES)
    labels = rows(
        pages_df.join(label_by_markup(pages_df).distinct(), "html").select(
            "page_id", "text"
        )
    )
    actual = {
        row.page_id: row for row in queries.page_main_texts(spark, medium_dir).collect()
    }
    assert len(actual) == pages_df.count() and len(labels) > 0.9 * len(actual)
    assert_same_rows(
        [actual[page_id][2:] for page_id, _ in labels],
        [(text, len(text)) for _, text in labels],
    )
