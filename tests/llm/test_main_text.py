"""Tests for HTML block parsing, the bidirectional LSTM and article extraction."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import jobs, recurrent
from creditloom.llm.html_blocks import FLAGS, Page
from creditloom.llm.main_text import (
    BlockLabeller,
    vectorize_blocks,
    generate_labelled_layout,
)
from creditloom.llm.words import offsets_from_sizes
from tests.llm.corpora import generate_text, read_corpus_rows, with_colliding_columns
from tests.support import create_df, collect_sorted_rows

# These pages, including their reader comments, are synthetic test data.
HAND_WRITTEN_PAGES = {
    "semantic": """<body><header><h1>The Daily</h1><p>{0}</p></header>
        <nav><a>Home</a> <a>News</a></nav>
        <div class="cookie-banner"><p>We use cookies. {1}</p><button>OK</button></div>
        <main><article><header><h1>{title}</h1></header><p>{a}</p><aside>{2}</aside><p>{b}</p>
        <div class="ad-slot">{3}</div><h2>{heading}</h2><ul><li>{item}</ul><p>{c}</p></article>
        <section id="comments"><h2>2 comments</h2><article><p>{4}</p></article>
        <article><p>{5}</p></article><form><label>Name</label><input></form></section></main>
        <aside><article><h3><a>More</a></h3><p>{6}</p></article></aside><footer>{7}</footer>""",
    "classes": """<div id="page"><div class="siteHeader">{0}</div>
        <ul class="menu"><li><a>Home</a></ul>
        <div class="wrap has-sidebar"><div class="sidebar"><p>{1}</p><p>{2}</p></div>
        <div class="post"><h1>{title}</h1><div class="entry-content"><p>{a}<p>{b}
        <p class="sponsored">{3}<h2>{heading}</h2><ol><li>{item}</li></ol><p>{c}</div></div></div>
        <div class="comment"><b>Ana</b><p>{4}</p></div>
        <div class="comment"><b>Bo</b><p>{5}</p></div>
        <div class="newsletter">{6}</div><div id="footer">&copy; {7}</div></div>""",
    "anonymous": """<div class="k1"><a>Home</a> | <a>World</a> | <a>Sport</a></div>
        <div class="k2"><h1>{title}</h1><p>{a}</p><p>{b}</p><h2>{heading}</h2><p>{item}</p>
        <p>{c}</p></div><div class="k3"><h3>Comments</h3>
        <div class="k4"><div>Ana</div><p>{0}</p></div><div class="k4"><div>Bo</div><p>{1}</p></div>
        <div class="k4"><div>Cy</div><p>{2}</p></div></div>
        <div class="k5"><h3>See also</h3><ul><li><a>One</a><li><a>Two</a></ul></div>
        <div class="k6">&copy; 2020 {3}</div>""",
    "table": """<table><tr><td><a>Home</a><br><a>Archive</a><br><a>Links</a><td><h1>{title}</h1>
        <p>{a}<p>{b}<h3>{heading}</h3><p>{item}<p>{c}<tr><td colspan=2>&copy; 1999 {0}</table>""",
}


@pytest.fixture(scope="module")
def labeller(spark, data_folder):
    return BlockLabeller.fit(
        jobs.read_table(spark, str(data_folder / "sf0.001"), "pages")
    )


def extract_block_texts(markup):
    return [block.text for block in Page(markup).blocks]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<p>e &amp;lt; &#233;&nbsp;&copy", ["a bc d", "e &lt; é ©"]),
        ("a<br>b<br> <BR/>c<hr>d", ["a b", "c", "d"]),
        (
            '<script>"</p><p>"</script><style>p{}</style><!-- <p>x -->1 < 2 > 0',
            ["1 < 2 > 0"],
        ),
        ('<div title="a>b">x</span></div></div>y<a href="z', ["x", "y"]),
        (
            '<p hidden>x<p style="display: none">y<p>z<svg/><select><option>1</select>',
            ["z"],
        ),
        (
            "<title>t</title><ul><li>a<li>b<ul><li>c</ul>d</ul><script>e",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_parses_markup_into_blocks(markup, blocks):
    assert extract_block_texts(markup) == blocks


def test_block_path_includes_only_fully_enclosing_elements():
    first, second = Page('<nav><p class="adBox"><a>x</a> y</nav><p><a>z</a>').blocks
    assert first.path == FLAGS["nav"] | FLAGS["p"] | FLAGS["advert"]
    assert (second.path, second.link_share) == (FLAGS["p"] | FLAGS["a"], 1)


def test_parses_pathological_markup_in_linear_time():
    # The markup is intentionally malformed.
    assert extract_block_texts("<div>" * 50_000 + "x" + "</p>" * 50_000) == ["x"]
    assert (
        extract_block_texts("<a " * 50_000)
        == extract_block_texts("<!--" * 50_000)
        == []
    )
    assert extract_block_texts(f"&#{'9' * 50_000};") == ["\ufffd"]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    offsets = offsets_from_sizes([3, 0, 5, 1])
    inputs = rng.normal(size=(9, 4))
    labels = rng.random(9) < 0.5
    initial_weights = recurrent.init_weights(4, 3, rng)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in initial_weights.items()
    }

    def compute_loss(name, delta):
        probabilities = recurrent.probabilities(
            {**weights, name: weights[name] + delta}, inputs, offsets
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in recurrent.compute_gradient(
        weights, inputs, offsets, labels
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_diff = compute_loss(name, delta) - compute_loss(name, -delta)
        assert loss_diff == pytest.approx(2 * (gradient * delta).sum(), 1e-4)


def test_lstm_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(0)
    weights = recurrent.init_weights(4, 8, rng)
    inputs = rng.normal(size=(8, 4))
    before = recurrent.probabilities(weights, inputs, offsets_from_sizes([3, 5]))
    inputs[5] += 1
    after = recurrent.probabilities(weights, inputs, offsets_from_sizes([3, 5]))
    assert (before != after).tolist() == [False] * 3 + [True] * 5


def test_extracts_exact_article_text_from_unseen_crawl(spark, labeller, sample_corpus):
    def reference_article_text(markup):
        parts = re.split(
            "</?(?:p|h1)>", markup.split("<article>")[1].split("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    rows = read_corpus_rows(sample_corpus, "pages", "page_id", "url", "html")
    expected = [
        (*keys, reference_article_text(markup), len(reference_article_text(markup)))
        for *keys, markup in rows
    ]
    assert (
        collect_sorted_rows(
            labeller.extract(jobs.read_table(spark, sample_corpus, "pages"))
        )
        == expected
    )


@pytest.mark.parametrize("style", HAND_WRITTEN_PAGES)
def test_extracts_articles_from_hand_written_layouts(labeller, style):
    pages, articles = [], []
    for seed in range(0, 600, 20):
        sizes = {
            "title": 6,
            "a": 66,
            "b": 11 + seed % 7 * 22,
            "heading": 3,
            "item": 11,
            "c": 44,
        }
        article_parts = {
            name: generate_text(seed + i, size)
            for i, (name, size) in enumerate(sizes.items())
        }
        boilerplate = (
            generate_text(seed + 10 + i, 11 + 11 * (i % 3)) for i in range(8)
        )
        pages.append(HAND_WRITTEN_PAGES[style].format(*boilerplate, **article_parts))
        articles.append("\n\n".join(article_parts.values()))
    assert np.mean(np.array(labeller.main_texts(pa.array(pages))) == articles) >= 0.9


def test_blocks_of_unseen_layouts_are_labelled_accurately(labeller):
    words = generate_text(1, 5_000).split()
    pages, labels = zip(
        *(generate_labelled_layout(words, 10**6 + seed) for seed in range(300)),
        strict=True,
    )
    offsets = offsets_from_sizes(list(map(len, labels)))
    probabilities = recurrent.probabilities(
        labeller.weights, vectorize_blocks(pages), offsets
    )
    assert np.mean((probabilities >= 0.5) == np.concatenate(labels)) > 0.98


def test_handles_edge_case_pages_and_empty_input(spark, labeller):
    paragraphs = [generate_text(seed, 22) for seed in range(5_000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    rows = [(1, None, None)] * 2 + [
        (2, "u", ""),
        (3, "u", "<p></p>"),
        (None, "u", long_page),
    ]
    pages_df = with_colliding_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    pages_df = pages_df.selectExpr("*", "'other' AS text", "-1 AS n_chars")
    full_text = "\n\n".join(paragraphs)
    expected = [(*row[:2], "", 0) for row in rows[:-1]] + [
        (None, "u", full_text, len(full_text))
    ]
    assert collect_sorted_rows(labeller.extract(pages_df)) == expected
    assert (
        collect_sorted_rows(
            BlockLabeller.fit(pages_df.limit(0), layouts=8).extract(pages_df.limit(0))
        )
        == []
    )
    assert BlockLabeller.fit(pages_df, layouts=8).extract(pages_df).count() == len(rows)
