"""Tests for main text extraction from HTML. All pages are synthetic."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlake.llm.extraction import (
    featurize_blocks,
    extract_main_text_batch,
    extract_main_text,
    train_block_labeller,
)
from shiftlake.llm.html_blocks import parse_leaf_blocks
from shiftlake.llm.lstm import BiLstm
from shiftlake.llm.page_layouts import generate_synthetic_page
from shiftlake.llm.queries import page_texts, read_table
from tests.building import table
from tests.llm.corpus import random_words, with_clashing_columns

PAGES_SCHEMA = "page_id long, html string"
ARTICLE_BLOCKS = [
    " ".join(random_words(Random(count), count)) for count in (6, 60, 35, 80, 45)
]
BODY = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
ASIDE = " ".join(random_words(Random(0), 40))
LINKS = "<ul>" + "<li><a href='/x'>some link</a></li>" * 5 + "</ul>"


@pytest.fixture(scope="module")
def labeller(spark):
    """Train the labeller with an empty pages table so that no test page leaks into training."""
    return train_block_labeller(table(spark, PAGES_SCHEMA, []))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</B>c<br>d<P>e", ["a bc d", "e"]),
        ("x<div>\n a&amp;b&nbsp;&#233;&lt;p&gt; </div>y", ["x", "a&b é<p>", "y"]),
        ("<script>'</p>'</script><style>p{}</style><!-- <p>no -->1 < 2", ["1 < 2"]),
        ("<title>no</title><p title='a>b'>yes</div></p></p><svg/>z", ["yes", "z"]),
        ("<p>cut <a href='off", ["cut"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "references", "unread", "stray", "cut", "deep"],
)
def test_parse_leaf_blocks(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(5 * weights.astype(float) for weights in BiLstm.untrained(3, 2, rng).weights)
    )
    features = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.integers(2, size=9)
    for weights, gradient in zip(
        model.weights, model.gradients(features, lengths, labels)
    ):
        for index in np.ndindex(weights.shape):
            losses = []
            for delta in (1e-5, -2e-5, 1e-5):
                weights[index] += delta
                logits = model.logits(features, lengths)
                losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-7
            )


@pytest.mark.parametrize(
    "layout",
    [
        """<header><h1>Site</h1>{links}</header><main><article>{body}</article>
        <section id=comments><article><p>{aside}</p></article></section></main>
        <aside><p>{aside}</p></aside><footer>(c)</footer>""",
        """<div class='cookie-notice'>{aside}</div><div class='page has-sidebar'>
        <div class='postBody'>{body}<div class='ad'>{aside}</div>
        <form><p>Sign up now</p></form></div><div id=sidebar>{aside}</div></div>""",
        "<main><article>{body}</article><div><h2>Said</h2><div><b>Al</b><p>{aside}</div></main>",
        "<form><nav>{links}</nav><main>{body}</main></form>",
        """<div class=k1>{links}</div><div class=k2>{body}</div>
        <div class=k3><h3>More</h3>{links}</div><div>(c) a site, all rights kept</div>""",
    ],
    ids=["tags", "names", "beside the article", "in a form", "unmarked"],
)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract_main_text_batch(
        [layout.format(body=BODY, links=LINKS, aside=ASIDE)], labeller
    ) == ["\n\n".join(ARTICLE_BLOCKS)]


def test_accuracy_on_held_out_pages_without_semantic_markup(labeller):
    rng = Random(99)
    words = random_words(rng, 5000)
    pages = [generate_synthetic_page(words, rng) for _ in range(600)]
    blocks, labels = zip(
        *(page for page in pages if not any(b.element.zone for b in page[0]))
    )
    predictions = (
        labeller.logits(featurize_blocks(blocks), np.array(list(map(len, blocks)))) > 0
    )
    assert np.mean(predictions == np.concatenate(labels)) > 0.95


def test_handles_edge_case_pages(spark, labeller):
    long_html = "<nav><a>home</a></nav><article>" + "<p>one more line</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav><a>home</a></nav>"),
        (None, long_html),
        (None, long_html),
    ]
    pages = with_clashing_columns(table(spark, PAGES_SCHEMA, rows), "text")
    extracted = pages.select(extract_main_text(F.col("html"), labeller))
    assert [text for [text] in extracted.collect()] == [
        "",
        "",
        "",
        *["\n\n".join(["one more line"] * 20_000)] * 2,
    ]
    assert pages.limit(0).select(extract_main_text(F.col("html"), labeller)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    extracted = {row.page_id: row for row in page_texts(spark, medium_dir).collect()}
    for page in read_table(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        assert tuple(extracted.pop(page.page_id)) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
    assert not extracted
