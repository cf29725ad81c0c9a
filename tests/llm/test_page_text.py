"""Main-text extraction. All pages are made up for the tests."""

import itertools

import numpy as np
import pytest

from souqflow.llm import page_text
from souqflow.llm.page_examples import labelled_pages

NEWS = """<!doctype html><html><head><title>Dates</title><style>p > b {}</style><script>if (a < b) "<p>no</p>"</script></head>
<body class="single"><header class="top"><a href="/">Home</a> <a href="/n">News</a></header>
<div class="cookie-consent"><p>We use cookies. Please accept them.</p><button>Accept</button></div>
<main><article><h1>Date harvest &amp; market</h1><p>The harvest began   on <b>Monday</b>&nbsp;in
the&#32;valley.<p>Prices fell by 5&thinsp;% &lt;again&gt;.<div class="ad-slot sponsored">Buy our dates now!</div>
<ul><li>Khalas<li>Sukkari</ul><p>Short.</p></article>
<section id="reader-comments" class="comments"><h2>Comments</h2><div class="comment"><p>I liked this article a lot. It was good.</p></div></section>
</main><aside class="sidebar"><h3>Most read</h3><a href="/1">Another story that many people read</a></aside>
<form action="/s"><p>Sign up for our letter, it is free.</p><input name=q></form>
<footer>&copy; The Valley News. All rights reserved.</footer></body></html>"""
NEWS_TEXT = "Date harvest & market\nThe harvest began on Monday in the valley.\nPrices fell by 5 % <again>.\nKhalas\nSukkari\nShort."


@pytest.fixture(scope="module")
def model():
    return page_text.fit_page_model()


def test_extracts_the_article_only(spark, model):
    odd = [NEWS, None, "", "<", "<article><p>Cut off in a tag <b", "<article>Loose &am</article>", "plain text",
           "<nav><a href=x>Menu</a></nav>", NEWS]
    pages = spark.createDataFrame([(i, f"u{i}", page, "mine") for i, page in enumerate(odd)],
                                  "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(pages, model).collect()}
    assert got[0] == got[8] == NEWS_TEXT
    assert [got[i] for i in (1, 2, 7)] == ["", "", ""]
    assert (got[4], got[5]) == ("Cut off in a tag", "Loose &am")
    assert page_text.extract_main_text(pages.limit(0), model).collect() == []


def test_unseen_labelled_pages(model):
    trees = page_text.Trees()
    for page in labelled_pages(200, seed=5):
        trees.read(page)
    found, main = model.probabilities(trees) > 0.5, np.array(trees.main)
    right = [all(found[node] == main[node] for node, _ in texts) for texts in trees.texts]
    assert np.mean(right) > 0.97


def test_messages_equal_sums_over_all_answers():
    random = np.random.default_rng(3)
    trees = page_text.Trees()
    parents = [-1, 0, 0, 1, 1, 2, 5, -1, 7]
    for node, parent in enumerate(parents):
        trees.add(parent, ["p", "div", "li"][node % 3], (), False)
    score, pairs = random.normal(size=len(parents)), random.normal(size=(7, 2, 2))
    total, yes = 0.0, np.zeros(len(parents))
    for answers in itertools.product((0, 1), repeat=len(parents)):
        weight = np.exp(sum(s * a for s, a in zip(score, answers)) + sum(
            pairs[trees.kind[n], answers[p], answers[n]] for n, p in enumerate(parents) if p >= 0))
        total, yes = total + weight, yes + weight * np.array(answers)
    assert page_text._Forest(trees).infer(score, pairs)[0] == pytest.approx(yes / total)


def test_broken_pages_take_no_longer(model):
    trees = page_text.Trees()
    for page in ("<" * 10 ** 6, '<a "' * 10 ** 5, "<div>" * 10 ** 5 + "x", "<p>" + "&" * 10 ** 6, "<!--<script>" * 10 ** 5):
        trees.read(page)
    assert len(model.probabilities(trees)) == len(trees.parent)
