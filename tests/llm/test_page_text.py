from __future__ import annotations

import itertools

import numpy as np
import pytest

from quarry.llm import page_text

# A page made up for this test, in a layout of its own.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><div id=wrap>
<div class="site-header"><p>Welcome to our site</p></div><ul class="menu"><li><a href="/">Home</a><li><a href="/x">News</a></ul>
<!-- <p>hidden</p> --><div class="post-content"><h1>A  title</h1><p>First &amp; <b>bold</b> text &lt;here&gt;.<p>Second
line of text, which goes on.<br>And on.</p><script>var t = "</p><p>code";</script><div class="advert"><p>Buy this now.</p></div>
<p>Third text closes the article.</p></div><div class="comments"><p>Nice article, I liked the text.</p></div>
<div class="footer"><p>&copy; somebody</p></div>"""


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return page_text.train_labeller(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def test_blocks_of_broken_markup():
    texts = [t for _, _, t in page_text.leaf_blocks(PAGE)]
    assert texts == ["Welcome to our site", "Home", "News", "A title", "First & bold text <here>.",
                     "Second line of text, which goes on. And on.", "Buy this now.", "Third text closes the article.",
                     "Nice article, I liked the text.", "© somebody"]
    assert page_text.leaf_blocks("") == page_text.leaf_blocks("<p><b></p><") [1:] == []


def test_tags_that_only_begin_like_hidden_ones_keep_what_follows():
    pages = {"<p>A</p><svg-icon></svg-icon><p>B</p>": ["A", "B"], "<p>A</p><select-box>C</select-box><p>B</p>": ["A", "C", "B"],
             "<p>A</p><svg/><p>B</p>": ["A", "B"], '<p>A</p><svg width="2" /><p>B</p><svg><text>x</text></svg><p>C</p>': ["A", "B", "C"],
             "<p>A</p><script src=x />var y</script><p>B</p>": ["A", "B"], "<p>A</p><SVG viewBox='0 0'>x</SVG ><p>B</p>": ["A", "B"]}
    for page, want in pages.items():
        assert [t for _, _, t in page_text.leaf_blocks(page)] == want, page


def test_gradient_matches_differences():
    own, draw = page_text.Labeller(), np.random.default_rng(0)
    size = page_text.PATH_SIZE + page_text.WORD_SIZE + page_text.LENGTHS
    pages = [draw.random((n, size), np.float32) for n in (4, 2)]
    labels = [np.array([0, 1, 1, 0], np.float32), np.array([1, 0], np.float32)]

    def loss():
        return -sum(np.log(np.where(y == 1, p, 1 - p)).sum() for p, y in zip(own.label(pages), labels)) / 6

    for name, g in own.gradient(pages, labels).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        own.weights[name][at] += 0.01
        above = loss()
        own.weights[name][at] -= 0.02
        assert (above - loss()) / 0.02 == pytest.approx(g[at], rel=0.05), name
        own.weights[name][at] += 0.01


def test_held_out_layouts(labeller):
    made = list(itertools.islice(page_text.made_pages(["One more sentence of prose."] * 9, ["Sign up"], seed=99), 200))
    right = np.concatenate([(c > 0.5) == y for c, (_, y) in zip(labeller.label([x for x, _ in made]), made)])
    assert right.mean() > 0.97


def test_whole_texts(spark, data_root, labeller):
    odd = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", "<p>"),
                                 (4, "u", "<article>" + "<p>Long text.</p>" * 30_000)], "page_id long, url string, html string")
    texts = {r.id: r.text for r in page_text.extract_text(odd, labeller).collect()}
    assert texts[1].split("\n") == ["A title", "First & bold text <here>.", "Second line of text, which goes on. And on.",
                                    "Third text closes the article."]
    assert (texts[2], texts[3]) == ("", "") and texts[4].count("\n") == 29_999
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").limit(1000)
    inside = page_text._element("<article>")[1][0]
    got = {r.id: r.text for r in page_text.extract_text(pages, labeller).collect()}
    want = {r.page_id: "\n".join(t for p, _, t in page_text.leaf_blocks(r.html) if inside in p) for r in pages.collect()}
    assert np.mean([got[i] == want[i] for i in want]) > 0.99
