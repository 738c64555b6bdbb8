"""The main text of web pages, chosen block by block with a recurrent labeller.

A page is read as a sequence of leaf blocks.  Each has a vector of its hashed tag path
(tags with their class and id words), its hashed words and a few lengths.  A small
bidirectional LSTM in numpy reads the whole sequence both ways and labels every block
as main text or not, so a block's neighbours count as much as its own markup.

The labeller is trained on pages made from the table's own texts: a bounded sample of
pages gives article paragraphs and other texts, which are set anew in many common
layouts whose labels are known.
"""

from __future__ import annotations

import html
import itertools
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.llm.words import as_bytes, locate_words

SAMPLE_PAGES = 200  # bounds what training reads into the driver
TRAIN_STEPS = 500
BATCH = 24
MADE_PAGES = 2500
HIDDEN = 12
PATH_SIZE, WORD_SIZE, LENGTHS = 512, 48, 4
STEPS_AT_ONCE = 4_000  # blocks, with padding, labelled in one go

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe)(?=[\s/>])"
    r"(?!(?<=svg)[^>]*/>)[^>]*>.*?(?:</\1\s*>|\Z)"  # <svg/> has no content to skip
    r"|</?[a-z](?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|</?[a-z][^>]*>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
TAG = re.compile(r"</?([a-z][^\s/>]*)", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Common markup for each part of a page; {} stands for its blocks.
LAYOUTS = {
    "main": ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div class='content'>{}</div>",
             "<div class='post-body'>{}</div>", "<div id='article-text'>{}</div>", "<div class='entry-content'>{}</div>",
             "<section class='story'>{}</section>", "<div class='page'><div class='text'>{}</div></div>"],
    "menu": ["<nav><ul>{}</ul></nav>", "<nav>{}</nav>", "<div class='menu'>{}</div>", "<ul id='navigation'>{}</ul>",
             "<div class='breadcrumbs'>{}</div>", "<div class='navbar'><ul>{}</ul></div>"],
    "header": ["<header>{}</header>", "<div class='header'>{}</div>", "<div id='masthead'>{}</div>", "<div class='top-bar'>{}</div>"],
    "footer": ["<footer>{}</footer>", "<div class='footer'>{}</div>", "<div id='copyright'>{}</div>"],
    "side": ["<aside>{}</aside>", "<div class='sidebar'>{}</div>", "<div id='related'>{}</div>", "<aside class='widget'>{}</aside>",
             "<div class='share social'>{}</div>"],
    "notice": ["<div class='cookie-notice'>{}</div>", "<div class='cookie-banner'>{}</div>", "<div id='consent'>{}</div>",
               "<div class='newsletter'>{}</div>", "<div class='notice'>{}</div>", "<div class='popup'>{}</div>"],
    "advert": ["<div class='ad'>{}</div>", "<div class='ads'>{}</div>", "<div class='advert'>{}</div>", "<aside class='promo'>{}</aside>",
               "<div class='sponsored'>{}</div>", "<div class='banner'>{}</div>"],
    "form": ["<form>{}</form>", "<form class='search'><div>{}</div></form>", "<form id='login'>{}</form>"],
    "comments": ["<section class='comments'>{}</section>", "<div id='comments'>{}</div>", "<div class='comment'>{}</div>",
                 "<ol class='comment-list'>{}</ol>", "<div class='replies'>{}</div>", "<section id='discussion'>{}</section>"],
}
OUTSIDE = [k for k in LAYOUTS if k != "main"]


@lru_cache(maxsize=20_000)
def _element(markup: str) -> tuple[str, tuple[int, ...]]:
    """A tag's name and the buckets of its name and of the words in its class, id and role."""
    name = TAG.match(markup)[1].lower()
    words = re.findall(r"[a-z]+", " ".join("".join(m) for m in NAMES.findall(markup)).lower())
    return name, tuple(zlib.crc32(w.encode()) % PATH_SIZE for w in (f"<{name}", *(w[:6] for w in words)))


def leaf_blocks(page: str) -> list[tuple[tuple[int, ...], float, str]]:
    """The page's blocks in order: path buckets, share of linked characters, text."""
    stack: list[tuple[str, tuple[int, ...]]] = []
    blocks, parts = [], []
    linked = links = 0

    def finish() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(b for _, own in stack for b in own), min(1.0, linked / len(text)), text))
        parts, linked = [], 0

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(name == "a" for name, _ in stack[depth:])
        del stack[depth:]

    for token in MARKUP.finditer(page):
        piece = token[0]
        tag = piece[0] == "<" and not token[1] and TAG.match(piece)
        if not tag:
            if piece[0] != "<" or piece == "<":
                parts.append(piece)
                linked += len(piece) * (links > 0)
            continue
        name, buckets = _element(piece)
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            finish()
        if piece[1] == "/":
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                close(depth)
        elif name not in VOID:
            if name not in INLINE:  # inline tags and paragraphs left open end with the next block
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == name and name in ENDS_PARAGRAPH
                                 or stack[-1][0] == "p"):
                    close(len(stack) - 1)
            stack.append((name, buckets))
            links += name == "a"
    finish()
    return blocks


def features(blocks: list[tuple[tuple[int, ...], float, str]]) -> np.ndarray:
    """One row for each block."""
    n = len(blocks)
    texts = [t.encode() for _, _, t in blocks]
    begin, hashes = locate_words(b"\n".join(texts))
    at = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begin, side="right")
    words = np.bincount(at * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(int), minlength=n * WORD_SIZE).reshape(n, -1)
    total = words.sum(axis=1, keepdims=True)
    paths = np.zeros((n, PATH_SIZE))
    for i, (path, _, _) in enumerate(blocks):
        paths[i, list(path)] = 1
    lengths = np.array([(np.log1p(len(t)) / 8, link, t[-1] in ".!?…", 1) for _, link, t in blocks])
    return np.hstack([paths, words / np.maximum(total, 1), lengths]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, inner: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states for gate inputs ``x`` (steps, pages, 4 * HIDDEN)."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out = np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(len(x)):
        z = x[t] + h @ inner
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        before, last, c = h, c, f * c + i * g
        h = out[t] = o * np.tanh(c)
        if keep is not None:
            keep.append((i, f, o, g, last, c, before))
    return out


def _lstm_gradient(grad: np.ndarray, inner: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    dx, d_inner = np.empty((*grad.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(inner)
    dh = dc = np.zeros(grad.shape[1:], np.float32)
    for t in range(len(grad) - 1, -1, -1):
        i, f, o, g, last, c, before = kept[t]
        dh, squashed = grad[t] + dh, np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        dz = dx[t] = np.hstack([dc * g * i * (1 - i), dc * last * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
        d_inner += before.T @ dz
        dh, dc = dz @ inner.T, dc * f
    return dx, d_inner


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as columns of equal length, and for each page its places in reverse order."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    turned = np.tile(np.arange(steps)[:, None], len(pages))
    for k, p in enumerate(pages):
        x[:len(p), k] = p
        turned[:len(p), k] = np.arange(len(p))[::-1]
    return x, turned


class Labeller:
    """Bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + LENGTHS
        shapes = {"in0": (size, 4 * HIDDEN), "in1": (size, 4 * HIDDEN), "h0": (HIDDEN, 4 * HIDDEN), "h1": (HIDDEN, 4 * HIDDEN),
                  "out": (2 * HIDDEN + 1, 1)}
        self.weights = {k: draw.normal(0, 0.15, s).astype(np.float32) for k, s in shapes.items()}

    def _gates(self, x: np.ndarray) -> np.ndarray:
        """What the blocks feed into the gates of both directions."""
        return x @ np.hstack([self.weights["in0"], self.weights["in1"]])

    def _forward(self, x: np.ndarray, turned: np.ndarray, keep: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        w, pages = self.weights, np.arange(x.shape[1])
        ahead = _lstm(x[:, :, :4 * HIDDEN], w["h0"], keep[0])
        back = _lstm(x[:, :, 4 * HIDDEN:][turned, pages], w["h1"], keep[1])[turned, pages]
        both = np.concatenate([ahead, back, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return both, _sigmoid((both @ w["out"])[:, :, 0])

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The chance of being main text, for each block of each page; pages of like length run together."""
        out: list = [np.empty(0)] * len(pages)
        order, at = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k])), 0
        while at < len(order):
            end = at + 1
            while end < len(order) and (end + 1 - at) * len(pages[order[end]]) <= STEPS_AT_ONCE:
                end += 1
            _, chance = self._forward(*_pad([self._gates(pages[k]) for k in order[at:end]]))
            for column, k in enumerate(order[at:end]):
                out[k] = chance[:len(pages[k]), column]
            at = end
        return out

    def gradient(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        (x, turned), keep, w = _pad(pages), ([], []), self.weights
        both, chance = self._forward(self._gates(x), turned, keep)
        error = np.zeros_like(chance)
        for k, own in enumerate(labels):
            error[:len(own), k] = (chance[:len(own), k] - own) / sum(map(len, labels))
        hidden = error[:, :, None] * w["out"][:, 0]
        columns = np.arange(x.shape[1])
        d0, h0 = _lstm_gradient(hidden[:, :, :HIDDEN], w["h0"], keep[0])
        d1, h1 = _lstm_gradient(hidden[:, :, HIDDEN:-1][turned, columns], w["h1"], keep[1])
        flat = lambda a: a.reshape(-1, a.shape[2])
        return {"in0": flat(x).T @ flat(d0), "in1": flat(x[turned, columns]).T @ flat(d1), "h0": h0, "h1": h1,
                "out": flat(both).T @ error.reshape(-1, 1)}

    def fit(self, examples: Iterator[tuple[np.ndarray, np.ndarray]], steps: int = TRAIN_STEPS, rate: float = 0.02) -> None:
        """Adam over batches of ``examples`` (features and labels of a page)."""
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            batch = [next(examples) for _ in range(BATCH)]
            for k, g in self.gradient([p for p, _ in batch], [y for _, y in batch]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)


def made_pages(paragraphs: list[str], others: list[str], seed: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Endless training pages: the given texts in random layouts, with the label of every block."""
    draw = random.Random(seed)
    wrap = lambda text, tag: f"<{tag}>{html.escape(text)}</{tag}>"

    def article_frame() -> str:
        frames = draw.choices(LAYOUTS["main"], k=draw.randint(1, 3))  # one within the other
        return "".join(f.partition("{}")[0] for f in frames) + "{}" + "".join(
            f.partition("{}")[2] for f in reversed(frames))

    def part(kind: str) -> tuple[str, int]:
        if kind == "main":
            texts = ["<h1>" + html.escape(draw.choice(paragraphs)[:60]) + "</h1>"] * draw.randint(0, 1)
            texts += [wrap(t, draw.choice(["p", "p", "p", "p", "li", "blockquote", "h2", "div"])) for t in draw.choices(paragraphs, k=draw.randint(1, 12))]
        elif kind == "menu":
            texts = [wrap(t[:20], "li").replace(">", "><a href='/'>", 1) for t in draw.choices(others, k=draw.randint(3, 8))]
        else:  # any text can stand anywhere, so its place has to decide
            texts = [wrap(t, draw.choice(["p", "div", "li", "span"])) for t in draw.choices(others + paragraphs, k=draw.randint(1, 3))]
        frame = article_frame() if kind == "main" else draw.choice(LAYOUTS[kind])
        return frame.replace("{}", "".join(texts)), int(kind == "main")

    while True:
        before, after = (draw.sample(OUTSIDE, draw.randint(0, 4)) for _ in range(2))
        sections = [part(k) for k in [*before, "main", *after]]
        shell = draw.choice(["{}", "<html><body>{}", "<body><div class='wrapper'>{}", "<body><div id='page'><div class='container'>{}"])
        rows = [(b, label) for text, label in sections for b in leaf_blocks(shell.replace("{}", text))]
        for _ in range(draw.randint(0, 4)):  # adverts, notices and comments also stand inside the article
            text, _ = part(draw.choice(["advert", "notice", "side", "form", "comments"]))
            inside = [k for k, (_, label) in enumerate(rows) if label]
            outer = article_frame().partition("{}")[0]
            at = draw.choice(inside) + 1
            rows[at:at] = [(b, 0) for b in leaf_blocks(f"<body>{outer}{text}")]
        yield features([b for b, _ in rows]), np.array([label for _, label in rows], np.float32)


def train_labeller(pages: DataFrame, html_col: str = "html") -> Labeller:
    """A labeller for the language and topics of ``pages``, from at most SAMPLE_PAGES of them."""
    # Only hashes are ranked, so that tasks don't send whole pages to be compared.
    rows = pages.select(F.xxhash64(*pages.columns).alias("h"), F.col(html_col).alias("html")).where("html is not null")
    last = rows.select("h").orderBy("h").limit(SAMPLE_PAGES).agg(F.max("h")).first()[0]
    sample = sorted(rows.where(F.col("h") <= F.lit(last)).limit(SAMPLE_PAGES).collect())  # in any file layout
    paragraphs, others = [], []
    for row in sample:
        inside = {_element(f"<{t}>")[1][0] for t in ("article", "main")}
        for path, _, text in leaf_blocks(row.html):
            (paragraphs if inside & set(path) else others).append(text[:2000])
    own = Labeller()
    own.fit(itertools.cycle(list(itertools.islice(
        made_pages(paragraphs or ["Some text."], others or ["Home"]), MADE_PAGES))))
    return own


def extract_text(pages: DataFrame, labeller: Labeller, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of every row, its blocks joined by line feeds.

    NULL, empty and text-free pages give an empty text.  Broken markup is read as far as
    it goes; repeated rows are each extracted; no rows give no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                blocks = [leaf_blocks((p or b"").decode()) for p in as_bytes(batch["html"])]
                chances = shared.value.label([features(b) if b else np.empty((0, 1)) for b in blocks])
                texts = ["\n".join(t for (_, _, t), c in zip(b, chance) if c > 0.5) for b, chance in zip(blocks, chances)]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    return (pages.select(F.col(id_col).cast("long").alias("id"), "url", F.col(html_col).alias("html"))
            .mapInArrow(run, "id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return (extract_text(pages, train_labeller(pages))
            .select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")))
