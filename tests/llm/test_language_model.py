from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model as lm

TRAIN = ["a b a b c", "A b c c", "b a", None, "", "a a a a b", "d é d"] * 3 + ["x y", "y z", "z a"]


def test_scores_match_formula(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TRAIN)], "doc_id long, text string")
    model = lm.train(docs.withColumn("part", F.lit(1)))
    assert 0 < len(lm.SortedTable(f"{model.folder}/frequent")) < len(lm.SortedTable(f"{model.folder}/words"))
    sents = [(t or "").lower().split() + ["</s>"] for t in TRAIN]
    count = Counter(w for s in sents for w in s)
    pairs = Counter(p for s in sents for p in zip(["<s>", *s], s))
    follows = Counter(w for _, w in pairs)
    assert (model.train_tokens, model.words, model.pairs) == (sum(count.values()), len(count), len(pairs))
    times = lambda c: [sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]
    assert model.pair_discounts == lm._discounts(times(pairs))
    off = lambda d, c: 0 if not c else d[min(c, 3) - 1]
    d1, d2 = lm._discounts(times(follows)), model.pair_discounts
    rest = sum(off(d1, c) for c in follows.values()) / len(pairs)
    low = lambda w: (follows[w] - off(d1, follows[w])) / len(pairs) + rest / (len(count) + 1)

    def p(u, w):
        own = {x: c for (v, x), c in pairs.items() if v == u}
        total = sum(own.values())
        if not total:
            return low(w)
        return (own.get(w, 0) - off(d2, own.get(w, 0)) + sum(off(d2, c) for c in own.values()) * low(w)) / total

    assert sum(p("a", w) for w in [*count, "unseen"]) == pytest.approx(1)
    texts = ["a b", "b q a", None, "z", "a b a b c", "a b"]
    rows = lm.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for r in rows:
        s = (texts[r.id] or "").split() + ["</s>"]
        assert (r.n_tokens, r.n_known) == (len(s), sum(w in count for w in s))
        assert r.score == pytest.approx(sum(math.log10(p(u, w)) for u, w in zip(["<s>", *s], s)))
        assert r.base_score == pytest.approx(sum(
            math.log10((count[w] + 0.5) / (sum(count.values()) + 0.5 * (len(count) + 1))) for w in s))


def test_order_of_words_matters_on_held_out_text(spark):
    draw = random.Random(2)
    make = lambda: " ".join(f"{k}a {k}b {k}c" for k in draw.choices(range(30), k=40))
    docs = spark.createDataFrame([(i, make()) for i in range(200)], "doc_id long, text string")
    model, held_out = lm.train(docs), [make() for _ in range(20)]
    shuffled = [" ".join(draw.sample(t.split(), 120)) for t in held_out]
    good, bad = (model.score([t.encode() for t in x])[3].sum() for x in (held_out, shuffled))
    assert good > bad / 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = lm.train(docs.limit(0))
    assert lm.score_texts(docs, model).first().n_known == 0
    assert lm.score_texts(docs.limit(0), model).count() == 0
