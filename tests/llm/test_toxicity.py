from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_edit_distance():
    draw = random.Random(2)
    word = lambda n: "".join(draw.choice("abé") for _ in range(n))
    terms = sorted({word(draw.randint(1, 8)) for _ in range(40)} | {word(4) + "*" for _ in range(4)})
    lexicon = toxicity.FuzzyLexicon(terms)
    for text in [word(draw.randint(0, 10)) for _ in range(2000)] + ["a" * 10_000]:
        want = {t: 0 for t in terms if t.endswith("*") and text.startswith(t[:-1])}
        want |= {t: d for t in terms if not t.endswith("*") and abs(len(t) - len(text)) < 2
                 and (d := distance(t, text)) <= toxicity.edits_allowed(t)}
        assert {t: e for t, e in lexicon.match(text) if e == min(f for u, f in lexicon.match(text) if u == t)} == want, text


def learned(spark):
    """Labelled texts made up for the test: two harmless words that only rude texts hold."""
    draw = random.Random(5)
    rows = []
    for i in range(600):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        if i % 4 == 0:
            for k in range(3):
                words[draw.randrange(40)] = draw.choice(["gronkel", "blatherer"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.learn(table.drop("toxic"), table.drop("text"))


def test_misspellings_and_quotations(spark):
    scorer = learned(spark)
    plain, typo, quoted, none = (scorer.score("w1 w2 w3 w4 w5 w6 " + t + " w7 w8 w9 w10 w11 w12") for t in (
        "you gronkel and blatherer", "you gr0nkel and blaterer", 'he said "gronkel" and "blatherer"', "you and he"))
    assert plain > 0.8 and typo > 0.5 > none and none < 0.1 and quoted < plain / 2


def test_table(spark):
    scorer = learned(spark)
    rows = [(1, None), (1, None), (None, ""), (2, "\n \t"), (3, "x" * 300_000), (4, "gronkel " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS score")
    got = toxicity.score_texts(docs, scorer).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.id for r in got if r.score > 0.5} == {4}
    assert toxicity.score_texts(docs.limit(0), scorer).count() == 0
    odd = spark.createDataFrame([(1, 1), (1, None), (None, 1)], "doc_id long, toxic int")
    for labels in (odd, odd.limit(0)):
        assert toxicity.score_texts(docs, toxicity.learn(docs, labels)).where("score between 0 and 1").count() == len(rows)


def test_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where(toxicity.held_out("doc_id"))
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    rows = found.join(labels, "doc_id").select("toxic", "predicted").collect()
    right = np.array([r.toxic == r.predicted for r in rows])
    toxic = np.array([r.toxic == 1 for r in rows])
    assert right.mean() > 0.97 and right[toxic].mean() > 0.85
