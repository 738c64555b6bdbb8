from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k for i, w in enumerate(windows) if w in often for k in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_brute_force(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b", "c", " ", " ", "\n", "\t", "#", "é", "\u00a0"]) for _ in range(n))
             for n in range(0, 400, 7)]
    texts += [None, "", " ", "one", "a a a a", "w " * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("lang", F.lit("en"))
    for r in quality.judge(rows).collect():
        want = expected(texts[r.id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_distance(spark):
    rows = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.5, 0.5])],
                                 "p array<double>, q array<double>")
    got = [r[0] for r in rows.select(quality.jensen_shannon(F.col("p"), F.col("q"))).collect()]
    entropy = 0.5 * math.log2(1 / 0.75) + 0.25 * math.log2(0.5 / 0.75) + 0.25 * math.log2(0.5 / 0.25)
    assert [round(x, 9) for x in got] == [1, 0, round(math.sqrt(entropy), 9)]


def test_labelled_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = (quality.judge(docs).where("not base_failed").withColumnRenamed("id", "doc_id")
            .join(labels.dropDuplicates(["doc_id"]), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    kept = dict(rows.collect())
    assert kept[1] > 0.998
    assert kept[0] < 0.4


def test_a_lone_poor_page_sets_no_reference(spark):
    draw = random.Random(4)
    word = lambda letters: "".join(draw.choices(letters, k=draw.randint(2, 9)))
    page = lambda letters: " ".join(word(letters) for _ in range(120))
    # Made-up text: plain letters, noise of symbols, and letters without case.
    rows = [(i, page("abcdefghij"), "en") for i in range(40)]
    rows += [(100, page("#*%&$=+<>"), "xx"), (101, page("#*%&$=+<>"), "fr"), (102, page("אבגדהוזחטי"), "he"), (103, page("abcdef"), None)]
    kept = {r.id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert {i for i, k in kept.items() if not k} == {100, 101}


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id int, text string, lang string")).count() == 0
