from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm import near_copies
from quarry.llm.words import locate_words, word_hashes


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def corpus():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for base in range(25):
        source = draw.choices(words, k=draw.randint(30, 200))
        texts.append(" ".join(source))
        for _ in range(draw.choice([0, 1, 6])):
            copy = source[:]
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts + [texts[0], texts[0] + "\n", None, "", "one two", "one  two", "x" * 200_000]


def test_links_and_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 4)  # groups of seven span several tiles
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {c: F.lit(0) for c in ("node", "id", "_id", "content", "row")})
    sets = [grams(t) for t in texts]
    distinct = {frozenset(s) for s in sets}
    like = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = {s: sum(like(s, t) for t in distinct if t != s) if s else 0 for s in distinct}
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (sets[i] == sets[j] or sets[i] and like(sets[i], sets[j])) and parent[i] != parent[j]:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = {r.id: r for r in near_copies.find_near_copies(docs).collect()}
    assert [got[i].class_id for i in range(len(texts))] == parent
    assert [got[i].n_links for i in range(len(texts))] == [links[frozenset(s)] for s in sets]
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(parent)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (None, text + " end"), (4, "other words"), (4, text + " fin")],
                                 "doc_id long, text string")
    rows = near_copies.find_near_copies(docs).collect()
    assert sorted((str(r.id), r.n_links, r.class_id) for r in rows) == [
        ("4", 0, 4), ("4", 2, 4), ("None", 2, 4), ("None", 2, 4)]
    assert near_copies.find_near_copies(docs.limit(0)).count() == 0


def test_rows_without_ids_meet_only_their_own_text(spark):
    texts = [" ".join(f"w{k}-{i}" for i in range(60)) for k in range(40)]
    rows = [(None, t + end) for t in texts for end in ("", " end")] + [(None, texts[0])] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.find_near_copies(docs)
    assert [(r.n_links, r["count"]) for r in found.groupBy("n_links").count().collect()] == [(1, 280)]


def test_long_chains_connect(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    rows = near_copies.connect(edges.unionByName(spark.createDataFrame([(500, 499)], "a long, b long"))).collect()
    assert sorted((r.node, r.root) for r in rows) == [(i, 0) for i in range(200)] + [(499, 499), (500, 499)]


def test_word_hashes_do_not_depend_on_place():
    text = ("été one\ttwo  one " * 90_000).encode()
    begin, hashes = locate_words(text)
    assert len(begin) == 4 * 90_000 and len(set(hashes.tolist())) == 3
    assert text[begin[-1]:].strip() == b"one"
    assert word_hashes(b"one")[0] == hashes[1] == hashes[-1]
    assert len(word_hashes(b" \n")) == len(word_hashes(None)) == 0


def test_long_texts_fill_fewer_rows_of_a_tile(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", 1000)
    source = [f"w{i}" for i in range(900)]
    texts = [" ".join(source[:100 * k] + [f"new{k}"] + source[100 * k:]) for k in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in near_copies.find_near_copies(docs).collect()} == {(0, 8)}
