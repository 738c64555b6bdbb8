from __future__ import annotations

import hashlib
import random

import numpy as np

from quarry.llm import word_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that no neighbour continues, tried period by period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(6, 4 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force():
    draw = random.Random(1)
    texts = [[draw.choice("ab") for _ in range(draw.randint(0, 60))] for _ in range(300)]
    for _ in range(150):
        words = [draw.choice("abcdef") for _ in range(draw.randint(1, 12))]
        for _ in range(4):
            part = words[draw.randrange(len(words)):][:draw.randint(1, 9)]
            words += part * draw.randint(1, 9) + [draw.choice("abcdef")]
        texts.append(words)
    numbers, begin = word_runs.joined_words([" ".join(t).encode() for t in texts])
    found = word_runs.find_runs(numbers)
    got = [[] for _ in texts]
    for s, n, p in found.tolist():
        k = int(np.searchsorted(begin, s, side="right")) - 1
        got[k].append((s - int(begin[k]), n, p))
    assert got == [brute_force(t) for t in texts]


def test_table(spark):
    rows = [(1, "no no no no no no stop"), (2, None), (2, None), (3, " \t\n"), (None, "a  b\nc"),
            (4, "x y " * 50_000 + "end"), (5, "so he said go on go on go on go on go then")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS runs")
    got = word_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.text) for r in got} == {(1, "no stop"), (2, ""), (3, ""), (None, "a b c"), (4, "x y end"), (5, "so he said go on then")}
    assert [tuple(x) for r in got if r.id == 5 for x in r.runs] == [(3, 9, 2)]
    digests = {r.doc_id: r for r in word_runs.run_digests(docs).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(digests[5]) == (5, 1, 3, 9, 2, 4500, sha("3,9,2\n"), sha("so he said go on then"))
    assert tuple(digests[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert word_runs.run_digests(docs.limit(0)).count() == 0
