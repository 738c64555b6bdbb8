from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from quarry.llm import phrases


def brute_force(rows, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= phrases.LEAST}
        inside = defaultdict(int)
        for q, n in frequent.items():
            for i in range(len(q)):
                for j in range(i + 2, len(q) + 1):
                    if j - i < len(q):
                        inside[q[i:j]] = max(inside[q[i:j]], n)
        found = []
        for p, a in frequent.items():
            if inside[p] < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first], 1)]
    return sorted(out)


def made_texts():
    draw = random.Random(3)
    words = ["the", "Of", "É", "é", "x y", "rare", "new", "york", "city", "a", "a", "\x1c"]
    fixed = ["new York city hall", "once upon a time there", "a a a a a a a", "in\tspite  of", "one, two"]
    for i in range(900):
        yield draw.choice(["en", "de", None]), "".join(
            draw.choice([*fixed, *words, f"w{draw.randrange(500)}"]) + draw.choice([" "] * 7 + [". ", ",", "\n", "\x0b"]) for _ in range(draw.randint(0, 60)))


def test_phrases_match_brute_force(spark, monkeypatch):
    rows = [*made_texts(), ("en", None), ("", "lone words"), ("fr", "go on " * 30_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS phrase").repartition(5)
    got = sorted(tuple(r) for r in phrases.find_phrases(docs, first=10).collect())
    assert got == brute_force(rows, 10) and len(got) > 25
    monkeypatch.setattr(phrases, "MOST_BITS", phrases.BITMAP_BITS)
    monkeypatch.setattr(phrases.Frequent, "has", lambda self, keys: keys == keys)  # as if all bits were set
    assert sorted(tuple(r) for r in phrases.find_phrases(docs, first=10).collect()) == got


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", "too few words"), (None, None)], "lang string, text string")
    assert phrases.find_phrases(docs).count() == phrases.find_phrases(docs.limit(0)).count() == 0
