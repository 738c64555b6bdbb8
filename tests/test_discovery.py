"""Keys, references and near names against plain search over small made-up tables."""

from __future__ import annotations

import random
from itertools import combinations

from quarry.operators import discovery
from quarry.sources.catalog import checkpoint_dir


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_minimal_keys_match_brute_force(spark):
    draw = random.Random(6)
    tables, want = {}, []
    for t in range(5):
        rows = [(draw.randrange(3 + t), draw.choice(["a", "A", "b "]), draw.randrange(4), draw.choice([1, 2, 3, 3 if t else None])) for _ in range(3 * t)]
        rows += rows[:2]
        tables[f"t{t}"] = spark.createDataFrame(rows, "a long, b string, c int, d int")
        for k in range(1, 4):
            for key in combinations(range(4), k):
                full = all(r[i] is not None for r in rows for i in key)
                if full and len({tuple(r[i] for i in key) for r in rows}) == len(set(rows)) \
                        and not any(name == f"t{t}" and set(other) <= set(key) for name, other in want):
                    want.append((f"t{t}", key))
    assert sorted(discovery.minimal_keys(tables)) == sorted((name, tuple("abcd"[i] for i in key)) for name, key in want)


def test_references_match_brute_force(spark):
    checkpoint_dir(spark)
    draw = random.Random(7)
    shapes = {"p": ("id long, other long", 20), "q": ("id long, name string", 12), "c": ("id long, p_id long", 60), "e": ("id long, none long", 0)}
    data = {name: [(draw.randint(1, 25), draw.choice([None, *range(1, 22)]) if "string" not in ddl else "x") for _ in range(n)]
            for name, (ddl, n) in shapes.items()}
    tables = {name: spark.createDataFrame(rows, shapes[name][0]) for name, rows in data.items()}
    column = lambda name, c: [r[tables[name].columns.index(c)] for r in data[name] if r[tables[name].columns.index(c)] is not None]
    want = set()
    for child in data:
        for c in [f for f, kind in tables[child].dtypes if kind == "bigint"]:
            for parent in ("p", "q", "e"):
                own, keys = column(child, c), set(column(parent, "id"))
                orphans = sum(v not in keys for v in own)
                if own and (child, c) != (parent, "id") and orphans <= 0.3 * len(own):
                    want.add((child, c, parent, "id", orphans, len(keys & set(own)) / len(keys)))
    got = discovery.possible_references(spark, tables, ["p", "q", "e"], 0.3).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 1


def test_nearest_names_match_comparing_all(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abÉ") for _ in range(draw.randint(0, 7)))
    texts, names = {word() for _ in range(150)} | {" IT", "it ", "i", ""}, {word() for _ in range(25)} | {"It", "Sales"}
    want = {}
    for t in texts:
        near = min(((d, n) for n in names if (d := distance(t.strip(" ").lower(), n.strip(" ").lower())) <= 2 and 2 * d < len(t.strip(" "))), default=None)
        if near:
            want[t] = near
    frame = lambda values, c: spark.createDataFrame([(v,) for v in values] + [(None,)], f"{c} string")
    got = discovery.nearest_names(frame(texts, "text").where("text is not null"), frame(names, "name"))
    assert {r.text: (r.distance, r.name) for r in got.collect()} == want
