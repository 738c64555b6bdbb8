from __future__ import annotations

import random
import re
import time

import numpy as np

from quarry.llm import personal_data as pd

# All addresses and numbers here are made up for these tests.
STRICT = {
    "write a.b@mail.example.com.": ["email:6:26"],
    "x@y no@dots": [],
    "from 10.0.0.256 and 010.1.2.3 and 1.2.3.4.5": ["ip:20:29", "ip:34:41"],
    "pay 4111 1111-1111 1111 or 4111111111111112": ["card:4:23"],
    "call +1 (555) 010-9999 or +12": ["phone:5:22"],
    "é +49.30.1234567": ["phone:2:16"],
    "1" * 5000 + "." + "9" * 5000 + ".1.1": [],
    "": [],
}


def names(spans):
    return [f"{pd.KINDS[k]}:{s}:{e}" for s, k, e in spans]


def test_strict_spans():
    for text, want in STRICT.items():
        assert names(pd.strict_spans(text)) == want, text


def test_selection_on_held_out_examples():
    model, least = pd.trained_selector()
    x, y = pd.built_examples(4000, seed=77)
    chosen = model.score(x) >= np.array(least)[x[:, 0].astype(int)]
    assert y[chosen].mean() > 0.97
    assert chosen[y == 1].mean() > 0.7


def test_added_and_rejected_spans():
    texts = ["my phone is (555) 010-9999 thanks", "mail jane (at) example (dot) com now", "order 2024-01-15, version 3.0.12",
             "Meet at noon. The end."]
    found = pd.add_proposed(texts, [pd.strict_spans(t) for t in texts], *pd.trained_selector())
    assert [names(f) for f in found] == [["phone:12:26"], ["email:5:32"], [], []]
    assert pd.redact(texts[0], found[0]) == "my phone is [phone] thanks"


def test_dates_and_padded_numbers_are_no_phone_numbers():
    texts = ["on 2021-03-04 12:30", "it took 0000123456 units", "from 2019-11-02 08:15 to 2019-11-02 09:45"]
    assert pd.add_proposed(texts, [pd.strict_spans(t) for t in texts], *pd.trained_selector()) == [[], [], []]


def test_unbroken_runs_take_linear_time():
    for run in ("7", "a", "7.", "a@", "+7", "7-"):
        text = run * (1_000_000 // len(run))
        begin = time.perf_counter()
        pd.proposed_spans(text, pd.strict_spans(text))
        assert time.perf_counter() - begin < 10, run


def test_strict_spans_match_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
             "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = random.Random(4)
    for _ in range(5000):
        text = "".join(draw.choices("01234.@+- a%é", k=40))
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(pd.KINDS) for m in re.finditer(plain[kind], text)
                      if pd.is_valid(kind, m[0]))
        assert pd.strict_spans(text) == want


def test_national_phone_numbers_and_short_ip_addresses():
    for kind, hint, values in (("phone", "phone", ["07700 900123", "0171 1234567", "030 12345678", "0123456789"]),
                               ("ip", "server", ["2001:db8::1", "fe80::1:2ab"])):
        for value in values:
            text = f"my {hint} {value} thanks"
            found = pd.add_proposed([text], [pd.strict_spans(text)], *pd.trained_selector())
            assert pd.redact(text, found[0]) == f"my {hint} [{kind}] thanks"


def test_addresses_are_scored_in_texts_without_digits():
    text = "write to jane at example.com"
    found = pd.add_proposed([text], [[]], pd.trained_selector()[0], [-np.inf] * 4)
    assert [k for _, k, _ in found[0]] == [pd.KINDS.index("email")]


def test_table(spark):
    rows = [*enumerate(STRICT), (90, None), (90, None), (None, "a@b.example"), (91, "a@b.example " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")
    got = pd.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    assert {len(r.spans) for r in got if r.id == 91} == {20_000}
    for r in got:
        if r.id is not None and r.id < 90:
            assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.strict] == STRICT[rows[r.id][1]]
    assert pd.find_personal_data(docs.limit(0)).count() == 0
