"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give spans that always count.  Loose patterns propose more, often
overlapping spans, such as addresses written with "at" and "dot", or phone numbers
without a country code.  Gradient-boosted trees score these by their format and the
words around them; only spans above a threshold calibrated for their kind are added.

No table has labelled personal data, so the trees learn from examples built here from
formats and contexts: addresses and numbers on one side, order numbers, dates, versions
and measurements on the other.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
# A run of characters that fits no address from its start fits none from within either.  The last
# branch of the first two patterns takes such a run whole, without a group, so that it is read once.
STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+|[A-Za-z0-9._%+-]+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9]([\x20().0-9-]+)[0-9]"),
}
LOOSE = {
    "email": re.compile(r"(?<![\w.])[\w.+-]{2,64} ?[(\[]?(?:@|\bat\b)[)\]]? ?[\w-]{2,64}(?: ?[(\[]?(?:\.|\bdot\b)[)\]]? ?[a-z]{2,12}\b){1,3}"),
    "ip": re.compile(r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){3,7}:?[0-9A-Fa-f]{1,4}"
                     r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[ ./_-]{1,2}[0-9]{4}){2}[ ./_-]{1,2}[0-9]{1,7}(?![\w.])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\(?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}"
                        r"|(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}[0-9]{2,5}){1,4})(?![\w-]|:[0-9])"),
}
#: Words near a span that speak for it, by kind, and words that speak for other numbers.
HINTS = {
    "email": "mail email write contact contacto courriel schreiben",
    "ip": "ip address host server client login",
    "card": "card visa mastercard credit carte karte tarjeta payment",
    "phone": "phone tel telephone call mobile fax cell telefon teléfono téléphone",
    "other": "order version isbn page section date invoice serial item size version total price chapter",
}
CONTEXT = 40  # characters on each side
ROUNDS, RATE, DEPTH = 60, 0.2, 3
EXAMPLES = 6000
PRECISION = 0.99  # wanted of the spans that are added


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_valid(kind: str, text: str) -> bool:
    """Whether a match of the strict pattern counts."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits := digits_of(text)) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits_of(text)) <= 15


Span = tuple[int, int, int]  # start, kind, end


def strict_spans(text: str) -> list[Span]:
    needs = {"email": "@" in text, "phone": "+" in text}
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) if needs.get(kind, True)
                  for m in STRICT[kind].finditer(text) if m[1] and is_valid(kind, m[0]))


def proposed_spans(text: str, found: list[Span]) -> list[Span]:
    """Loose matches that overlap no strict one; they may overlap each other."""
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in LOOSE[kind].finditer(text)]
    starts, ends = np.array([s for s, _, _ in found]), np.maximum.accumulate([e for _, _, e in found] or [0])
    free = lambda s, e: not len(starts) or (i := np.searchsorted(starts, e)) == 0 or ends[i - 1] <= s
    return [(s, k, e) for s, k, e in spans if free(s, e)]


def describe(text: str, span: Span) -> list[float]:
    """Format and context of one span."""
    start, kind, end = span
    own, digits = text[start:end], digits_of(text[start:end])
    near = set(re.findall(r"\w+", (text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]).lower()))
    groups = re.findall(r"[0-9]+", own)
    return [kind, len(own), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            luhn(digits) if digits else 0, "@" in own, own.count("("), own.count("/"), own.count("."), own.count("-"),
            own.count(":"), len(set(re.findall(r"[^\w]", own))), own[:1] == "0" or own[:2] == "(0",
            bool(re.fullmatch(r"(19|20)\d\d", groups[0])) if groups else 0,
            bool(re.search(r"\bdot\b|\.[a-z]", own)) and bool(re.search(r"\bat\b|@", own)),
            *(len(near & set(HINTS[k].split())) for k in (*KINDS, "other")),
            len(near & set(HINTS[KINDS[kind]].split()))]


class BoostedTrees:
    """Gradient boosting of small regression trees for yes-or-no labels."""

    def __init__(self) -> None:
        self.bias, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.bias = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        score = np.full(len(y), self.bias)
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])) for column in x.T]
        for _ in range(ROUNDS):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), cuts, DEPTH)
            self.trees.append(tree)
            score += self._read(tree, x)
        return self

    def _grow(self, x: np.ndarray, g: np.ndarray, h: np.ndarray, cuts: list, depth: int) -> tuple | float:
        value = g.sum() / (h.sum() + 1)
        best = (1e-6, None)
        for k in range(x.shape[1] if depth and len(x) > 20 else 0):
            for cut in cuts[k]:
                left = x[:, k] <= cut
                gl, hl = g[left].sum(), h[left].sum()
                gain = gl**2 / (hl + 1) + (g.sum() - gl)**2 / (h.sum() - hl + 1) - value * g.sum()
                if gain > best[0]:
                    best = (gain, (k, cut))
        if not best[1]:
            return RATE * value
        k, cut = best[1]
        left = x[:, k] <= cut
        return (k, cut, self._grow(x[left], g[left], h[left], cuts, depth - 1), self._grow(x[~left], g[~left], h[~left], cuts, depth - 1))

    def _read(self, tree: tuple | float, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        k, cut, low, high = tree
        return np.where(x[:, k] <= cut, self._read(low, x), self._read(high, x))

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.bias + sum(self._read(t, x) for t in self.trees)


def built_examples(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Descriptions of loose matches in built sentences, and whether each is personal data."""
    draw = random.Random(seed)
    number = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    word = lambda: "".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(3, 9)))

    def card() -> str:
        start = draw.choice("345") + number(14)
        return next(start + d for d in "0123456789" if luhn(start + d))

    def person(kind: str) -> str:
        if kind == "email":
            return word() + draw.choice([" at ", " (at) ", " [at] ", "@", " @ "]) + word() + draw.choice([" dot ", " (dot) ", " . ", " [dot] "]) + draw.choice(["com", "org", "net", "de"])
        if kind == "ip":
            groups = [f"{draw.randrange(65536):x}" for _ in range(8)]
            return draw.choice([":".join(groups), ":".join(groups[:draw.randint(1, 4)]) + "::" + ":".join(groups[4:draw.randint(4, 7)])])
        if kind == "card":
            return draw.choice([".", "/", "  ", "_"]).join(re.findall("....", card()))
        return draw.choice([f"({number(3)}) {number(3)}-{number(4)}", f"0{number(2)}-{number(3)}-{number(4)}", f"0{number(3)}/{number(6)} {number(2)}", f"0{number(1)} {number(2)} {number(2)} {number(2)} {number(2)}",
                            f"0{number(4)} {number(6)}", f"0{number(3)} {number(7)}", f"0{number(2)} {number(8)}", f"0{number(9)}"])

    def other() -> str:
        return draw.choice([
            f"20{number(2)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)}", f"{draw.randint(10, 28)}.{draw.randint(10, 12)}.20{number(2)}",
            f"20{number(2)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)} {draw.randint(10, 23)}:{number(2)}", f"000{number(draw.randint(4, 7))}",
            f"{number(3)}-{number(3)}", f"{number(2)}/{number(2)}", f"19{number(2)}-20{number(2)}", f"{number(2)}.{number(3)}.{number(3)}",
            f"978-{number(1)}{number(1)}-{number(5)}-{number(3)}-{number(2)}", f"{number(4)}-{number(4)}-{number(4)}-{number(4)}",
            f"{number(2)}:{number(2)}:{number(2)}:{number(2)}", f"{word()} at {word()}. {word()}", f"look at {word()}.{word()[:4]}", f"{number(3)} {number(3)} {number(3)}",
            f"{draw.randint(1, 9)}{number(draw.randint(6, 11))}", f"{draw.choice('abcdef')}::{draw.choice('abcdef')}"])

    rows, labels = [], []
    while len(rows) < n:
        kind, real = draw.choice(KINDS), draw.random() < 0.5
        value = person(kind) if real else other()
        hint = draw.choice(HINTS[kind if real else "other"].split()) if draw.random() < 0.6 else word()
        text = f"{word()} {word()} {hint} {value} {word()} {word()}."
        begin = text.index(value)
        for span in proposed_spans(text, strict_spans(text)):
            covers = span[0] <= begin and span[2] >= begin + len(value) and span[2] - span[0] <= len(value) + 1
            rows.append(describe(text, span))
            labels.append(real and KINDS[span[1]] == kind and covers)
    return np.array(rows, float), np.array(labels, float)


def thresholds(scores: np.ndarray, kinds: np.ndarray, labels: np.ndarray) -> list[float]:
    """For each kind the lowest score from which on PRECISION of the held-out spans are right."""
    out = []
    for k in range(len(KINDS)):
        order = np.argsort(-scores[kinds == k])
        ranked = scores[kinds == k][order]
        right = np.cumsum(labels[kinds == k][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero((right >= PRECISION) & (np.append(ranked[1:], -np.inf) < ranked))  # equal scores go together
        out.append(float(ranked[enough[-1]]) if len(enough) else float("inf"))
    return out


@lru_cache(maxsize=1)
def trained_selector() -> tuple[BoostedTrees, list[float]]:
    model = BoostedTrees().fit(*built_examples(EXAMPLES, seed=1))
    x, y = built_examples(EXAMPLES, seed=2)
    return model, thresholds(model.score(x), x[:, 0], y)


def add_proposed(texts: list[str], found: list[list[Span]], model: BoostedTrees, least: list[float]) -> list[list[Span]]:
    """The strict spans of each text with the accepted loose ones; of overlapping ones the best stays."""
    proposed = [(i, s) for i, t in enumerate(texts) for s in proposed_spans(t, found[i])]
    if not proposed:
        return found
    scores = model.score(np.array([describe(texts[i], s) for i, s in proposed], float))
    out = [list(f) for f in found]
    taken: dict[int, list[Span]] = {}
    for k in np.argsort(-scores, kind="stable"):
        i, (start, kind, end) = proposed[k]
        if scores[k] >= least[kind] and all(end <= s or start >= e for s, _, e in taken.get(i, [])):
            taken.setdefault(i, []).append((start, kind, end))
    for i, spans in taken.items():
        out[i] = sorted(out[i] + spans)
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every row: ``kind``, ``start``, ``end`` (code points, end excluded), ``strict``.

    Spans are sorted by start, then kind.  NULL and empty texts have none.  Repeated rows
    are each searched; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_selector())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            strict = [strict_spans(t) for t in texts]
            spans = [[{"kind": KINDS[k], "start": s, "end": e, "strict": (s, k, e) in own} for s, k, e in both]
                     for own, both in zip(map(set, strict), add_proposed(texts, strict, *shared.value))]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, pa.list_(kind))], ["id", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, spans array<struct<kind: string, start: int, end: int, strict: boolean>>"))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of strict spans, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    strict = F.filter("spans", lambda x: x["strict"])
    count = lambda kind: F.size(F.filter("strict", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (find_personal_data(read_table(spark, data_dir, "documents")).withColumn("strict", strict)
            .select(F.col("id").alias("doc_id"), *map(count, KINDS),
                    F.sha2(listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")))
