"""Score how toxic a text is, from a lexicon that also catches misspelt terms.

The lexicon is learned from labelled texts: words, and beginnings of words, that toxic texts
hold far more often than others.  Its terms form a trie.  A Levenshtein automaton accepts
the words within a few edits of a term; its intersection with the trie is walked letter by
letter and tells for each word of a text which terms it can be.  The steps are kept as they
are first taken, and most words leave the automaton after two or three letters.  A word that
labelled clean texts use is itself and no misspelling.

A window of words around each hit tells quotation from abuse: quotation marks and words of
reporting speak against it, words that address somebody and further hits speak for it.  What
hits as abuse and as quotations weigh for the whole text is again learned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, saved
from quarry.llm.words import as_bytes, shingles

LEARN_ROWS = 10_000  # labelled documents at most that the model learns from
TERMS = 1000  # in the lexicon at most
SEEN = 4  # toxic documents that a term needs
ODDS = 8.0  # how much likelier a term has to be in a toxic text
STEMS = range(4, 9)  # letters of word beginnings
MISSPELT = 0.7  # weight of a misspelt term, for it may be another word after all
WINDOW = 6  # words on each side of a hit
LONGEST_WORD = 60
MOST_STATES = 100_000
MEMO_WORDS = 300_000
OPENING, CLOSING = "\"'«„“‘‚›»”", "\"'»“”’‘›‹«"
REPORTING = set("said says called calls quoted quote term word wrote sagte nannte wort zitat dit appelle mot cite "
                "dijo llama palabra cita".split())
ADDRESSING = set("you your you're youre u du dich dein ihr euch tu toi ton vous votre tú ti usted eres".split())


def bare(word: str) -> str:
    """A lower-case word without signs around it."""
    if not word.isalnum():
        a, b = 0, len(word)
        while a < b and not word[a].isalnum():
            a += 1
        while a < b and not word[b - 1].isalnum():
            b -= 1
        word = word[a:b]
    return word


def edits_allowed(term: str) -> int:
    return int(len(term) >= 5 and not term.endswith("*"))


class FuzzyLexicon:
    """A trie of terms intersected with Levenshtein automata; a term ending in * is the beginning of a word.

    A state is a set of trie nodes, each with the edits made on the way there.  Its number stands
    for it, and ``steps`` has for each state where letters lead; state 0 accepts nothing any more.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.most = [0]  # edits that some term below a node allows
        for term in terms:
            node, allowed = 0, edits_allowed(term)
            for letter in term:
                self.most[node] = max(self.most[node], allowed)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.most.append(0)
                node = self.children[node][letter]
            self.term[node] = term
            self.most[node] = max(self.most[node], allowed)
        self.reset()

    def reset(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.ends: dict[int, list[str]] = {}  # beginnings of words that are complete in a state
        self._number(set())
        self.begin = self._number({(0, 0)})

    def _number(self, pairs: set[tuple[int, int]]) -> int:
        """The state of these nodes and those reached by leaving out letters, each with its fewest edits."""
        best: dict[int, int] = {}
        todo = sorted(pairs, key=lambda p: p[1])
        for node, edits in todo:
            if edits < best.get(node, 99) and edits <= self.most[node]:
                best[node] = edits
                todo += [(child, edits + 1) for letter, child in self.children[node].items() if letter != "*"]
        state = frozenset(best.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        pairs = set()
        for node, edits in self.states[state]:
            own = self.children[node]
            if edits < self.most[node]:
                pairs.add((node, edits + 1))
                pairs |= {(child, edits + 1) for other, child in own.items() if other not in (letter, "*")}
            if letter in own and letter != "*":
                pairs.add((own[letter], edits))
        self.steps[state][letter] = found = self._number(pairs)
        return found

    def match(self, word: str) -> list[tuple[str, int]]:
        """The terms that ``word`` can be, with the edits between them."""
        if len(self.states) > MOST_STATES:
            self.reset()
        found, state = [], self.begin
        for letter in word[:LONGEST_WORD]:
            then = self.steps[state].get(letter)
            state = self._step(state, letter) if then is None else then
            if not state:
                return found
            if state not in self.ends:
                self.ends[state] = [self.term[self.children[n]["*"]] for n, e in self.states[state] if not e and "*" in self.children[n]]
            found += [(t, 0) for t in self.ends[state]]
        if len(word) <= LONGEST_WORD:
            found += [(self.term[n], e) for n, e in self.states[state] if self.term[n] and e <= edits_allowed(self.term[n])]
        return found


class Memo(dict):
    """What a function gave for each word, forgotten when there are too many."""

    def __init__(self, look_up: Callable[[str], tuple[str, int] | None]):
        self.look_up = look_up

    def __missing__(self, word: str) -> tuple[str, int] | None:
        found = self.look_up(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = found
        return found


class Scorer:
    """Lexicon with the number of toxic and clean texts that hold each term, known words, and weights."""

    def __init__(self, terms: dict[str, tuple[int, int]], toxic: int, clean: int, known: set[str]):
        self.terms, self.toxic, self.clean, self.known = terms, toxic, clean, known
        self.lexicon = FuzzyLexicon(sorted(terms))
        self.memo = Memo(self.look_up)
        self.weights = np.zeros(5)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "memo"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self.memo = Memo(self.look_up)

    def odds(self, term: str, label: int | None = None) -> float:
        """The weight of a term, without the text itself if that is one of the labelled ones."""
        toxic, clean = self.terms[term]
        toxic, clean = max(0, toxic - (label == 1)), max(0, clean - (label == 0))
        return max(0.0, float(np.log((toxic + 0.5) / (self.toxic + 1)) - np.log((clean + 0.5) / (self.clean + 1))))

    def look_up(self, word: str) -> tuple[str, int] | None:
        own = bare(word)
        matches = [(t, e) for t, e in self.lexicon.match(own) if e == 0 or own not in self.known] if own else []
        return max(matches, key=lambda m: (-m[1], self.odds(m[0]), m[0]), default=None)

    def describe(self, text: str | None, label: int | None = None) -> list[float]:
        """Abuse and quotations by the weight of their terms, the strongest hit, and the abuse in proportion to the words."""
        words = (text or "").lower().split()
        hits = [(i, found) for i, found in enumerate(map(self.memo.__getitem__, words)) if found]
        abuse = quoted = strongest = 0.0
        for k, (i, (term, edits)) in enumerate(hits):
            weight = self.odds(term, label) * (MISSPELT if edits else 1)
            share = self.abusive(words, i, (k > 0 and i - hits[k - 1][0] <= WINDOW)
                                 or (k + 1 < len(hits) and hits[k + 1][0] - i <= WINDOW))
            abuse += weight * share
            strongest = max(strongest, weight * share)
            quoted += weight * (1 - share)
        return [1.0, np.log1p(abuse), strongest / 5, np.log1p(quoted), min(2.0, 20 * abuse / (len(words) + 20))]

    @staticmethod
    def abusive(words: list[str], at: int, others: bool) -> float:
        """How far the window around a hit speaks for abuse rather than quotation, from 0 to 1."""
        before, after = words[max(0, at - WINDOW):at + 1], words[at:at + WINDOW + 1]
        near = {bare(w) for w in before + after}
        marked = any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in after)
        score = 2.0 - 4.0 * marked - 1.5 * bool(near & REPORTING) + 1.5 * bool(near & ADDRESSING) + 0.5 * others
        return float(1 / (1 + np.exp(-score)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Logistic regression; weights start from, and are drawn to, what a few labels could not tell."""
        prior = np.array([-3.0, 1.5, 1.0, 0.0, 1.0])
        loss = lambda w: np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + ((w - prior)**2).sum() / 2
        w = prior
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (y - p) - (w - prior))
            while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
                step /= 2
            w = w + step
        self.weights = w

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.describe(text), self.weights), -30, 30))))


def _terms(text: str | None) -> set[str]:
    words = {bare(w) for w in (text or "").lower().split() if len(w) <= LONGEST_WORD}
    return words.union(w[:n] + "*" for w in words for n in STEMS if n < len(w)) - {""}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label].update(_terms(text))
        terms = sorted(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
                                         ["term", "clean", "toxic"])


def _copy_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two marks for each text that copies share, near ones in most cases."""
    for batch in batches:
        runs = [shingles(t, 5) for t in as_bytes(batch["text"])]
        marks = [pa.array([int(f(r)) if len(r) else 0 for r in runs], pa.uint64()).cast(pa.int64(), safe=False) for f in (np.min, np.max)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *marks], ["id", "label", "text", "mark0", "mark1"])


def _without_inner(terms: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    """Without beginnings of words that a longer term replaces in nearly all texts."""
    ordered = sorted(terms)
    kept = {}
    for term in ordered:
        begin = term.rstrip("*")
        longer = ordered[bisect_left(ordered, begin):bisect_left(ordered, begin + "\U0010ffff")]
        if term == begin or all(terms[t][0] < 0.9 * terms[term][0] for t in longer if len(t.rstrip("*")) > len(begin) or t == begin):
            kept[term] = terms[term]
    return kept


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Scorer:
    """A scorer from at most LEARN_ROWS labelled documents, those whose ids have the smallest hashes.

    Of repeated ids and of copies one text counts, so that what fills a copied text is not taken
    for typical.  Rows with a NULL id,
    label or text are left out.  Without usable rows no text has hits and all score alike.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max((F.col(label_col) > 0).cast("int")).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(LEARN_ROWS))
    sample = saved(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
                   .join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.max("text").alias("text"))
                   .mapInArrow(_copy_marks, "id long, label int, text string, mark0 long, mark1 long"))
    one = [F.round(F.avg("label")).cast("int").alias("label"), F.max("text").alias("text")]
    sample = saved(sample.groupBy("mark0").agg(*one, F.max("mark1").alias("mark1")).groupBy("mark1").agg(*one))
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    counts = saved(sample.mapInArrow(_count_terms, "term string, clean long, toxic long")
                   .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    expected = (F.col("toxic") + F.col("clean")) * (toxic / max(1, toxic + clean))
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected)
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (F.col("toxic") + F.col("clean") - expected))).otherwise(0.0))
    odds = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    enough = 2 * np.log(1 + counts.count())  # so much that chance alone seldom gives even one such term
    chosen_terms = (counts.where((F.col("toxic") >= SEEN) & (odds >= ODDS)).where(evidence >= F.lit(float(enough)))
                    .orderBy(F.desc(evidence), "term").limit(TERMS).collect()) if toxic and clean else []
    terms = _without_inner({r.term: (r.toxic, r.clean) for r in chosen_terms})
    bare_lexicon = spark.sparkContext.broadcast(FuzzyLexicon(sorted(terms)))

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([t for t in batch["term"].to_pylist()
                                                        if any(e for _, e in bare_lexicon.value.match(t))], pa.string())], ["term"])

    clean_words = counts.where("clean > 0 and not endswith(term, '*')").select("term")
    scorer = Scorer(terms, toxic, clean, {r.term for r in clean_words.mapInArrow(near_terms, "term string").collect()})
    shared = spark.sparkContext.broadcast(scorer)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value.describe(t, y) for t, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.list_(pa.float64()))], ["label", "x"])

    described = sorted(sample.select("label", "text").mapInArrow(describe, "label int, x array<double>").collect())
    if toxic and clean:
        scorer.fit(np.array([r.x for r in described]), np.array([r.label for r in described], float))
    return scorer


def score_texts(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; NULL texts count as empty, repeated rows are each scored."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, score double"))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning, to measure the scores on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    scorer = learn(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return (score_texts(docs, scorer).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
