"""An interpolated modified Kneser-Ney bigram model over a whole corpus.

Spark counts words and then word pairs, each shuffled once by range of its key.  Every
range is written as a sorted array of keys with its values into a folder that all
workers can open.  To score texts a worker maps these files into memory and looks its
pairs up by binary search, so no process ever holds the model.

Tokens are runs of anything but ASCII white space, with A to Z lower-cased, and one end
for each text.  A word's number is its place in the sorted word table, and a pair's key
is made of two such numbers, so pairs never collide.

A word that makes up more than an even share of all tokens would fill one task with its
pairs.  Such frequent words have their pairs cut into slices by the second word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.llm.words import as_bytes, in_chunks, whole_groups, word_hashes
from quarry.sources.catalog import checkpoint_dir

CHUNK_BYTES = 6_000_000
PART_WORDS = 2**18  # words, and first words of pairs, in one file
END = np.int64(1)  # stands for the end of a text among the word hashes
REPORT = "id long, n long"


class SortedTable:
    """Sorted keys with their values, in memory-mapped files of successive ranges."""

    def __init__(self, folder: str):
        files = sorted(Path(folder).glob("*.keys.npy"))
        parts = [(np.load(f, mmap_mode="r"), np.load(str(f).replace(".keys.", ".values."), mmap_mode="r")) for f in files]
        self.parts = sorted((p for p in parts if len(p[0])), key=lambda p: p[0][0])
        self.first = np.array([k[0] for k, _ in self.parts], np.int64)
        self.start = np.cumsum([0, *(len(k) for k, _ in self.parts)])

    def __len__(self) -> int:
        return int(self.start[-1])

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted ``wanted`` keys the place of each, or -1, and its values, or zeros."""
        place = np.full(len(wanted), -1, np.int64)
        width = self.parts[0][1].shape[1] if self.parts else 1
        values = np.zeros((len(wanted), width))
        edges = [*np.searchsorted(wanted, self.first), len(wanted)]
        for (keys, own), start, a, b in zip(self.parts, self.start, edges, edges[1:]):
            if a < b:
                at = np.minimum(np.searchsorted(keys, wanted[a:b]), len(keys) - 1)
                hit = keys[at] == wanted[a:b]
                place[a:b][hit] = start + at[hit]
                values[a:b][hit] = own[at[hit]]
        return place, values


def _save(folder: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Write one range; a repeated task replaces the same files with the same content."""
    for kind, data in (("values", values), ("keys", keys)):
        own = f"{folder}/{uuid.uuid4().hex}.tmp"
        with open(own, "wb") as f:
            np.save(f, data)
        os.replace(own, f"{folder}/{int(keys[0]) + 2**63:020d}.{kind}.npy")


def store(rows: DataFrame, folder: str, report: Callable[[np.ndarray, np.ndarray], dict[int, int]]) -> DataFrame:
    """Add up ``n`` by ``key`` and write a file for each ``part``; what ``report`` finds comes back as rows."""
    os.makedirs(folder, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["part"]):
            keys, first = np.unique(group["key"].to_numpy(), return_index=True)
            counts = np.add.reduceat(group["n"].to_numpy(), first)
            _save(folder, keys, counts.astype(np.float32)[:, None])
            found, n = report(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["id", "n"])

    return rows.repartition("part").sortWithinPartitions("part", "key").mapInArrow(write, REPORT)


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each followed by END, and where each text starts."""
    each = [np.append(word_hashes((t or b"").lower()).view(np.int64), END) for t in texts]
    return np.concatenate(each), np.cumsum([0, *map(len, each)])[:-1]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        yield from in_chunks(as_bytes(batch["text"]), CHUNK_BYTES, lambda t: len(t or b""))


def _counted(keys: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(part(keys)), pa.array(keys), pa.array(n)], ["part", "key", "n"])


@lru_cache(maxsize=16)
def _open(folder: str) -> SortedTable:
    return SortedTable(folder)


def _numbered(texts: list[bytes | None], folder: str) -> tuple:
    """Each token's index among the chunk's distinct words, those words' numbers and counts, and text starts."""
    words, starts = tokens(texts)
    distinct, index = np.unique(words, return_inverse=True)
    numbers, counts = _open(f"{folder}/words").find(distinct)
    return index, numbers, counts[:, 0], starts


def _previous(numbers: np.ndarray, starts: np.ndarray, begin: int) -> np.ndarray:
    before = np.roll(numbers, 1)
    before[starts] = begin
    return before


def _pair_keys(first: np.ndarray, second: np.ndarray, frequent: np.ndarray, words: int) -> np.ndarray:
    """One number for each pair; below -1 if the first word is frequent, so that its slices lie apart."""
    keys = first * (words + 1) + second
    return np.where(frequent, -2 - keys, keys)


def _pair_words(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.where(keys < 0, -2 - keys, keys), words + 1)


def _discounts(n: list[int]) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) if n[k - 1] else k / 2 for k in (1, 2, 3)]


def _off(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(int)]


@dataclass(frozen=True)
class Model:
    """Where a trained model lies, and its totals."""

    folder: str
    train_tokens: int
    words: int
    pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    word_rest: float  # weight of the uniform distribution below the words

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, unigram score and bigram score (log10)."""
        index, numbers, counts, starts = _numbered(texts, self.folder)
        order = np.argsort(numbers)
        sorted_numbers = numbers[order]
        follows = np.zeros(len(numbers))
        follows[order] = _open(f"{self.folder}/follows").find(sorted_numbers)[1][:, 0]
        follows[numbers < 0] = 0
        lower = (follows - _off(follows, self.word_discounts)) / max(self.pairs, 1) + self.word_rest / (self.words + 1)

        first = np.append(numbers, self.words)  # the last one begins a text
        order = np.argsort(first)
        context = np.zeros((len(first), 4))
        place, own = _open(f"{self.folder}/frequent").find(first[order])
        context[order] = own + _open(f"{self.folder}/contexts").find(first[order])[1]
        frequent = np.zeros(len(first), bool)
        frequent[order] = place >= 0
        before = _previous(index, starts, len(numbers))
        keys = _pair_keys(first[before], numbers[index], frequent[before], self.words)
        keys[(first[before] < 0) | (numbers[index] < 0)] = -1
        distinct, back = np.unique(keys, return_inverse=True)
        pair = _open(f"{self.folder}/pairs").find(distinct)[1][back, 0]
        total, rest = context[:, 0], context[:, 1:] @ np.array(self.pair_discounts)
        seen = total[before] > 0
        above = np.where(seen, (pair - _off(pair, self.pair_discounts)) / np.maximum(total[before], 1), 0)
        weight = np.where(seen, rest[before] / np.maximum(total[before], 1), 1)
        score = np.log10(above + weight * lower[index])
        base = np.log10((counts + 0.5) / (self.train_tokens + 0.5 * (self.words + 1)))[index]
        ends = np.append(starts[1:], len(index))
        return (ends - starts, np.add.reduceat((counts > 0)[index].astype(np.int64), starts),
                np.add.reduceat(base, starts), np.add.reduceat(score, starts))


def shared_folder(spark: SparkSession) -> str:
    """A new folder under the shared checkpoint folder, which has to be mounted on all workers."""
    place = urlparse(checkpoint_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers map the model from a mounted folder, not from {place.scheme}:")
    return f"{unquote(place.path)}/language-model-{uuid.uuid4().hex}"


def train(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> Model:
    """Count all texts of ``docs`` and store the model in ``folder``, by default a new shared one.

    A NULL or empty text counts as one end.  No rows give a model that knows no word.
    Tasks grow with the corpus divided by ``spark.sql.shuffle.partitions``, whatever its words are.
    """
    folder = folder or shared_folder(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    schema = "part long, key long, n long"
    # Word hashes are spread evenly, so equal ranges hold about as many words each.
    sketch = texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    shift = 64 - max(4, (4 * int(sketch)).bit_length())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield _counted(tokens(chunk)[0], lambda keys: keys >> shift)

    report = store(texts.mapInArrow(count_words, schema), f"{folder}/words",
                   lambda keys, n: ([0, 1], [int(n.sum()), len(keys)]))
    totals = dict(report.groupBy("id").agg(F.sum("n")).collect())
    words, parts = totals.get(1, 0), 1 << (64 - shift)
    per_part = max(1, words // parts)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            index, numbers, counts, starts = _numbered(chunk, folder)
            firsts = np.append(numbers, words)  # the last one begins a text, as often as texts end
            slices = np.ceil(np.append(counts, counts[index[-1]]) * parts / totals[0]).astype(np.int64)

            def part(keys: np.ndarray) -> np.ndarray:
                first, second = _pair_words(keys, words)
                own = slices[np.searchsorted(firsts, first)]
                return np.where(keys < 0, -1 - first * 2 * parts - second * own // (words + 1), first // per_part)

            before = _previous(index, starts, len(numbers))
            yield _counted(_pair_keys(firsts[before], numbers[index], slices[before] > 1, words), part)

    for kind in ("contexts", "frequent"):
        os.makedirs(f"{folder}/{kind}", exist_ok=True)

    def describe(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Store each first word's totals; report how many pairs end in each word, and counts of 1 to 4 as ids -1 to -4.

        A slice has only a part of a frequent word's four totals and reports them as ids from -5 down.
        """
        first, second = _pair_words(keys, words)
        first, start = np.unique(first, return_index=True)
        kinds = np.stack([np.add.reduceat(x.astype(np.int64), start) for x in (n, n == 1, n == 2, n > 2)], axis=1)
        last, times = np.unique(second, return_counts=True)
        ids, found = [-1, -2, -3, -4], [(n == k).sum() for k in (1, 2, 3, 4)]
        if keys[0] < 0:
            ids, found = [*ids, *(-5 - 4 * first[0] - np.arange(4))], [*found, *kinds[0]]
        else:
            _save(f"{folder}/contexts", first, kinds)
        return np.append(last, ids), np.append(times, found)

    ends = store(texts.mapInArrow(count_pairs, schema), f"{folder}/pairs", describe)
    follows = store(ends.select(F.expr(f"if(id < 0, -1, id div {PART_WORDS})").alias("part"), F.col("id").alias("key"), "n"),
                    f"{folder}/follows", lambda keys, n: (
                        [*keys[keys < 0], 0, 1, 2, 3, 4, 5],
                        [*n[keys < 0], n[keys >= 0].sum(), *((n[keys >= 0] == k).sum() for k in (1, 2, 3, 4)), (keys >= 0).sum()]))
    found = dict(follows.groupBy("id").agg(F.sum("n")).collect())
    get = lambda i: int(found.get(i, 0))
    frequent = np.array(sorted({(-5 - i) // 4 for i in found if i < -4}), np.int64)  # fewer than ``parts`` words
    if len(frequent):
        _save(f"{folder}/frequent", frequent, np.array([[get(-5 - 4 * int(w) - k) for k in range(4)] for w in frequent]))
    off = _discounts([get(k) for k in (1, 2, 3, 4)])
    rest = off[0] * get(1) + off[1] * get(2) + off[2] * (get(5) - get(1) - get(2))
    return Model(folder, int(totals.get(0, 0)), words, get(0), _discounts([get(-k) for k in (1, 2, 3, 4)]), off,
                 rest / get(0) if get(0) else 1.0)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row; NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [model.score(c) for c in _chunks([batch])]
            if chunks:
                yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(np.concatenate(x)) for x in zip(*chunks))],
                                                 ["id", "n_tokens", "n_known", "base_score", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, n_tokens long, n_known long, base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = lambda i: F.crc32(F.coalesce(i.cast("string"), F.lit("")).cast("binary")) % 5 == 1
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (score_texts(docs, model)
            .select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
