"""Find passages that repeat themselves at once, word for word, such as a phrase pasted over and over.

A run is a stretch of words with a smallest period that fits into it at least MIN_TURNS
times, and that the words beside it don't continue.  Two places in a text that share ``l``
words from there on, but not the word before and not the one after, are a maximal pair.
If they lie ``p`` words apart and ``p`` is at most ``l / (MIN_TURNS - 1)``, the stretch from
the first place to the end of the second copy is a run of period ``p``, and every run
arises in this way.

The suffixes of a text are put in order, which gives the words that neighbours share.
These numbers describe a tree of intervals, built from the leaves up.  Each node lists its
places by position, with the class of the word to their left.  Where nodes meet, only the
nearest places of unlike class can form a run: places in between would mean a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import let
from quarry.llm.words import FACTOR, as_bytes, in_chunks, mix, word_hashes

MIN_WORDS, MIN_TURNS = 6, 4
MIN_SHARED = MIN_WORDS - 1  # that a maximal pair of period 1 needs; longer periods need more
CHUNK_BYTES = 4_000_000
MIXED = -1  # the class of a node whose places have different words to their left
RUNS = "array<struct<start: long, length: long, period: long>>"


def joined_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the words of all texts, each text with an end of its own, and where each starts.

    A word has another number in every text, so no two texts share anything.
    """
    hashes = [word_hashes(t) for t in texts]
    sizes = np.array([len(h) + 1 for h in hashes])
    salts = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * FACTOR)
    ends = [np.append(h, np.uint64(0)) for h in hashes]
    _, numbers = np.unique(np.concatenate(ends) ^ np.repeat(salts, sizes), return_inverse=True)
    return numbers, np.concatenate([[0], np.cumsum(sizes)[:-1]])


def shared_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of what follows them, and how many words each shares with the one before.

    Only places are kept that share at least MIN_SHARED words with a neighbour.  Suffixes are
    ordered by their first 1, 2, 4, ... words; those that are unique drop out on the way.
    """
    order = np.argsort(words, kind="stable")
    ordered = order.copy()
    slots, starts = np.arange(len(words)), np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(len(words), np.int32)
    rank[order] = np.maximum.accumulate(np.where(starts, slots, 0))
    ranks = [rank.copy()]
    while True:
        several = ~(starts & np.append(starts[1:], True))
        slots, order = slots[several], order[several]
        if not len(slots):
            break
        first, then = rank[order], rank[order + 2**(len(ranks) - 1)]
        by = np.lexsort((then, first))
        order, first, then = order[by], first[by], then[by]
        starts = np.append(True, (first[1:] != first[:-1]) | (then[1:] != then[:-1]))
        rank[order] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(slots)), 0))]
        ordered[slots] = order
        ranks.append(rank.copy())
    if len(ranks) < 3:
        return ordered[:0], ordered[:0]
    four = ranks[2][ordered]
    near = np.flatnonzero(four[1:] == four[:-1]) + 1
    a, b = ordered[near - 1], ordered[near]
    length = np.zeros(len(near), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        length += (ranks[k][a + length] == ranks[k][b + length]) * 2**k
    shared = np.zeros(len(words) + 1, np.int64)
    shared[near] = np.where(length >= MIN_SHARED, length, 0)
    kept = (shared[:-1] > 0) | (shared[1:] > 0)
    return ordered[kept], shared[:-1][kept]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs as rows of ``start, length, period``, by start, then period."""
    places, shared = shared_suffixes(words)
    left = np.roll(words, 1)[places].tolist()
    word_before = dict(zip(places.tolist(), left))
    runs: dict[tuple[int, int], int] = {}
    nodes: list[tuple[list[int], int, int]] = []  # places, class, words shared with the node before
    for place, before, length in zip([*places.tolist(), 0], [*left, 0], [*shared.tolist(), 0]):
        while len(nodes) > 1 and nodes[-1][2] > length:
            few, few_class, common = nodes.pop()
            many, many_class, outer = nodes.pop()
            if len(few) > len(many):
                few, many = many, few
            if few_class != many_class or few_class == MIXED:
                for x in few:
                    k = bisect_left(many, x)
                    for y in many[max(0, k - 1):k + 1]:
                        period = abs(x - y)
                        if period * (MIN_TURNS - 1) <= common and word_before[x] != word_before[y]:
                            run = (min(x, y), period + common)
                            runs[run] = min(period, runs.get(run, period))
            if 8 * len(few) < len(many):
                for x in few:
                    insort(many, x)
            else:
                many += few
                many.sort()
            nodes.append((many, few_class if few_class == many_class else MIXED, outer))
        if not length:
            nodes.clear()
        nodes.append(([place], before, length))
    found = np.array([(s, n, p) for (s, n), p in runs.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words stand in a run after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``runs`` and the ``text`` with each run cut to its first period, for every row.

    Words are parted by ASCII white space and numbered from 0; in the new text one space
    stands between them.  Runs are sorted by start, then period.  NULL and empty texts have
    no runs and an empty text.  Repeated rows are each searched; no rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_chunks(as_bytes(batch["text"]), CHUNK_BYTES, lambda t: len(t or b"")):
                words, begin = joined_words(texts)
                found = find_runs(words)
                again = repeated_words(found, len(words))
                owner = np.searchsorted(begin, found[:, 0], side="right") - 1
                edges = np.searchsorted(owner, np.arange(len(texts) + 1))
                out = []
                for k, text in enumerate(texts):
                    own = (text or b"").split()
                    if edges[k] < edges[k + 1]:
                        drop = again[begin[k]:begin[k] + len(own)]
                        own = [own[i] for i in np.flatnonzero(~drop)]
                    out.append(b" ".join(own))
                columns = [pa.array(found[:, 0] - begin[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])]
                runs = pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                                pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(texts)), runs, pa.array(out, pa.binary()).cast(pa.string())],
                                                 ["id", "runs", "text"])
                at += len(texts)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id long, runs {RUNS}, text string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    stronger = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast(RUNS[len("array<"):-1])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = let(F.aggregate("runs", none, stronger), lambda r: F.struct(
        r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"),
        F.call_function("div", 1000 * r["length"], r["period"]).alias("exponent_milli")))
    return (collapse_runs(docs)
            .select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.*", "runs_sha256", "collapsed_sha256"))
