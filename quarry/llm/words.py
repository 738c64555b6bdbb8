"""Word and n-gram hashes with numpy, and groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses nothing
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[[9, 10, 11, 12, 13, 32]] = 0  # white space


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit numbers over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 2**64))
    up, down = np.full(n, FACTOR, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def locate_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes other than ASCII white space starts, and its 64-bit hash."""
    if len(text) > PIECE_BYTES:  # cut long texts at white space to bound memory
        cut = max(text.rfind(c, 1, PIECE_BYTES) for c in (b" ", b"\n"))
        if cut > 0:
            pieces, at = [], 0
            while at < len(text):
                end = len(text)
                if end - at > PIECE_BYTES:
                    end = max(text.rfind(c, at + 1, at + PIECE_BYTES) for c in (b" ", b"\n"))
                    end = end if end > at else len(text)
                begin, hashes = _locate(text[at:end])
                pieces.append((begin + at, hashes))
                at = end
            return tuple(np.concatenate(x) for x in zip(*pieces))
    return _locate(text)


def _locate(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = _CODES[np.frombuffer(text, np.uint8)]
    filled = np.concatenate([[False], codes != 0])
    begin = np.flatnonzero(filled[1:] & ~filled[:-1])
    if not len(begin):
        return begin, np.empty(0, np.uint64)
    up, down = _powers(max(PIECE_BYTES, 1 << len(text).bit_length()))
    sums = np.add.reduceat(codes * up[:len(codes)], begin)
    return begin, mix(sums * down[begin])


def word_hashes(text: bytes | None) -> np.ndarray:
    return locate_words(text or b"")[1]


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """The distinct hashes of all runs of ``words`` words; a shorter text is one run, an empty one none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * FACTOR + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mix(total))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal ``keys``, also where it spans batches."""
    rest: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        columns = [table[k].to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *changes.tolist(), len(table)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            key = tuple(c[a] for c in columns)
            if rest and key != last:
                yield pa.concat_tables(rest)
                rest = []
            rest.append(table.slice(a, b - a))
            last = key
    if rest:
        yield pa.concat_tables(rest)


def in_chunks(texts: Iterable[bytes | None], most: int, size: Callable[[bytes | None], int]) -> Iterator[list]:
    """Consecutive texts together as long as their sizes stay within ``most``."""
    chunk, total = [], 0
    for t in texts:
        if chunk and total + size(t) > most:
            yield chunk
            chunk, total = [], 0
        chunk.append(t)
        total += size(t)
    if chunk:
        yield chunk
