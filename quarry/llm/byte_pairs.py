"""Byte-level BPE of whole texts as a tree of halves.

Encoding is a monoid: the tokens of a text follow from the tokens of its halves.  Short
pieces go to the tokenizer.  Two neighbours are joined by encoding again only a window
around the cut between them.  The window grows on each side until it reaches a place
where a letter, digit or punctuation mark is followed by a space or a line feed.  No
match of the split pattern spans such a place or looks back across it, so the tokens
beyond are those of the whole text.  A text without such places is encoded again as a
whole, which is slower but gives the same tokens.

Decoding joins the bytes of the halves.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n])")
LEAF_CHARS = 4096
FIRST_WINDOW = 64


class Codec:
    """Encodes and decodes with the ranks of one vocabulary file."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.leaf_chars = leaf_chars
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                     mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self.bpe.encode_ordinary(text), np.int32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Tokens of ``left + right`` from the tokens of both."""
        begin, end = self._last_cut(left), self._first_cut(right)
        tail, head = left[begin:], right[:end]
        before = left_ids[:len(left_ids) - len(self._leaf(tail))]
        after = right_ids[len(self._leaf(head)):]
        return np.concatenate([before, self._leaf(tail + head), after])

    @staticmethod
    def _last_cut(text: str) -> int:
        size = FIRST_WINDOW
        while size < len(text):
            cuts = [m.start() for m in SAFE_CUT.finditer(text, len(text) - size)]
            if cuts:
                return cuts[-1]
            size *= 2
        return 0

    @staticmethod
    def _first_cut(text: str) -> int:
        size = FIRST_WINDOW
        while size < len(text):
            if cut := SAFE_CUT.search(text, 1, size):
                return cut.start()
            size *= 2
        return len(text)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.bpe.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=4)
def codec(ranks: bytes) -> Codec:
    """One codec for each vocabulary in a worker process."""
    return Codec(ranks)


def tokenizer_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode_text(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Token ids of each text; NULL counts as empty and gives an empty list."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(shared.value)
        ids = [own.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that each list of token ids stands for; NULL gives no bytes."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return pa.array([own.decode(np.asarray(x.values)) if x.is_valid else b"" for x in lists], pa.binary())

    return decode(ids)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; sizes and digests of both results."""
    ranks = tokenizer_ranks(tokenizer_dir)
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", encode_text(spark, F.col("text"), ranks).alias("ids"))
            .select("doc_id", "ids", decode_ids(spark, F.col("ids"), ranks).alias("decoded"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
                    .alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
