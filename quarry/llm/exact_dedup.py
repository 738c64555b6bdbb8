"""Exact duplicates: a Bloom filter finds the texts that may repeat, and only those are shuffled.

Texts are equal when they are identical after lower-casing A to Z.  A first pass
counts how many texts set each bit of a Bloom filter and keeps the bits set twice or
more.  A second pass tests every text: if one of its bits was set only once, no other
text equals it, and its row goes straight to the result.  The others, true copies and
a few false alarms, are grouped by SHA-256, which decides.

The filter has ``BITS_PER_ROW`` bits for each row and is broadcast.  One filter serves
``ROWS_PER_FILTER`` rows; a larger corpus is written in slices by hash, without a shuffle,
and each slice, which holds all copies of its texts, has a filter of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import read_table, saved

BITS_PER_ROW = 16
ROWS_PER_FILTER = 2**25  # makes a filter of up to 64 MB
BITMAP_BITS = 32768  # of one value of bitmap_construct_agg
LOT = 65536  # repeated rows listed at once


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8 with A to Z lower-cased; NULL counts as empty."""
    return pa.array([hashlib.sha256((t or b"").lower()).digest()
                     for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _bits(digest: str, filter_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(digest), F.lit(seed)), F.lit(filter_bits)) for seed in (1, 2)]


def repeated_bits(digests: DataFrame, digest: str, filter_bits: int) -> DataFrame:
    """The bits that at least two rows set, as bitmaps: ``part``, ``bitmap``."""
    return (digests.select(F.explode(F.array(*_bits(digest, filter_bits))).alias("bit"))
            .groupBy("bit").count().where("count > 1")
            .groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bitmap")))


def mark_repeats(rows: DataFrame, digest: str, bitmaps: DataFrame, filter_bits: int,
                 mark: str) -> DataFrame:
    """Add ``mark``: false if no other row can have the same digest."""
    found = F.lit(True)
    for k, bit in enumerate(_bits(digest, filter_bits)):
        side = F.broadcast(bitmaps.select(F.col("part").alias(f"_part{k}"),
                                          F.col("bitmap").alias(f"_map{k}")))
        rows = (rows.withColumn(f"_bit{k}", bit)
                .join(side, F.expr(f"_bit{k} div {BITMAP_BITS}") == F.col(f"_part{k}"), "left"))
        at = f"cast(_bit{k} % {BITMAP_BITS} as int)"
        byte = f"cast(conv(hex(substring(_map{k}, {at} div 8 + 1, 1)), 16, 10) as int)"
        found = found & F.expr(f"coalesce(shiftright({byte}, {at} % 8) & 1, 0) = 1")
    return rows.withColumn(mark, found).drop(*(f"{c}{k}" for k in (0, 1) for c in ("_part", "_map", "_bit")))


def filter_size(rows: int) -> int:
    """Bits of the filter for so many rows: a power of two."""
    return max(BITMAP_BITS, 1 << (BITS_PER_ROW * rows).bit_length())


def in_slices(rows: DataFrame, work: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``work(slice, bits of its filter)`` for slices of ``rows`` by ``digest``, one after another."""
    count = rows.count()
    slices = count // ROWS_PER_FILTER + 1
    bits = filter_size(count // slices)
    if slices == 1:
        return work(rows, bits)
    number = F.pmod(F.xxhash64("digest"), F.lit(slices)).cast("int")
    sliced = saved(rows.select(F.struct(*rows.columns).alias("row"), number.alias("slice")), by="slice")
    # Saved one by one, so that only one filter is held at a time.
    return reduce(DataFrame.unionByName, [
        saved(work(sliced.where(F.col("slice") == k).select("row.*"), bits)) for k in range(slices)])


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the one that stays of its text.

    Returns ``id``, ``keep_id`` (the largest id among equal texts), ``group_size``,
    ``kept`` and ``digest``.  NULL texts equal empty ones.  An id that repeats with the
    same text is kept once.  A NULL id is smaller than any other and stays only if all
    ids of its text are NULL.  No rows give no rows; other columns are not read.
    """
    return in_slices(saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))), _find)


def _find(rows: DataFrame, bits: int) -> DataFrame:
    marked = mark_repeats(rows, "digest", saved(repeated_bits(rows, "digest", bits)), bits, "again")
    single = (marked.where("not again")
              .select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                      F.lit(True).alias("kept"), "digest"))
    # Rows with the same id and text are alike, so they travel as one row with a count.
    again = marked.where("again").groupBy("digest", "id").agg(F.count("*").alias("n"))
    # Saved, so that both sides of the join are plain shuffles and Spark can split a hot text.
    groups = saved(again.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size")))
    grouped = (again.join(groups, "digest")
               .withColumn("lot", F.explode(F.expr(f"sequence(0L, (n - 1) div {LOT})")))
               .withColumn("copy", F.explode(F.expr(f"sequence(lot * {LOT} + 1, least(n, (lot + 1) * {LOT}))")))
               .select("id", "keep_id", "group_size",
                       (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                       "digest"))
    return single.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, that with the largest id; the columns stay as they are.

    Copies are reduced to one row in each task before anything is shuffled, so a text
    that makes up much of the corpus moves once per task.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("doc")).alias("row"),
                       text_digest(F.col(text_col)).alias("digest"))
    return in_slices(rows, _drop).select("row.doc.*")


def _drop(rows: DataFrame, bits: int) -> DataFrame:
    digests = saved(rows.select("digest"))
    marked = mark_repeats(rows, "digest", saved(repeated_bits(digests, "digest", bits)), bits, "again")
    return (marked.where("not again").select("row")
            .unionByName(marked.where("again").groupBy("digest").agg(F.max("row").alias("row")).select("row")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return (find_copies(read_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                    F.lower(F.hex("digest")).alias("text_sha256")))
