"""Find phrases whose words stand together much more often than chance would have it.

The counts are kept as stripes: each frequent phrase of a language is the prefix of a
stripe, which holds how often every next word follows it.  Tasks count stripes over their
own texts, and equal stripes are then merged word by word.  One merged stripe gives the
frequent phrases that are a word longer, the total of its prefix, and the most frequent
longer phrase, which tells whether the prefix only ever occurs inside it.

Stripes start from the empty prefix and grow by a word in each pass over the texts.  A phrase
can be frequent only if the phrases it starts and ends with are, so a pass reads off the
frequent phrases of the pass before which next words need an entry of their own; all others
share one, which keeps the total right.  Tasks hold these phrases as bits of their hashes.
Other phrases with the same bits get entries too, which are dropped once they are counted.

The stripes of very frequent prefixes are cut into slices by the next word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table, saved
from quarry.llm.words import FACTOR, as_bytes, in_chunks, locate_words, mix

LEAST, LONGEST, FIRST = 100, 5, 2000  # occurrences, words, phrases reported for each language
CHUNK_BYTES = 8_000_000
HOT_SHARE, SLICES = 1000, 64  # at most HOT_SHARE prefixes of one length make up more than 1 / HOT_SHARE of all words
BITS_PER_PHRASE, MOST_BITS = 32, 2**30
BITMAP_BITS = 32768  # of one value of bitmap_construct_agg
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


def phrase_keys(words: np.ndarray, length: int, salts: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of every run of ``length`` word hashes, salted for its language."""
    total = np.zeros(len(words) - length + 1, np.uint64) + salts
    for k in range(length):
        total = total * FACTOR + words[k:len(words) - length + 1 + k]
    return mix(total)


def _salt(lang: str) -> np.uint64:
    return np.uint64(zlib.crc32(lang.encode()))


class Frequent:
    """The frequent phrases of one length as bits of their keys, and the keys of very frequent ones."""

    def __init__(self, bits: np.ndarray, hot: np.ndarray):
        self.bits, self.hot = bits, hot

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = (keys & np.uint64(8 * len(self.bits) - 1)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    def slices(self, keys: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.where(np.isin(keys, self.hot), words % np.uint64(SLICES), np.uint64(0)).astype(np.int64)


def stripes(data: bytes, lang: str, length: int, frequent: Frequent | None) -> pa.RecordBatch | None:
    """The stripes of all prefixes of ``length`` words in folded texts."""
    begin, words = locate_words(data)
    if len(words) < max(1, length):
        return None
    codes = np.frombuffer(data, np.uint8)
    if length:
        piece = np.searchsorted(np.flatnonzero(codes == 10), begin)
        prefix = phrase_keys(words, length, _salt(lang))
        known = frequent.has(prefix) & (piece[:len(prefix)] == piece[length - 1:])
        at = np.flatnonzero(known)
        after = np.minimum(at + length, len(words) - 1)
        # The phrase that ends with the next word has to be frequent too.
        own = (at + length < len(words)) & (piece[at] == piece[after]) & known[np.minimum(at + 1, len(known) - 1)]
        entry = np.where(own, mix(prefix[at] + words[after] * FACTOR), prefix[at])
    else:
        at, own, entry = np.arange(len(words)), np.ones(len(words), bool), words
    if not len(at):
        return None
    _, first, counts = np.unique(entry, return_index=True, return_counts=True)
    at, own = at[first], own[first]
    nexts = words[np.minimum(at + length, len(words) - 1)]
    heads = prefix[at] if length else np.zeros(len(at), np.uint64)
    slices = np.where(own, frequent.slices(heads, nexts) if length else nexts % np.uint64(SLICES), 0).astype(np.int64)
    by = np.lexsort((slices, heads))
    at, own, counts, heads, slices = (x[by] for x in (at, own, counts, heads, slices))
    starts = np.flatnonzero(np.append(True, (heads[1:] != heads[:-1]) | (slices[1:] != slices[:-1])))

    places = np.concatenate([at[own] + length, *(at[starts] + k for k in range(length))])
    _, one, index = np.unique(words[places], return_index=True, return_inverse=True)
    white = np.append(np.flatnonzero((codes == 32) | (codes == 10) | (codes == 9)), len(data))
    ends = white[np.searchsorted(white, begin[places[one]])]
    texts = pa.array([data[a:b] for a, b in zip(begin[places[one]].tolist(), ends.tolist())], pa.binary()).cast(pa.string())
    follower = np.zeros(len(at), np.int64)
    follower[own] = index[:own.sum()]
    columns = index[own.sum():].reshape(length, len(starts))
    names = (pc.binary_join_element_wise(*(texts.take(pa.array(c)) for c in columns), " ") if length
             else pa.array([""] * len(starts)))
    edges = pa.array(np.append(starts, len(at)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(starts)), names, pa.array(slices[starts]),
         pa.ListArray.from_arrays(edges, texts.take(pa.array(follower, mask=~own))),
         pa.ListArray.from_arrays(edges, pa.array(counts))], ["lang", "prefix", "slice", "words", "counts"])


def count_stripes(docs: DataFrame, length: int, frequent: Frequent | None) -> DataFrame:
    """``docs`` (``lang``, ``text``) as merged stripes: ``lang``, ``prefix``, ``slice``, ``total``, ``next``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                texts = as_bytes(batch["text"].filter(pc.equal(langs.indices, k)))
                for chunk in in_chunks(texts, CHUNK_BYTES, lambda t: len(t or b"")):
                    found = stripes(b"\n".join(t or b"" for t in chunk).translate(FOLD), lang, length, shared.value)
                    if found:
                        yield found

    key = ["lang", "prefix", "slice"]
    counted = docs.mapInArrow(run, "lang string, prefix string, slice long, words array<string>, counts array<long>")
    return (counted.repartition(*key).select(*key, F.explode(F.arrays_zip("words", "counts")).alias("entry"))
            .groupBy(*key, F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n"))
            .groupBy(*key).agg(F.sum("n").alias("total"), F.collect_list(
                F.when(F.col("word").isNotNull() & (F.col("n") >= LEAST), F.struct("word", "n"))).alias("next")))


def longer_phrases(merged: DataFrame) -> DataFrame:
    """The frequent phrases in merged stripes: ``lang``, ``phrase``, ``n``, and the ``prefix`` each comes from."""
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next.word")
    return merged.select("lang", "prefix", F.explode("next").alias("next")).select("lang", "prefix", phrase.alias("phrase"), "next.n")


def remember(phrases: DataFrame, length: int) -> Frequent | None:
    """What tasks need to know of the frequent phrases of ``length`` words; None if there are none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, words = locate_words(b"\n".join(as_bytes(batch["phrase"])))
                salts = np.array([_salt(lang) for lang in batch["lang"].to_pylist()], np.uint64)
                keys = phrase_keys(words, length, np.repeat(salts, length)[:len(words) - length + 1])[::length]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["n"]], ["key", "n"])

    keys = saved(phrases.select("lang", "phrase", "n").mapInArrow(run, "key long, n long"))
    number, total = keys.agg(F.count("*"), F.sum("n")).first()
    if not number:
        return None
    size = min(MOST_BITS, max(BITMAP_BITS, 1 << (BITS_PER_PHRASE * number).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit(size - 1))
    maps = (keys.groupBy(F.expr(f"(key & {size - 1}L) div {BITMAP_BITS}").alias("part"))
            .agg(F.bitmap_construct_agg(bit % BITMAP_BITS).alias("bits")))
    bits = np.zeros((size // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    hot = keys.where(F.col("n") > F.lit(total // HOT_SHARE)).select("key").collect()  # fewer than HOT_SHARE
    return Frequent(bits.reshape(-1), np.array([r.key for r in hot], np.int64).view(np.uint64))


def find_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", first: int = FIRST) -> DataFrame:
    """The ``first`` phrases of each language by how far they exceed chance.

    Texts have A to Z lower-cased and are cut at punctuation and line ends; a phrase is 2 to
    LONGEST words of one piece that occur at least LEAST times.  ``score`` compares its
    frequency ``a`` with the product of those of its two parts (``l``, ``r``) at the cut where
    it exceeds chance least, in thousandths; ``n`` is the number of words.  A phrase that always
    stands in the same longer one is left out.  A NULL language is 'und', a NULL text is empty;
    repeated rows count each time; no rows give no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    merged, frequent = [], None
    for length in range(LONGEST):
        merged.append(saved(count_stripes(texts, length, frequent)))
        frequent = remember(longer_phrases(merged[-1]), length + 1)
        if frequent is None:
            break
    totals = merged[0].groupBy("lang").agg(F.sum("total").alias("all"))
    levels = [longer_phrases(m).withColumn("size", F.lit(k + 1)) for k, m in enumerate(merged)]
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    phrases = saved(phrases)
    candidates = phrases.where("size > 1")
    # A phrase stands in a longer one if it does in one that has a word more on either side.
    after = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = (candidates.select("lang", F.explode(F.array("prefix", after)).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = (candidates.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce("longer", F.lit(0)) < F.col("n")).select("lang", "phrase", "size", F.col("n").alias("a")))
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    left = F.expr("substring_index(phrase, ' ', k)")
    right = F.expr("substring_index(phrase, ' ', k - size)")
    cuts = (free.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("left", left).withColumn("right", right)
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang"))
    exact = lambda c, digits: F.col(c).cast(f"decimal({digits},0)")
    score = F.call_function("div", exact("a", 15) * F.lit(1000).cast("decimal(4,0)") * exact("all", 17), exact("l", 18) * exact("r", 18))
    weakest = (cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r", F.col("all").alias("n"))).alias("cut")))
    ranked = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (weakest.withColumn("rank", ranked).where(F.col("rank") <= first)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that exceed chance most."""
    return find_phrases(read_table(spark, data_dir, "documents"))
