"""Join documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

1. Rows with the same shingle set become one node, so exact copies cost nothing later.
2. Each node gets MinHash values in bands.  Number and width of the bands are chosen for
   the wanted recall.  Nodes meet if a band is equal; a compact sketch sorts out nodes
   that are clearly unlike, and the rest are gathered into candidate groups.
3. Within a candidate group every pair is verified on the full shingle sets.

Pairs are only counted inside a task and never become rows: a group sends back, for each
node, how many links it has and one link towards the smallest node it is connected with.
A group of any size is cut into tiles of so many nodes or shingles, and every pair of tiles
is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, saved
from quarry.llm.words import as_bytes, mix, shingles, whole_groups

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MAX_HASHES = 80
SKETCH_MATCH = 0.6  # share of equal sketch bytes; pairs at 0.8 fall below once in 100,000
TILE = 512
TILE_SHINGLES = 2**20  # of all texts in a tile, on average


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the widest bands that find pairs at ``similarity`` with ``recall``."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


BANDS, ROWS = choose_bands(SIMILARITY, RECALL, MAX_HASHES)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_hash(grams: np.ndarray) -> int:
    """A 64-bit name for a shingle set; 0 for the empty set."""
    return int(mix(grams).sum(dtype=np.uint64).astype(np.int64))


def minhash(grams: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(grams), 4096):
        np.minimum(least, np.multiply.outer(_SEEDS, grams[a:a + 4096]).min(axis=1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, bands, sketches = [], [], [], []
        for text in as_bytes(batch["text"]):
            grams = shingles(text, WORDS)
            least = minhash(grams).reshape(BANDS, ROWS)
            keys = np.arange(1, BANDS + 1, dtype=np.uint64)
            for column in least.T:
                keys = mix(keys + column)
            nodes.append(set_hash(grams))
            sizes.append(len(grams))
            bands.append(keys.astype(np.int64) if len(grams) else keys[:0].astype(np.int64))
            sketches.append(mix(least.ravel()).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["content"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["id", "content", "node", "size", "bands", "sketch"])


def _alike_sketches(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(group), -1)
    same = np.zeros((len(rows), len(rows)), np.uint8)
    for column in rows.T:
        same += column[:, None] == column[None, :]
    return group["node"].to_numpy(), group["tile"].to_numpy(), same >= SKETCH_MATCH * rows.shape[1]


def _alike_texts(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # A text that only shares the hashes of its id and content may have come along; its node differs.
    found = {}
    for node, tile, text in zip(group["node"].to_pylist(), group["tile"].to_pylist(), as_bytes(group["text"])):
        if node not in found and set_hash(grams := shingles(text, WORDS)) == node:
            found[node] = (tile, grams)
    nodes, tiles = np.array([*found], np.int64), np.array([t for t, _ in found.values()], np.int32)
    sizes = np.array([len(g) for _, g in found.values()], np.float32)
    if not found:
        return nodes, tiles, np.zeros((0, 0), bool)
    owner = np.repeat(np.arange(len(nodes)), sizes.astype(int))
    _, column, count = np.unique(np.concatenate([g for _, g in found.values()]), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(nodes), len(nodes)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [a, a + 4096])
        block = np.zeros((len(nodes), 4096), np.float32)
        block[owner[low:high], column[low:high] - a] = 1
        common += block @ block.T
    return nodes, tiles, common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _link(alike: Callable) -> Callable:
    """For each group: ``node``, its number of ``links`` and the smallest node it is ``linked`` with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["key", "low", "high"]):
            nodes, tiles, same = alike(group)
            if group["low"][0] != group["high"][0]:  # pairs within a tile belong to its own task
                same = same & (tiles[:, None] != tiles[None, :])
            np.fill_diagonal(same, False)
            least = nodes
            while len(nodes):
                next_least = np.minimum(least, np.where(same, least[None, :], np.iinfo(np.int64).max).min(axis=1))
                if np.array_equal(least, next_least):
                    break
                least = next_least
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(same.sum(axis=1, dtype=np.int64)), pa.array(least)], ["node", "links", "linked"])
    return run


def link_groups(members: DataFrame, alike: Callable) -> DataFrame:
    """Run ``alike`` on all pairs of ``node`` within each ``key``, cut into ``tiles``."""
    tiles = F.col("tiles")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    return (members.withColumn("tile", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
            .drop("other", "tiles").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(_link(alike), "node long, links long, linked long"))


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected with it, for every node with an edge.

    Each round hangs every node's neighbours on the smallest of them, first the larger
    ones, then the smaller ones; rounds grow with the logarithm of the longest chain.
    """
    mark = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = mark(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
        now = mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``content`` (a hash of the text), ``class_id``, ``n_links`` and ``copy_of`` for every row.

    Linked documents, directly or through others, share a ``class_id``, the smallest id
    among them.  ``n_links`` counts the other shingle sets that are similar enough.
    ``copy_of`` is the smallest id with the same shingle set.  Texts of under five words
    are one shingle.  Texts without words, NULL among them, equal one another and have no
    links.  Rows without an id are joined as well; an id may repeat with other texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = saved(texts.withColumn("content", F.xxhash64("text"))
                 .mapInArrow(_sketch, "id long, content long, node long, size long, bands array<long>, sketch binary"))
    nodes = rows.groupBy("node").agg(F.min(F.struct("id", "content")).alias("least"),
                                     *(F.first(c).alias(c) for c in ("size", "bands", "sketch")))
    nodes = saved(nodes.select("node", "least.*", "size", "bands", "sketch"))

    keys = nodes.select("node", F.explode("bands").alias("key"))
    meeting = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("node").alias("members")).where("n > 1")
    # Bands in which the same nodes meet would give the same pairs.
    meeting = meeting.groupBy("n", "members").agg(F.min("key").alias("key"))
    meeting = meeting.select("key", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    close = link_groups(keys.join(meeting, "key").join(nodes.select("node", "sketch"), "node"), _alike_sketches)
    groups = saved(connect(close.select(F.col("node").alias("a"), F.col("linked").alias("b"))))

    tiles = F.ceil(F.greatest(F.count("*") / TILE, F.sum("size") / TILE_SHINGLES)).cast("int")
    sizes = groups.join(nodes.select("node", "size"), "node").groupBy("root").agg(tiles.alias("tiles"))
    # Many rows may lack an id or share one, so texts are fetched by content as well, and each once.
    row_key = F.xxhash64("id").alias("row_key")
    members = (groups.join(sizes, "root").join(nodes.select("node", "content", row_key), "node")
               .join(texts.select(F.xxhash64("text").alias("content"), row_key, "text"), ["content", "row_key"])
               .groupBy("content", "row_key", "node", F.col("root").alias("key"), "tiles").agg(F.first("text").alias("text"))
               .select("node", "key", "tiles", "text"))
    verified = saved(link_groups(members, _alike_texts))
    links = verified.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = connect(verified.select(F.col("node").alias("a"), F.col("linked").alias("b")))

    named = (nodes.select("node", F.col("id").alias("copy_of")).join(classes, "node", "left").join(links, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    named = named.join(named.groupBy("root").agg(F.min("copy_of").alias("class_id")), "root")
    return (rows.select("id", "content", "node").join(saved(named), "node")
            .select("id", "content", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "copy_of"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that have a near copy with a smaller id."""
    dropped = (find_near_copies(docs, id_col, text_col).where(~F.col("id").eqNullSafe(F.col("class_id")))
               .select("id", "content"))
    row = F.col("row")
    same = row[id_col].eqNullSafe(F.col("id")) & (F.xxhash64(row[text_col]) == F.col("content"))
    return docs.select(F.struct(*docs.columns).alias("row")).join(dropped, same, "left_anti").select("row.*")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document and its number of similar texts."""
    return (find_near_copies(read_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "class_id", "n_links", "copy_of"))
