from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from quarry.llm import sharding


def least_capacity(sizes, shards):
    """The best largest sum over all ways to cut, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [0] + [min(max(best[i], sum(sizes[i:j])) for i in range(j)) for j in range(1, len(sizes) + 1)]
    return best[-1]


def test_cuts_are_optimal(spark):
    draw = random.Random(5)
    cases = [([draw.randint(1, 50) for _ in range(draw.randint(1, 14))], draw.randint(1, 5)) for _ in range(40)]
    rows = spark.createDataFrame(cases, "sizes array<long>, shards int")
    for r in rows.select("*", sharding.minimax_cuts(F.col("sizes"), F.col("shards")).alias("cuts")).collect():
        edges = [0, *r.cuts, len(r.sizes)]
        assert len(edges) <= r.shards + 1
        assert max(sum(r.sizes[a:b]) for a, b in zip(edges, edges[1:])) == least_capacity(r.sizes, r.shards)


def test_runs_beside_a_huge_group_are_even(spark):
    sizes = [1000, 7, 7, 7, 7, 7, 7]
    row = spark.createDataFrame([(sizes,)], "sizes array<long>").select(
        sharding.minimax_cuts(F.col("sizes"), F.lit(4)).alias("cuts")).first()
    assert row.cuts == [1, 3, 5]


def test_groups_above_a_share_and_many_shards(spark):
    texts = ["a" * 5000] * 60 + ["b" * 5000] * 90 + [f"text {i} " * 20 for i in range(30_000)] + ["long " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    load = {r.shard: r.size for r in sharding.assign_shards(docs, shards=100).groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    assert sorted(load) == list(range(100))
    common = sorted(load.values())[:-3]  # all but the three groups that fill shards of their own
    assert max(common) < 1.1 * sum(common) / len(common) and min(common) > 0.5 * max(common)


def test_every_row_has_its_place(spark):
    docs = (spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "copy" * 20).otherwise(F.concat(F.lit("text "), F.col("id") % 3000)).alias("text"),
        F.lit(0).alias("shard"))
        .unionByName(spark.createDataFrame([(None, None, 1), (7, "text 7", 1)], "doc_id long, text string, shard int")))
    rows = sharding.assign_shards(docs).collect()
    assert len(rows) == 6002
    load, slots, homes = [0] * 40, [[] for _ in range(40)], {}
    for r in rows:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes.setdefault((r.crc, r.size), set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert all(len(h) == 1 for h in homes.values())
    hot = homes[zlib.crc32(b"copy" * 20), 96].pop()
    others = [x for i, x in enumerate(load) if i != hot]
    assert max(others) < 1.05 * sum(others) / len(others)


def test_empty_table_and_single_shard(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    assert {r.shard for r in sharding.assign_shards(docs, shards=1).collect()} == {0}
