from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm import mixing


def test_no_source_is_a_block_off_its_share(spark):
    draw = random.Random(1)
    made = [[draw.randint(1, 30) for _ in range(draw.randint(1, 25))] for _ in range(5)]
    for turns in ([1, 1, 1], [50, 3, 3, 3, 1, 1, 1, 1, 1], [9, 7, 12, 12, 8, 1, 10], [900] + [1, 2] * 500, *made):
        table = spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(turns)], "source string, turns int")
        order = [r.source for r in mixing.turn_order(table).orderBy("slot").collect()]
        assert len(order) == sum(turns)
        slots = {f"s{i}": [] for i in range(len(turns))}
        for slot, source in enumerate(order):
            slots[source].append(slot)
        for i, t in enumerate(turns):
            assert len(slots[f"s{i}"]) == t
            for done, slot in enumerate(slots[f"s{i}"]):  # just before and just after each of its blocks
                assert slot * t / sum(turns) - done < 1 and done + 1 - (slot + 1) * t / sum(turns) < 1


def test_all_rows_are_placed_and_prefixes_keep_the_shares(spark):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.lit(3).alias("slot"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, "mid").alias("source"))
    turns = spark.createDataFrame([("big", 1), ("mid", 2), ("", 1)], "source string, turns int")
    rows = sorted(mixing.interleave(docs, turns, block_rows=10).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(9000))
    assert len({r.row.doc_id for r in rows}) == 9000
    done = 0
    for n, r in enumerate(rows[:6000], 1):  # "mid" lasts for 6000 rows
        done += r.row.source == "mid"
        assert abs(done - n / 2) < 20
    assert [r.slot for r in rows] == sorted(r.slot for r in rows)


def test_many_small_sources_leave_a_large_one_its_share(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 10_000, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 1000)).alias("source"))
    want = 10_000**0.7 / (10_000**0.7 + 1000 * 20**0.7)
    rows = sorted(mixing.interleave(docs, mixing.flattened_turns(docs), block_rows=1).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(30_000))
    done = 0
    for n, r in enumerate(rows[:20_000], 1):  # the small ones last for more than 20,000 rows
        done += r.row.source == "big"
        assert abs(done - n * want) < 2


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    assert mixing.interleave(docs, mixing.flattened_turns(docs)).count() == 3
    none = docs.limit(0)
    assert mixing.interleave(none, mixing.flattened_turns(none)).count() == 0
