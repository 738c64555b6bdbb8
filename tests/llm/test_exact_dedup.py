from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup

ROWS = [(1, "Same text"), (2, "sAME TEXT"), (3, "other"), (4, None), (5, ""), (5, ""), (None, "other"),
        (6, "É"), (7, "é"), (8, "x" * 300_000), (9, "x" * 299_999), (None, "lone"), (None, "lone")]


@pytest.fixture(params=[2**25, 3], ids=["one filter", "a filter for each slice"], autouse=True)
def rows_per_filter(request, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_FILTER", request.param)


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[hashlib.sha256((text or "").encode().lower()).digest()].append(i)
    got = defaultdict(list)
    for r in exact_dedup.find_copies(docs).collect():
        got[bytes(r.digest)].append(r)
    assert {k: sorted(v, key=str) for k, v in groups.items()} == {
        k: sorted((r.id for r in v), key=str) for k, v in got.items()}
    for key, rows in got.items():
        largest = max((i for i in groups[key] if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in rows} == {(largest, len(rows))}
        assert [r.id for r in rows if r.kept] == [largest]


def test_kept_rows_are_whole(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("row", F.lit(1))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), len(r.text or "")) for r in kept.collect()) == sorted(
        [("2", 9), ("3", 5), ("5", 0), ("6", 1), ("7", 1), ("8", 300_000), ("9", 299_999), ("None", 4)])


def test_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_FILTER", 200)
    monkeypatch.setattr(exact_dedup, "filter_size", lambda rows: 8)
    docs = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 400).cast("string").alias("text"))
    out = exact_dedup.find_copies(docs)
    assert (out.count(), out.where("kept").count()) == (500, 400)


def test_filter_lets_single_rows_pass(spark):
    rows = spark.range(2000).select(F.sha2(F.col("id").cast("string"), 256).alias("d"))
    bits = exact_dedup.filter_size(2000)
    marked = exact_dedup.mark_repeats(rows, "d", exact_dedup.repeated_bits(rows, "d", bits), bits, "again")
    assert marked.where("again").count() < 100


def test_rows_repeated_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LOT", 4)
    monkeypatch.setattr(exact_dedup, "ROWS_PER_FILTER", 2**25)
    docs = spark.createDataFrame([(1, "a")] * 9 + [(2, "b")] * 4 + [(3, "A")], "doc_id long, text string")
    rows = exact_dedup.find_copies(docs).groupBy("id", "keep_id", "group_size", "kept").count().collect()
    assert sorted(map(tuple, rows)) == [(1, 3, 10, False, 9), (2, 2, 4, False, 3), (2, 2, 4, True, 1), (3, 3, 10, True, 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.find_copies(docs).count() == exact_dedup.drop_copies(docs).count() == 0
