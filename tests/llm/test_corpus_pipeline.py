from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.common import saved


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs = docs.unionByName(docs.limit(3)).withColumn("row", F.lit("clash")).withColumn("slot", F.lit(None).cast("int"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, small_dir))
        assert after.columns == docs.columns, name
        assert after.exceptAll(docs).count() == 0
        docs = after
    assert 0.5 * before < docs.count() < before
    out = corpus_pipeline.tokenize(spark, docs, small_dir)
    assert out.select(docs.columns).exceptAll(docs).count() == 0
    assert out.where("size(token_ids) = 0").count() == 0


def test_result_keeps_the_mix_over_unequal_files(spark, small_dir, tmp_path):
    docs = spark.range(1200).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 1000, "big").otherwise("small").alias("source"),
        F.concat(F.col("id"), F.lit(" words")).alias("text"))
    mixed = corpus_pipeline.mix_sources(spark, docs, small_dir)
    mixed.write.option("maxRecordsPerFile", 700).parquet(f"{tmp_path}/mixed/part=0")
    late = spark.range(2000, 2400).selectExpr("id AS doc_id", "'big' AS source", "repeat(sha2(string(id), 256), 9) AS text")
    late.coalesce(1).write.parquet(f"{tmp_path}/mixed/part=1")  # the largest file, without the small source
    out = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{tmp_path}/mixed").drop("part"), small_dir)
    rows = out.select("source", "mix_position").collect()
    assert [r.mix_position for r in rows] == sorted({r.mix_position for r in rows})
    want = 200**0.7 / (200**0.7 + 1400**0.7)
    done = 0
    for n, r in enumerate(rows[:900], 1):  # the small source lasts for more than 900 rows
        done += r.source == "small"
        assert abs(done - n * want) < 2 * 32


def test_odd_and_empty_tables(spark, small_dir):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "x " * 60, "en", None, 120), (2, None, "xx", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, small_dir).count() <= table.count(), name
